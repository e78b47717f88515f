"""Predefined queries over a folder containing a corporate group's tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Queries that run a job
write to a new directory under `spark.checkpoint.dir`, which is kept until the application ends.

Most queries have a companion constant with the equivalent DuckDB SQL, written without regard for
performance or skew. The tests compare the results of the two.
"""
