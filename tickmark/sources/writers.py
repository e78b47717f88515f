"""Parquet dataset writer."""

from pyspark.sql import DataFrame

from tickmark.sources.readers import read_with_schema


def write_dataset(
    rows: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite `path` with the rows and return a DataFrame that reads the written files."""
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**write_options).parquet(path, mode="overwrite")
    return read_with_schema(rows.sparkSession, path, rows.schema)
