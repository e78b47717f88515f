"""Parquet readers. A path may be a file, a folder or a glob, on any file system Spark supports.

Spark reads missing columns as null, so malformed input could produce an audit with no findings.
To prevent this, the schema of every input file is validated first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tickmark.sources import footers, schemas


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, inferring its schema. All files must have the same column names and types."""
    file_schemas = footers.distinct_schemas(spark, path)
    if not file_schemas:
        raise FileNotFoundError(f"{path} holds no Parquet files")
    first, *others = [
        StructType(sorted(schema, key=lambda f: f.name.lower()))
        for schema in file_schemas
    ]
    for other in others:
        schemas.validate_schema(other, first, f"a later file of {path}")
    return read_with_schema(spark, path, file_schemas[0])


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with a known schema, skipping schema inference and validation."""
    return spark.read.schema(schema).parquet(str(path))


def read_validated(spark: SparkSession, path: str, expected: StructType) -> DataFrame:
    """Validate a table with `require_schema`, then read it. It must have at least one file."""
    if not require_schema(spark, path, expected):
        raise FileNotFoundError(f"{path} holds no Parquet files")
    return read_with_schema(spark, path, expected).select(expected.names)


def require_schema(spark: SparkSession, path: str, expected: StructType) -> bool:
    """Raise `SchemaMismatch` if any file's column names, types or order differ from `expected`.

    UTC timestamps may be stored without a time zone. Returns whether any files were found.
    """
    file_schemas = footers.distinct_schemas(spark, path)
    for schema in file_schemas:
        fields = [
            (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in schema
        ]
        schemas.validate_schema(StructType(fields), expected, str(path))
    return bool(file_schemas)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a general ledger, validating it against `LEDGER_SCHEMA`."""
    return read_validated(spark, path, schemas.LEDGER_SCHEMA)


def read_balance(spark: SparkSession, path: str) -> DataFrame:
    """Read a trial balance, validating it against `BALANCE_SCHEMA`."""
    return read_validated(spark, path, schemas.BALANCE_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a change feed, validating it against `FEED_SCHEMA`."""
    return read_validated(spark, path, schemas.FEED_SCHEMA)
