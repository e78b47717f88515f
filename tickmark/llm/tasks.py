"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tickmark
from tickmark import session
from tickmark.sources import folders, scratch

# A task's working arrays are tens of times larger than its batch, so this limit bounds task memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
ARCHIVE_NAME = "tickmark.zip"

# One list, NumPy array or Arrow array per schema field.
Columns = Sequence[Any]


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors."""
    session.set_defaults(spark, BATCH_SETTINGS)
    package_dir = Path(tickmark.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any `scratch.released` block.
    path = folders.join_path(
        Context().run(scratch.new_folder, spark, "code"), ARCHIVE_NAME
    )
    folders.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, path))


def parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches, with output schema `schema_ddl`."""
    prepare_session(df.sparkSession)
    schema = parse_arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch, with output schema `schema_ddl`."""
    return map_partitions(df, lambda batches: map(func, batches), schema_ddl)


def map_column(
    df: DataFrame, col_name: str, func: Callable[[pa.Array], Columns], schema_ddl: str
) -> DataFrame:
    """Replace `col_name` with the columns `func` computes from it, one output row per input row."""
    passthrough_ddl = df.drop(col_name).schema.toDDL()
    return map_batches(
        df,
        lambda batch: [*batch.drop_columns(col_name).columns, *func(batch[col_name])],
        f"{passthrough_ddl}, {schema_ddl}",
    )


def rows_to_columns(rows: Iterable[Sequence[Any]], num_columns: int) -> Columns:
    """Transpose rows into columns, returning `num_columns` empty columns if there are no rows."""
    return list(zip(*rows)) or [[]] * num_columns
