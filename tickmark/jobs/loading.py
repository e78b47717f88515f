"""Ledger ingestion jobs: schema validation, legacy conversion, quarantine and file layout."""

import math
from collections.abc import Mapping
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmark import session
from tickmark.operators import quality
from tickmark.operators.joins import row_size_sql
from tickmark.operators.ordering import sort_rows
from tickmark.sources import folders, footers, readers, schemas, scratch
from tickmark.sources.writers import write_dataset

LEDGER = "general_ledger.parquet"
QUARANTINE = "quarantine.parquet"

# Target output file size. Skewed range partitions are split at `MAX_OVERSHOOT` times this size to
# stay under 100 MB. Small ledgers use smaller files for parallelism, down to `MIN_FILE_BYTES`.
FILE_BYTES = 64_000_000
MAX_OVERSHOOT = 1.5
MIN_FILE_BYTES = 1 << 20
# Memory budget for sorting one range partition in a task. Ledgers compress by 10x or more, so
# file size alone does not bound memory usage.
SORT_BYTES = 192 << 20
# Approximate number of sample rows written to estimate the row size.
TRIAL_ROWS = 200_000

CHECK_SCHEMA = (
    "table_name string, column_position int, expected_name string, expected_type string,"
    " found_name string, found_type string, column_ok boolean, table_ok boolean"
)


class ScreenedLedgerReaders(NamedTuple):
    """DataFrames backed by the written accepted and quarantined datasets."""

    accepted: DataFrame
    quarantined: DataFrame


def check_schemas(
    spark: SparkSession, tables: Mapping[str, tuple[str, StructType]]
) -> DataFrame:
    """Validate each table's schema by column position.

    `tables` maps a table name to its path and expected schema. If a table's files have different
    schemas, each position reports the first file that mismatches there.
    """
    actual_schemas = session.run_concurrently(
        spark,
        *[
            partial(footers.distinct_schemas, spark, path)
            for path, _ in tables.values()
        ],
    )
    rows = []
    for (name, (_, expected)), file_schemas in zip(tables.items(), actual_schemas):
        by_position = zip_longest(
            *[
                schemas.compare_schemas(actual, expected)
                for actual in file_schemas or [[]]
            ]
        )
        checks = [
            min(filter(None, column_checks), key=lambda check: check.ok)
            for column_checks in by_position
        ]
        rows += [
            (name, *check, check.ok, all(c.ok for c in checks)) for check in checks
        ]
    schema = StructType.fromDDL(CHECK_SCHEMA)
    return spark.createDataFrame(
        pyarrow.table(list(map(list, zip(*rows))), schema.names), schema
    )


@session.tuned
def conform(spark: SparkSession, legacy: str, output: str) -> DataFrame:
    """Convert a legacy export to the ledger schema, write it, and validate the output schema."""
    path = folders.target(spark, output, LEDGER, [legacy])
    write_dataset(
        quality.conform_legacy_ledger(readers.read_with_inferred_schema(spark, legacy)),
        path,
    )
    return readers.read_ledger(spark, path)


@session.tuned
def quarantine(
    spark: SparkSession, gl: str, chart: str, output: str
) -> ScreenedLedgerReaders:
    """Write valid lines as a ledger and quarantine invalid lines with their rejection reason."""
    accepted_path = folders.target(spark, output, LEDGER, [gl, chart])
    quarantine_path = folders.target(spark, output, QUARANTINE, [gl, chart])
    lines = quality.with_quarantine_reason(
        readers.read_ledger(spark, gl),
        readers.read_validated(spark, chart, schemas.CHART_SCHEMA),
    )
    output_dfs = session.run_concurrently(
        spark,
        partial(
            write_dataset, lines.filter("reason is null").drop("reason"), accepted_path
        ),
        partial(write_dataset, lines.filter("reason is not null"), quarantine_path),
    )
    return ScreenedLedgerReaders(*output_dfs)


@session.tuned
def rewrite(
    spark: SparkSession, gl: str, output: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Rewrite the ledger into similarly sized files, sorted by journal id and line number."""
    path = folders.target(spark, output, LEDGER, [gl])
    ledger = readers.read_ledger(spark, gl)
    row_count = ledger.count()
    disk_row_bytes, memory_row_bytes = _estimate_row_sizes(
        ledger.sample(TRIAL_ROWS / max(row_count, TRIAL_ROWS), seed=0)
    )
    total_bytes = math.ceil(row_count * disk_row_bytes)
    parallelism_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_FILE_BYTES
    )
    memory_partitions = math.ceil(row_count * memory_row_bytes / SORT_BYTES)
    num_partitions = max(
        math.ceil(total_bytes / file_bytes),
        memory_partitions,
        parallelism_partitions,
        1,
    )
    max_rows_per_file = math.ceil(MAX_OVERSHOOT * file_bytes / disk_row_bytes)
    return write_dataset(
        sort_rows(ledger, schemas.LINE_KEY, num_partitions), path, max_rows_per_file
    )


def _estimate_row_sizes(sample_df: DataFrame) -> tuple[float, float]:
    """Estimate the average row size in bytes, on disk and in memory.

    Sampled rows compress worse than adjacent rows, so the estimate errs towards smaller files.
    """
    spark = sample_df.sparkSession
    with scratch.released(spark):
        path = folders.join_path(scratch.new_folder(spark, "trial"), "rows")
        written_df = write_dataset(
            sample_df.repartition(1).sortWithinPartitions(*schemas.LINE_KEY), path
        )
        row_count, memory_row_bytes = written_df.selectExpr(
            "count(*)", f"avg({row_size_sql(written_df)})"
        ).first()
        return (
            folders.size_in_bytes(spark, path) / max(row_count, 1),
            memory_row_bytes or 0,
        )
