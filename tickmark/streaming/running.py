"""File source and sinks for fault-tolerant streaming queries that can be stopped at any point.

These streams have no watermark: accounting lines must be processed however late they arrive, so
state is never evicted. State is kept in RocksDB, on disk rather than on the heap, unless the session
configures another state store.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tickmark import session
from tickmark.sources import folders, readers, scratch
from tickmark.sources.stored import StoredTable

CHECKPOINT_FOLDER = "checkpoints"

# The partition count cannot change after a stream first starts, so the default leaves room to grow.
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

STATE_DEFAULTS = {
    SHUFFLE_PARTITIONS_KEY: "512",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Per-type sentinel values that distinguish a column missing from a file from a legitimate null.
MISSING_COLUMN_SENTINELS = {
    "string": "'\\0absent column\\0'",
    "double": "-1.7976931348623157E308D",
    "bigint": "-9223372036854775807L",
    "timestamp": "TIMESTAMP '9999-12-31 23:59:59.999997Z'",
}


@dataclass(frozen=True)
class Arrivals:
    """A streaming Parquet source whose path may be a file, a directory or a glob.

    Without a trigger `interval`, such as '1 minute', a stream processes available files and stops.
    A new stream's state partition count is `state_partitions`, falling back to the session's shuffle
    partition count if set, then to the default. It does not depend on the current input size.
    """

    path: str
    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Validate existing files' schema and return a stream that fails on a missing column."""
        if folders.exists(spark, self.path):
            readers.require_schema(spark, self.path, schema)
        read_schema = StructType([_with_sentinel_default(field) for field in schema])
        # Spark streams only from directories and globs, so convert a single file path to a glob.
        is_file = folders.is_file(spark, self.path)
        path = re.sub(r"[^/]+$", r"{\g<0>}", self.path) if is_file else self.path
        reader = spark.readStream.schema(read_schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark skips files modified more than a week before the newest file.
        return (
            reader.option("maxFileAge", "36500d")
            .parquet(path)
            .select(*map(_require_column, schema))
        )

    def run(
        self, spark: SparkSession, output: str, sinks: Mapping[str, DataStreamWriter]
    ) -> None:
        """Run the named streaming queries concurrently, each resuming from its own checkpoint."""
        checkpoint_root = folders.target(spark, output, CHECKPOINT_FOLDER, [self.path])
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = session.DEFAULTS | STATE_DEFAULTS
        overrides = (
            {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        if folders.qualify_path(spark, checkpoint_root).startswith("file:"):
            defaults |= LOCAL_DEFAULTS
        active_queries = []
        try:
            with session.defaults(spark, defaults), session.overridden(
                spark, overrides
            ):
                for name, sink in sinks.items():
                    checkpoint_path = folders.join_path(checkpoint_root, name)
                    active_queries.append(
                        sink.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def build_append_sink(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Build a sink that appends each row to a Parquet directory exactly once."""
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def build_upsert_sink(
    df: DataFrame,
    table: StoredTable,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda batch_df, version: batch_df,
) -> DataStreamWriter:
    """Build a sink that upserts each batch's changed rows. Version 0 is reserved for initial state."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with scratch.released(table.spark):
            table.upsert(prepare(batch_df, version), version)
            table.compact_if_due()

    return df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _with_sentinel_default(field: StructField) -> StructField:
    sentinel = MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    return StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
    )


def _require_column(field: StructField) -> Column:
    is_missing = (
        f"{field.name} = {MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}"
    )
    error = f"raise_error('an arriving file lacks the column {field.name}')"
    return F.expr(f"if({is_missing}, {error}, {field.name}) as {field.name}")
