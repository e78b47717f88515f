"""Streaming jobs that ingest the change feed and upsert it into a stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions import dates
from tickmark.jobs import updating
from tickmark.operators import changes
from tickmark.sources import folders, readers
from tickmark.sources.schemas import FEED_SCHEMA
from tickmark.sources.stored import DELETED
from tickmark.streaming.running import Arrivals, build_append_sink, build_upsert_sink

ACCEPTED_TABLE = "accepted_changes.parquet"
QUARANTINE_TABLE = "quarantined_changes.parquet"

# Changes are repartitioned by day and by ID ranges of this size, to limit the rows per write task.
IDS_PER_FILE = 1 << 22


def ingest(spark: SparkSession, feed: Arrivals, output: str) -> DataFrame:
    """Deduplicate changes, write valid ones partitioned by change date, and quarantine the rest."""
    accepted_path = folders.target(spark, output, ACCEPTED_TABLE, [feed.path])
    quarantine_path = folders.target(spark, output, QUARANTINE_TABLE, [feed.path])
    classified_df = feed.read(spark, FEED_SCHEMA).withColumns(
        {"outcome": changes.ingest_status(), "change_day": dates.utc_date("changed_at")}
    )
    # Duplicates share an outcome, so each stream only needs deduplication state for its own IDs.
    is_accepted = F.col("outcome") == changes.ACCEPTED
    accepted_df = classified_df.filter(is_accepted).dropDuplicates(["change_id"])
    partitioned_df = accepted_df.repartition(
        "change_day", F.expr(f"change_id div {IDS_PER_FILE}")
    )
    quarantined_df = classified_df.filter(~is_accepted).dropDuplicates(["change_id"])
    sinks = {
        "accepted": build_append_sink(partitioned_df, accepted_path, "change_day"),
        "quarantined": build_append_sink(quarantined_df, quarantine_path),
    }
    feed.run(spark, output, sinks)
    return readers.read_with_schema(
        spark, accepted_path, classified_df.schema
    ).unionByName(
        readers.read_with_schema(spark, quarantine_path, classified_df.schema)
    )


def upsert_ledger(
    spark: SparkSession, gl: str, feed: Arrivals, output: str
) -> DataFrame:
    """Upsert the feed into a stored ledger. `last_change_id` identifies each line's latest change.

    The streaming state holds the latest change per line key, including deletes, so an out-of-order
    change never overwrites a newer one.
    """
    folders.target(spark, output, updating.LEDGER_TABLE, [gl, feed.path])
    table = updating.get_ledger_table(spark, output)
    if not table.versions():
        table.replace(
            readers.read_ledger(spark, gl).selectExpr(
                "*", "bigint(null) last_change_id"
            )
        )
    latest_changes_df = (
        changes.get_latest_changes(feed.read(spark, FEED_SCHEMA))
        .withColumnRenamed("change_id", "last_change_id")
        .withColumn(DELETED, changes.has_change_type(changes.DELETE))
        .drop("change_type")
    )
    feed.run(
        spark,
        output,
        {updating.LEDGER_TABLE: build_upsert_sink(latest_changes_df, table)},
    )
    return table.read()
