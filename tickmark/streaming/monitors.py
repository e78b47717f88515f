"""Streaming monitors on the change feed for the financial close: hourly totals, overdue journals.

Only inserts are processed, deduplicated by change ID. Null, NaN and infinite amounts count as 0.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import null_safe_key
from tickmark.operators import changes
from tickmark.operators.joins import Groups
from tickmark.sources import folders, scratch
from tickmark.sources.schemas import AMOUNT, FEED_SCHEMA, JOURNAL, UNIT
from tickmark.sources.stored import DELETED, StoredTable
from tickmark.sources.writers import write_dataset
from tickmark.streaming.running import Arrivals, build_append_sink, build_upsert_sink

WINDOWS_TABLE = "posting_windows"
LATE_CHANGES_TABLE = "late_changes.parquet"
ALERTS_TABLE = "overdue_journals"
RECEIVED_LINES_TABLE = "received_lines"
JOURNAL_STATE_TABLE = "journal_standings"

ALLOWED_LATENESS = timedelta(hours=24)
BALANCING_DEADLINE = timedelta(hours=1)

ALERT_SCHEMA = (
    f"{JOURNAL} string, opened_at timestamp, total_at_deadline double, final_total double,"
    " resolved boolean"
)
JOURNAL_STATE_SCHEMA = (
    f"{JOURNAL} string, opened_at timestamp, line_count long, total_at_deadline {money.MONEY_TYPE},"
    f" final_total {money.MONEY_TYPE}"
)


def posting_windows(spark: SparkSession, feed: Arrivals, output: str) -> DataFrame:
    """Maintain debit and credit totals per unit and UTC hour, counting late changes separately."""
    late_path = folders.target(spark, output, LATE_CHANGES_TABLE, [feed.path])
    table = StoredTable(
        spark,
        folders.target(spark, output, WINDOWS_TABLE, [feed.path]),
        ["unit_key", "window_start"],
    )
    inserts_df = feed.read(spark, FEED_SCHEMA).filter(
        changes.has_change_type(changes.INSERT)
    )
    is_late = ~dates.is_within("changed_at", "received_at", ALLOWED_LATENESS)
    totals_df = (
        inserts_df.select(
            "change_id",
            F.col(UNIT).alias("business_unit_code"),
            dates.utc_hour("changed_at").alias("window_start"),
            is_late.alias("is_late"),
            F.when(~is_late, F.col(AMOUNT)).alias("timely"),
        )
        .dropDuplicates(["change_id"])
        .groupBy("business_unit_code", "window_start")
        .agg(
            F.expr("count_if(not is_late) as line_count"),
            F.expr("count_if(is_late) as late_count"),
            money.finite_sum(money.debits("timely")).alias("debit_total"),
            money.finite_sum(money.credits("timely")).alias("credit_total"),
        )
        .withColumn("unit_key", null_safe_key("business_unit_code"))
    )
    late_df = inserts_df.filter(is_late).dropDuplicates(["change_id"])
    feed.run(
        spark,
        output,
        {
            WINDOWS_TABLE: build_upsert_sink(totals_df, table),
            "late": build_append_sink(late_df, late_path),
        },
    )
    return table.read_or_empty(totals_df.schema).drop("unit_key")


def overdue_journals(spark: SparkSession, feed: Arrivals, output: str) -> DataFrame:
    """Maintain one alert per journal that was unbalanced an hour after its first line was received.

    Each journal's open time, deadline total and final total are stored and updated incrementally.
    An out-of-order file can move the open time earlier, putting previously on-time lines past the
    deadline. Received lines are retained for that case and reread only for the affected journals.
    """
    received_lines_path = folders.target(
        spark, output, RECEIVED_LINES_TABLE, [feed.path]
    )
    alerts_table, state_table = (
        StoredTable(spark, folders.target(spark, output, name, [feed.path]), [JOURNAL])
        for name in (ALERTS_TABLE, JOURNAL_STATE_TABLE)
    )
    lines_df = (
        feed.read(spark, FEED_SCHEMA)
        .filter(changes.has_change_type(changes.INSERT) & F.col(JOURNAL).isNotNull())
        .select("change_id", JOURNAL, "received_at", AMOUNT)
        .dropDuplicates(["change_id"])
        .drop("change_id")
    )

    def process_batch(batch_df: DataFrame, version: int) -> DataFrame:
        received_df = write_dataset(
            batch_df, folders.join_path(received_lines_path, f"{version:08d}")
        )
        journals = _resolve_open_times(received_df, state_table)
        to_recompute = Groups.of(
            journals.table.filter("has_moved"), [JOURNAL], "line_count"
        )
        if to_recompute.count:
            prior_paths = [
                folders.join_path(received_lines_path, f"{v:08d}")
                for v in range(1, version)
            ]
            received_df = received_df.unionByName(
                to_recompute.matching(spark.read.parquet(*prior_paths))
            )
        state_df = scratch.checkpoint(_update_journal_state(received_df, journals))
        # Write alerts before journal state so that a replayed batch sees the same starting state.
        alerts_table.upsert(_build_alerts(state_df), version)
        alerts_table.compact_if_due()
        return state_df.drop("had_alert")

    feed.run(
        spark,
        output,
        {ALERTS_TABLE: build_upsert_sink(lines_df, state_table, process_batch)},
    )
    return alerts_table.read_or_empty(ALERT_SCHEMA)


def _resolve_open_times(received_df: DataFrame, state_table: StoredTable) -> Groups:
    """Return the batch's journals with their open time, line count and `prior` state.

    `has_moved` is true when the batch contains a line received before the stored open time.
    """
    batch_stats_df = received_df.groupBy(JOURNAL).agg(
        F.min("received_at").alias("first_received"), F.count("*").alias("new_lines")
    )
    if state_table.versions():
        prior_df = state_table.read_near(Groups.of(batch_stats_df, [JOURNAL]))
    else:
        prior_df = state_table.read_or_empty(JOURNAL_STATE_SCHEMA)
    journals_df = batch_stats_df.join(
        prior_df.select(JOURNAL, F.struct("*").alias("prior")), JOURNAL, "left"
    )
    journals_df = journals_df.selectExpr(
        JOURNAL,
        "least(first_received, prior.opened_at) as opened_at",
        "new_lines + zeroifnull(prior.line_count) as line_count",
        "(first_received < prior.opened_at) is true as has_moved",
        "prior",
    )
    return Groups.of(journals_df, [JOURNAL], "line_count")


def _update_journal_state(lines_df: DataFrame, journals: Groups) -> DataFrame:
    """Add the line amounts to each journal's prior totals.

    If a journal's open time changed, its totals are recomputed, so `lines_df` must contain all of
    its lines.
    """

    def running_total(name: str) -> Column:
        prior_total_sql = f"if(has_moved, 0, zeroifnull(prior.{name}))"
        return F.expr(
            f"cast({prior_total_sql} + {name} as {money.MONEY_TYPE}) as {name}"
        )

    return (
        journals.look_up(lines_df)
        .withColumn(
            "in_time",
            dates.is_within("opened_at", "received_at", BALANCING_DEADLINE).cast("int"),
        )
        .groupBy(JOURNAL)
        .agg(
            money.exact_sum(AMOUNT, times="in_time").alias("total_at_deadline"),
            money.exact_sum(AMOUNT).alias("final_total"),
        )
        .join(journals.table, JOURNAL)
        .select(
            JOURNAL,
            "opened_at",
            "line_count",
            running_total("total_at_deadline"),
            running_total("final_total"),
            money.is_off("prior.total_at_deadline").alias("had_alert"),
        )
    )


def _build_alerts(state_df: DataFrame) -> DataFrame:
    """Return the alerts to upsert, with tombstones for those that no longer apply."""
    is_overdue = money.is_off("total_at_deadline")
    return state_df.filter(is_overdue | F.col("had_alert")).select(
        JOURNAL,
        "opened_at",
        *money.as_doubles("total_at_deadline", "final_total"),
        (~money.is_off("final_total")).alias("resolved"),
        (~is_overdue).alias(DELETED),
    )
