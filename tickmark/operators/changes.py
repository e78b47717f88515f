"""Change data capture (CDC) for late postings, corrections and deletions of ledger lines.

Each change targets a line key: a journal id and a line number. Only the valid change with the
highest id is applied for each key. It removes all ledger lines with that key and, unless it is a
delete, inserts its own line. Applying the feed is therefore idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import all_not_null, alias_columns
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import with_maxima_before
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    LINE_KEY,
    AMOUNT,
    JOURNAL,
    LEDGER_SCHEMA,
    LEDGER_KEY,
)

INSERT, UPDATE, DELETE = "I", "U", "D"
ACCEPTED = "accepted"


def has_change_type(*types: str) -> Column:
    """Return a null-safe predicate for an exact match on one of the given change types."""
    return F.col("change_type").isin(*types).eqNullSafe(True)


def rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    return F.when(~has_change_type(INSERT, UPDATE, DELETE), "bad_type").when(
        ~all_not_null(LINE_KEY), "no_address"
    )


def ingest_status() -> Column:
    """Return the stricter ingestion status, which also requires a finite amount for upserts."""
    bad_amount = F.when(
        ~has_change_type(DELETE) & money.is_null_or_non_finite(AMOUNT), "bad_amount"
    )
    return F.coalesce(rejection_reason(), bad_amount, F.lit(ACCEPTED))


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    return feed.filter(rejection_reason().isNull())


def filter_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, each with its rejection `reason`."""
    return feed.withColumn("reason", rejection_reason()).filter("reason is not null")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the line, id and type of the latest valid change per key. Supports streaming input."""
    payload_columns = [name for name in LEDGER_SCHEMA.names if name not in LINE_KEY]
    latest = F.max_by(
        F.struct("change_id", "change_type", *payload_columns), "change_id"
    )
    return (
        filter_valid_changes(feed)
        .groupBy(*LINE_KEY)
        .agg(latest.alias("latest"))
        .select(*LINE_KEY, "latest.*")
        .select(*LEDGER_SCHEMA.names, "change_id", "change_type")
    )


def apply_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ledger with the feed's upserts and deletes applied."""
    return (
        _get_changed_keys(ledger, feed)
        .excluding(ledger)
        .unionByName(_get_upserted_lines(feed))
    )


def compute_account_deltas(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the net change in amount and line count for each affected non-null account key."""
    return (
        _compute_line_deltas(ledger, feed, [*LEDGER_KEY, AMOUNT])
        .filter(all_not_null(LEDGER_KEY))
        .groupBy(*alias_columns(LEDGER_KEY, ACCOUNT_KEY))
        .agg(
            money.exact_sum(AMOUNT, times="sign").alias("fed_activity"),
            F.sum("sign").alias("fed_lines"),
        )
    )


def find_status_changes(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Find journals the feed balances (`repaired`) or unbalances (`broken`), with old/new totals."""
    affected_journals = Groups.of(
        filter_valid_changes(feed).select(JOURNAL).distinct(), [JOURNAL]
    )
    snapshot_lines = affected_journals.candidates(
        ledger.select(JOURNAL, AMOUNT)
    ).withColumn("sign", F.lit(1))
    deltas = _compute_line_deltas(ledger, feed, [AMOUNT]).select(
        JOURNAL, AMOUNT, "sign"
    )
    was_unbalanced = money.is_off("old_total")
    return (
        snapshot_lines.withColumn("old_amount", F.col(AMOUNT))
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(JOURNAL)
        .agg(
            money.finite_sum("old_amount").alias("old_total"),
            money.finite_sum(AMOUNT, times="sign").alias("new_total"),
        )
        .filter(was_unbalanced != money.is_off("new_total"))
        .withColumn("status", F.when(was_unbalanced, "repaired").otherwise("broken"))
    )


def build_line_history(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every line in the ledger snapshot and every upserted line.

    A version is closed by the valid change with the next higher id for its key. `from_change_id`
    and `valid_from` are null for snapshot lines; `to_change_id` and `valid_to` for current ones.
    """
    # Inverting the ids sorts the latest change first, so the max over preceding rows is the next one.
    changes = (
        filter_valid_changes(feed)
        .distinct()
        .withColumn("inverted", F.bitwise_not("change_id"))
    )
    version = F.struct("inverted", "change_id", "changed_at")
    first_changes = Groups.of(
        changes.groupBy(*LINE_KEY).agg(F.max(version).alias("next")), LINE_KEY
    )
    first_changes = first_changes.against(ledger)
    return (
        with_maxima_before(changes, LINE_KEY, ["inverted"], next=version)
        .filter(~has_change_type(DELETE))
        .unionByName(first_changes.attach(ledger), allowMissingColumns=True)
        .unionByName(first_changes.excluding(ledger), allowMissingColumns=True)
        .selectExpr(
            *LEDGER_SCHEMA.names,
            "change_id as from_change_id",
            "changed_at as valid_from",
            "next.change_id as to_change_id",
            "next.changed_at as valid_to",
        )
    )


def _get_changed_keys(ledger: DataFrame, feed: DataFrame) -> Groups:
    return Groups.of(
        filter_valid_changes(feed).select(*LINE_KEY).distinct(), LINE_KEY
    ).against(ledger)


def _get_upserted_lines(feed: DataFrame) -> DataFrame:
    return (
        get_latest_changes(feed)
        .filter(~has_change_type(DELETE))
        .select(LEDGER_SCHEMA.names)
    )


def _compute_line_deltas(
    ledger: DataFrame, feed: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the lines that the feed removes (`sign` = -1) and adds (`sign` = 1)."""
    removed = _get_changed_keys(ledger, feed).matching(
        ledger.select(*LINE_KEY, *columns)
    )
    added = _get_upserted_lines(feed).select(*LINE_KEY, *columns)
    return removed.withColumn("sign", F.lit(-1)).unionByName(
        added.withColumn("sign", F.lit(1))
    )
