"""Account suggestions from past postings, used to impute missing accounts and flag unusual ones.

A line's context is its unit, its side (debit or credit), its position in the journal and the first
account on the journal's opposite side. The model suggests the most frequent account for that
context, backing off to a more general context if it is unseen. A line's own account is not used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import all_not_null
from tickmark.operators.joins import Groups
from tickmark.sources import scratch
from tickmark.sources.schemas import (
    ACCOUNT,
    LINE_KEY,
    AMOUNT,
    JOURNAL,
    LINE,
    UNIT,
    YEAR,
)

# Context columns for each backoff level, from most to least specific.
BACKOFF_LEVELS = [
    ["unit", "side", "place", "opposite"],
    ["unit", "side", "opposite"],
    ["side", "place", "opposite"],
    [],
]
CONTEXT_COLUMNS = BACKOFF_LEVELS[0]


def suggest_accounts(
    ledger: DataFrame, training_years: Sequence[str], year: str
) -> DataFrame:
    """Return the posted and suggested account for each line in `year` with a unique line key."""
    if year in training_years:
        raise ValueError(f"{year} cannot be a training year too")
    is_target = F.col(YEAR) == year
    is_training = F.col(YEAR).isin(*training_years) & F.col(ACCOUNT).isNotNull()
    lines = _with_context(
        ledger.filter(is_target | is_training).withColumn("is_new", is_target)
    )
    target_lines = (
        lines.filter(F.col("is_new") & all_not_null(LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max(ACCOUNT).alias("posted_account"),
            F.max(F.xxhash64(*CONTEXT_COLUMNS)).alias("situation"),
        )
        .filter("copies = 1")
    )
    predictions = _predict_by_context(lines).look_up(target_lines)
    return predictions.select(*LINE_KEY, "posted_account", "suggested_account")


def _with_context(ledger: DataFrame) -> DataFrame:
    """Add the `CONTEXT_COLUMNS`, computed separately for a journal's training and target lines."""
    lines = ledger.select(
        *[F.expr(f"if(is_new, {name}, null) as {name}") for name in LINE_KEY],
        ACCOUNT,
        "is_new",
        F.expr(f"if({JOURNAL} is null, null, xxhash64({JOURNAL}, is_new)) as entry"),
        F.xxhash64(UNIT).alias("unit"),
        F.signum(money.round_amount(AMOUNT)).cast("int").alias("side"),
        F.expr(f"coalesce(try_cast({LINE} as int), 0) as number"),
    )
    # Pack the line number (high bits) and account hash (low bits) so min() finds the first account.
    packed_key = f"(bigint(number) << 32) | (hash({ACCOUNT}) & 4294967295)"
    journal_summaries = lines.groupBy("entry").agg(
        F.count("*").alias("line_count"),
        F.expr(f"min({packed_key}) filter (where side > 0) << 32 as first_debit"),
        F.expr(f"min({packed_key}) filter (where side < 0) << 32 as first_credit"),
    )
    return (
        Groups.of(journal_summaries, ["entry"], "line_count")
        .look_up(lines)
        .withColumn("place", F.expr("hash(least(number, 3), number >= line_count)"))
        .withColumn(
            "opposite", F.expr("coalesce(if(side > 0, first_credit, first_debit), 0)")
        )
    )


def _predict_by_context(lines: DataFrame) -> Groups:
    """Predict the `suggested_account` for each context that occurs in the target lines."""
    context_counts = scratch.checkpoint(
        lines.groupBy(
            *CONTEXT_COLUMNS, F.expr(f"if(is_new, null, {ACCOUNT}) as account")
        ).count()
    )
    backoff_keys = [
        F.xxhash64(F.lit(level), *columns)
        for level, columns in enumerate(BACKOFF_LEVELS)
    ]
    backoff_counts = context_counts.select(
        F.xxhash64(*CONTEXT_COLUMNS).alias("situation"),
        F.posexplode(F.array(*backoff_keys)).alias("looseness", "description"),
        "account",
        "count",
    )
    most_frequent_accounts = (
        backoff_counts.groupBy("description", "account")
        .agg(F.sum("count").alias("uses"), F.count("*").alias("situations"))
        .groupBy("description")
        .agg(
            F.expr(
                "max(if(account is null, null, struct(uses, account))).account as habit"
            ),
            F.expr("sum(situations) filter (where account is null) as askers"),
        )
        .filter("habit is not null and askers > 0")
    )
    predictions = (
        Groups.of(most_frequent_accounts, ["description"], "askers")
        .attach(backoff_counts.filter("account is null"))
        .groupBy("situation")
        .agg(
            F.expr("min_by(habit, looseness) as suggested_account"),
            F.max("count").alias("count"),
        )
    )
    return Groups.of(predictions, ["situation"], "count")
