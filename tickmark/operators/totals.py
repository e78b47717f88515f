"""Aggregation and reconciliation of the ledger and the trial balance by key.

Both tables are aggregated first, so the join sees one row per key regardless of line count and
reuses the aggregation shuffles. A key is `ACCOUNT_KEY` or a subset of its columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import alias_columns
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    BALANCE_KEY,
    ENDING,
    LEDGER_KEY,
    OPENING,
)

FIGURES = ["opening_balance", "activity", "ending_balance"]
DIFFERENCE = "opening_balance + activity - ending_balance"
REPORT_FIGURES = [*FIGURES, "difference"]

# Builds a measure's aggregate expressions from its amount column and output name.
SumStrategy = Callable[[str, str], list[Column]]


def exactly(amount: str, figure: str) -> list[Column]:
    """Sum as a decimal, treating null, NaN and infinite amounts as 0."""
    return [money.exact_sum(amount).alias(figure)]


def aggregate_ledger(
    ledger: DataFrame, key: Sequence[str] = ACCOUNT_KEY, how: SumStrategy = exactly
) -> DataFrame:
    """Compute `line_count` and `activity` per key, including null keys, for batch or streaming."""
    return ledger.groupBy(*_grouping_columns(LEDGER_KEY, key)).agg(
        F.expr("count(*) as line_count"), *how(AMOUNT, "activity")
    )


def aggregate_balance(
    balance: DataFrame, key: Sequence[str] = ACCOUNT_KEY, how: SumStrategy = exactly
) -> DataFrame:
    """Compute `row_count` and the opening and ending balances per key, including null keys."""
    return balance.groupBy(*_grouping_columns(BALANCE_KEY, key)).agg(
        F.expr("count(*) as row_count"),
        *how(OPENING, "opening_balance"),
        *how(ENDING, "ending_balance"),
    )


def reconcile_totals(
    ledger_totals: DataFrame,
    balance_totals: DataFrame,
    key: Sequence[str] = ACCOUNT_KEY,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the totals with `join_totals` and add their `difference`."""
    return join_totals(ledger_totals, balance_totals, key, nulls_match).selectExpr(
        "*", f"{DIFFERENCE} as difference"
    )


def join_totals(
    ledger_totals: DataFrame,
    balance_totals: DataFrame,
    key: Sequence[str] = ACCOUNT_KEY,
    nulls_match: bool = False,
) -> DataFrame:
    """Full outer join the ledger and trial balance totals, filling missing measures with 0."""
    equality_op = "<=>" if nulls_match else "="
    join_condition = " and ".join(
        f"ours.{name} {equality_op} theirs.{name}" for name in key
    )
    measure_cols = [
        name
        for name in [*ledger_totals.columns, *balance_totals.columns]
        if name not in key
    ]
    return (
        ledger_totals.alias("ours")
        .join(balance_totals.alias("theirs"), F.expr(join_condition), "full")
        .selectExpr(
            *[f"coalesce(ours.{name}, theirs.{name}) as {name}" for name in key],
            *[f"coalesce({name}, 0) as {name}" for name in measure_cols],
        )
    )


def reconcile_tables(
    ledger: DataFrame, balance: DataFrame, key: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Aggregate both tables with exact decimal sums and reconcile them using a null-safe join."""
    return reconcile_totals(
        aggregate_ledger(ledger, key),
        aggregate_balance(balance, key),
        key,
        nulls_match=True,
    )


def _grouping_columns(source_cols: Sequence[str], key: Sequence[str]) -> list[Column]:
    return alias_columns([source_cols[ACCOUNT_KEY.index(name)] for name in key], key)
