"""Standard journal entry tests that flag journals for audit review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null
from tickmark.operators.joins import Groups
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, JOURNAL, UNIT, YEAR

ENTRY_TESTS = [
    "on_weekend",
    "at_year_end",
    "round_amount",
    "one_off_account",
    "revenue_debit",
]
YEAR_END_FROM = "-12-29"
ROUND_MULTIPLE = 1_000
SATURDAY = 5


def flag_journals(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Return journals with a line matching any of the `ENTRY_TESTS`, with one flag per test.

    An account is one-off if no other journal uses it in that unit. Only valid dates and years
    qualify, and null, NaN and infinite amounts are treated as 0.
    """
    lines = ledger.select(JOURNAL, UNIT, YEAR, DATE, ACCOUNT, AMOUNT).filter(
        F.isnotnull(JOURNAL)
    )
    revenue_accounts = chart.filter("account_type = 'revenue'").selectExpr(
        f"account_number as {ACCOUNT}"
    )
    revenue_accounts = Groups.of(
        revenue_accounts.withColumn("is_revenue", F.lit(True)), [ACCOUNT]
    )
    amount, day = F.col("amount"), F.col("day")
    is_year_end = F.col(DATE) >= F.concat(YEAR, F.lit(YEAR_END_FROM))
    flags = {
        "on_weekend": F.weekday(day) >= SATURDAY,
        "at_year_end": is_year_end
        & day.isNotNull()
        & dates.parse_year(YEAR).isNotNull(),
        "round_amount": (amount != 0) & (amount % ROUND_MULTIPLE == 0),
        "revenue_debit": (amount > 0) & F.col("is_revenue"),
    }
    one_off_account_journals = (
        lines.filter(all_not_null([UNIT, ACCOUNT]))
        .groupBy(UNIT, ACCOUNT)
        .agg(F.min(JOURNAL).alias(JOURNAL), F.max(JOURNAL).alias("last"))
        .filter(F.col(JOURNAL) == F.col("last"))
        .select(JOURNAL)
        .distinct()
    )
    return (
        revenue_accounts.against(lines)
        .look_up(lines)
        .withColumns(
            {"amount": money.round_amount(AMOUNT), "day": dates.parse_date(DATE)}
        )
        .groupBy(JOURNAL)
        .agg(
            F.count("*").alias("line_count"),
            money.finite_sum(money.debits(AMOUNT)).alias("debit_total"),
            *[F.bool_or(flag).alias(name) for name, flag in flags.items()],
        )
        .join(
            one_off_account_journals.withColumn("one_off_account", F.lit(True)),
            JOURNAL,
            "left",
        )
        .fillna(False, ENTRY_TESTS)
        .filter(" or ".join(ENTRY_TESTS))
        .select(JOURNAL, "line_count", "debit_total", *ENTRY_TESTS)
    )


def summary(flagged_journals: DataFrame) -> DataFrame:
    """Count the journals flagged by each `test`."""
    counts = flagged_journals.agg(
        *[F.count_if(name).alias(name) for name in ENTRY_TESTS]
    )
    return counts.unpivot([], ENTRY_TESTS, "test", "journal_count")
