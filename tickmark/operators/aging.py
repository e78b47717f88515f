"""Aging analysis of asset and liability balances at year end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, alias_columns
from tickmark.operators.accounts import CARRY_FORWARD_TYPES
from tickmark.operators.joins import Groups
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    BALANCE_KEY,
    DATE,
    LEDGER_KEY,
    OPENING,
    YEAR,
)

BAND_DAYS = 30
AGING_BANDS = ["days_0_30", "days_31_60", "days_61_90", "days_over_90"]


def compute_balance_aging(
    ledger: DataFrame, balance: DataFrame, chart: DataFrame
) -> DataFrame:
    """Split each account `balance` of at least one cent into aging bands and an `undated` remainder.

    Settlement is assumed to be FIFO, so the balance is allocated to the most recent lines with the
    same sign. Order within a band does not matter, so per-band sums are sufficient.
    Null, NaN and infinite amounts are treated as 0.
    """
    carry_forward_accounts = chart.filter(
        F.col("account_type").isin(CARRY_FORWARD_TYPES)
    ).select("account_number")
    year_end = F.make_date(dates.parse_year(YEAR), F.lit(12), F.lit(31))
    band = f"if(age is null, null, least(greatest(age - 1, 0) div {BAND_DAYS}, {len(AGING_BANDS) - 1}))"
    column_names = [*ACCOUNT_KEY, "amount", "band"]
    entries = (
        ledger.withColumn("age", F.datediff(year_end, dates.parse_date(DATE)))
        .select(alias_columns([*LEDGER_KEY, AMOUNT, band], column_names))
        .union(
            balance.select(alias_columns([*BALANCE_KEY, OPENING, "null"], column_names))
        )
    )
    cumulative_sums = [
        F.expr(f"sum(if(band <= {i} and total {op} 0, total, 0)) as {side}{i}")
        for i in range(len(AGING_BANDS))
        for side, op in [("debits", ">"), ("credits", "<")]
    ]
    allocated = [
        f"greatest(least(balance, debits{i}), credits{i})"
        for i in range(len(AGING_BANDS))
    ]
    band_bounds = zip(
        [*AGING_BANDS, "undated"], ["0", *allocated], [*allocated, "balance"]
    )
    return (
        Groups.of(carry_forward_accounts, ["account_number"])
        .against(entries)
        .matching(entries.filter(all_not_null(ACCOUNT_KEY)))
        .groupBy(*ACCOUNT_KEY, "band", F.col("amount") > 0)
        .agg(money.exact_sum("amount").alias("total"))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum("total").alias("balance"), *cumulative_sums)
        .filter(money.is_off("balance") & dates.parse_year("fiscal_year").isNotNull())
        .selectExpr(
            *ACCOUNT_KEY,
            "double(balance) as balance",
            *[f"double({end} - {start}) as {name}" for name, start, end in band_bounds],
        )
    )
