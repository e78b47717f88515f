"""Analytical review: forecast each account's activity from its historical linear trend."""

from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, alias_columns
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, UNIT


def forecast_activity(
    ledger: DataFrame, year: int, history_years: int = 2
) -> DataFrame:
    """Return forecast and actual activity per unit and account with lines in the history period.

    The forecast extrapolates a least-squares fit to the prior years' monthly totals. It is a
    weighted sum of those totals, so it needs one aggregation and no gap filling for empty months.
    """
    history_months = 12 * history_years
    slope, intercept, divisor = _compute_month_weights(history_months)
    weight = f"if(month <= {history_months}, {slope} * month + {intercept}, 0)"
    return (
        ledger.filter(all_not_null([UNIT, ACCOUNT]))
        .filter(
            (F.col(DATE) >= f"{year - history_years:04d}")
            & (F.col(DATE) < f"{year + 1:04d}")
        )
        .withColumn("day", dates.parse_date(DATE))
        .withColumn(
            "month", F.expr(f"(year(day) - {year - history_years}) * 12 + month(day)")
        )
        .groupBy(
            *alias_columns([UNIT, ACCOUNT], ["business_unit_code", "account_number"])
        )
        .agg(
            (money.finite_sum(AMOUNT, times=weight) / divisor).alias(
                "expected_activity"
            ),
            money.finite_sum(AMOUNT, times=f"int(month > {history_months})").alias(
                "actual_activity"
            ),
            F.min("month").alias("first_month"),
        )
        .filter(F.col("first_month") <= history_months)
        .drop("first_month")
    )


def _compute_month_weights(num_months: int) -> tuple[int, int, int]:
    """Return integers (a, b, c) giving month m the weight (a * m + b) / c in a 12-month forecast."""
    mean = Fraction(num_months + 1, 2)
    sum_of_squares = sum((month - mean) ** 2 for month in range(1, num_months + 1))
    slope = (
        sum(month - mean for month in range(num_months + 1, num_months + 13))
        / sum_of_squares
    )
    intercept = Fraction(12, num_months) - slope * mean
    divisor = lcm(slope.denominator, intercept.denominator)
    return int(slope * divisor), int(intercept * divisor), divisor
