"""Standard audit procedures on ledger lines: cut-off, Benford's law, sampling and scoping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, alias_columns
from tickmark.operators.ordering import with_prefix_sum
from tickmark.operators.unbalanced import REPORT_COLUMNS
from tickmark.sources.schemas import (
    ACCOUNT,
    ACCOUNT_KEY,
    AMOUNT,
    DATE,
    JOURNAL,
    LEDGER_KEY,
    UNIT,
    YEAR,
)

SAMPLING_INTERVAL = 100_000

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_out_of_year_postings(ledger: DataFrame) -> DataFrame:
    """Aggregate lines dated outside their fiscal year, per account and `dated_year`."""
    has_year_mismatch = ~F.col(DATE).startswith(F.col(YEAR))
    dated_year = F.when(has_year_mismatch, F.year(dates.parse_date(DATE)))
    return (
        ledger.withColumn("dated_year", dated_year)
        .filter(F.col("dated_year") != dates.parse_year(YEAR))
        .groupBy(*alias_columns(LEDGER_KEY, ACCOUNT_KEY), "dated_year")
        .agg(F.count("*").alias("line_count"), money.finite_sum(AMOUNT).alias("amount"))
    )


def run_benford_test(ledger: DataFrame) -> DataFrame:
    """Compare each unit's leading digits with Benford's law, for absolute amounts of 1 or more."""
    # Integers cast to strings faster than doubles, so use doubles only where a bigint may overflow.
    digits_expr = "if(magnitude < 1e18, string(bigint(magnitude)), string(magnitude))"
    return (
        ledger.withColumn("magnitude", F.abs(AMOUNT))
        .filter(
            F.col(UNIT).isNotNull()
            & (F.col("magnitude") >= 1)
            & money.is_finite(AMOUNT)
        )
        .groupBy(UNIT, F.expr(f"ascii({digits_expr}) - ascii('0') as digit"))
        .count()
        .groupBy(F.col(UNIT).alias("business_unit_code"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(digit, count))) as counts"),
            F.sum("count").alias("unit_lines"),
        )
        .withColumn("digit", F.expr("explode(sequence(1, 9))"))
        .withColumn("line_count", F.expr("coalesce(counts[digit], 0)"))
        .selectExpr(
            "business_unit_code",
            "digit",
            "line_count",
            "line_count / unit_lines as observed_share",
            "log10(1 + 1 / digit) as expected_share",
        )
    )


def sample_monetary_units(
    ledger: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Select the lines where the cumulative absolute amount reaches a multiple of `interval`.

    `first_point` is the one-based index of the first such multiple, and `point_count` is how many
    fall within the line.
    """
    lines = ledger.filter(money.is_finite(AMOUNT) & (F.col(AMOUNT) != 0)).select(
        REPORT_COLUMNS
    )
    abs_amount = money.to_decimal(f"abs({AMOUNT})")
    points_before = f"before div {interval}"
    points_after = f"(before + own) div {interval}"
    return (
        with_prefix_sum(lines, REPORT_COLUMNS, abs_amount)
        .withColumn("own", abs_amount)
        .selectExpr(
            *REPORT_COLUMNS,
            f"{points_before} + 1 first_point",
            f"{points_after} - {points_before} point_count",
        )
        .filter("point_count > 0")
    )


def estimate_journal_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct journals per account and year, plus an all-years rollup with a null year.

    The rollup merges the yearly sketches, so the ledger is sketched only once.
    """
    yearly_sketches = (
        ledger.filter(all_not_null([ACCOUNT, YEAR, JOURNAL]))
        # Hash the id first, because sketches ignore empty strings.
        .select(ACCOUNT, YEAR, F.xxhash64(JOURNAL).alias("journal"))
        .groupBy(ACCOUNT, YEAR)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("journal", SKETCH_BITS).alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on input order. Merging the sketch with itself makes
    # the estimate depend only on the set of journals.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        yearly_sketches.withColumn(
            "fiscal_year", F.expr(f"explode(array({YEAR}, null))")
        )
        .groupBy(F.col(ACCOUNT).alias("account_number"), "fiscal_year")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(merged_sketch).alias("journal_estimate"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of non-zero absolute amounts per account, without interpolation."""
    estimates = F.percentile_approx(
        F.abs(AMOUNT), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.filter(
            F.col(ACCOUNT).isNotNull() & (F.col(AMOUNT) != 0) & money.is_finite(AMOUNT)
        )
        .groupBy(F.col(ACCOUNT).alias("account_number"))
        .agg(
            F.count("*").alias("line_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
