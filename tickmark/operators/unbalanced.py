"""The unbalanced-journal report: lines of journals whose debits and credits don't net to zero."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickmark.functions import money
from tickmark.functions.keys import null_safe_key
from tickmark.operators.joins import Groups
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, JOURNAL, LINE

REPORT_COLUMNS = [JOURNAL, LINE, DATE, ACCOUNT, AMOUNT]
REPORT_ORDER = [JOURNAL, LINE]


@dataclass(frozen=True)
class BalanceRule:
    """A definition of "unbalanced": which lines are included and which totals are flagged."""

    keeps: Callable[[Column], Column]
    flags: Callable[[Column], Column]
    skips_nan: bool = False


# Flags totals of at least a cent after half-up rounding. A NaN amount makes its journal unbalanced.
CENTS = BalanceRule(keeps=lambda amount: amount != 0, flags=money.is_off)

# Flags totals above the floating-point tolerance, which catches sub-cent imbalances. The abs()
# prevents predicate pushdown: Parquet statistics exclude NaN, so a file whose other amounts are all
# within the tolerance would be skipped.
EPSILON = BalanceRule(
    keeps=lambda amount: F.abs(amount) > money.EPSILON,
    flags=lambda total: F.abs(total) > money.EPSILON,
)

# Flags totals of at least a cent after half-even rounding. Lines with null or NaN amounts are
# reported but don't contribute to the total.
HALF_EVEN = BalanceRule(
    keeps=lambda amount: amount.isNull() | (amount != 0),
    flags=lambda total: (F.abs(total) > money.HALF_CENT) & ~F.isnan(total),
    skips_nan=True,
)

# Same as CENTS, but excludes NaN and infinite amounts.
FINITE_CENTS = BalanceRule(
    keeps=lambda amount: (amount != 0) & (F.abs(amount) < float("inf")),
    flags=money.is_off,
)

# Flags any non-zero total. Intended for ledgers with decimal amounts.
EXACT = BalanceRule(keeps=lambda amount: amount != 0, flags=lambda total: total != 0)


def filter_eligible_lines(ledger: DataFrame, rule: BalanceRule = CENTS) -> DataFrame:
    """Return the lines that the rule includes."""
    return ledger.filter(rule.keeps(F.col(AMOUNT)))


def compute_journal_totals(ledger: DataFrame) -> DataFrame:
    """Count and sum the non-zero lines per journal id, including the null id.

    `magnitude` is the absolute total rounded to cents.
    """
    rounded_total = money.in_cents(money.exact_sum(AMOUNT)).cast("double")
    return (
        filter_eligible_lines(ledger)
        .groupBy(JOURNAL)
        .agg(
            F.count("*").alias("line_count"),
            money.propagating_sum(AMOUNT).alias("total"),
            F.abs(rounded_total + money.non_finite_sum(AMOUNT)).alias("magnitude"),
        )
    )


def evaluate_journals(
    ledger: DataFrame, rule: BalanceRule = CENTS, *group_cols: str
) -> DataFrame:
    """Compute each journal's `line_count`, `total` and `unbalanced` flag under the rule.

    Lines without a journal id are excluded. With `group_cols`, a journal is evaluated separately
    for each combination of their values. The ledger may be a streaming DataFrame.
    """
    return (
        filter_eligible_lines(ledger, rule)
        .filter(F.col(JOURNAL).isNotNull())
        .groupBy(JOURNAL, *group_cols)
        .agg(
            F.count("*").alias("line_count"), _sum_amounts(ledger, rule).alias("total")
        )
        .withColumn("unbalanced", rule.flags(F.col("total")))
    )


def find_unbalanced_journals(
    ledger: DataFrame, rule: BalanceRule = CENTS, *group_cols: str
) -> DataFrame:
    """Return the journals flagged by the rule, with their `line_count` and `total`."""
    return (
        evaluate_journals(ledger, rule, *group_cols)
        .filter("unbalanced")
        .drop("unbalanced")
    )


def find_unbalanced_lines(
    ledger: DataFrame, rule: BalanceRule = CENTS, *group_cols: str
) -> DataFrame:
    """Return the lines of the journals flagged by the rule, in no particular order.

    The ledger is scanned twice, first for ids and amounts only. This is much cheaper than a window,
    which would shuffle every line and send the largest journal to a single task.
    """
    group_keys = {f"_{name}": null_safe_key(name) for name in group_cols}
    keyed_df = ledger.select(*REPORT_COLUMNS, *group_cols).withColumns(group_keys)
    journals = find_unbalanced_journals(keyed_df, rule, *group_keys).drop("total")
    flagged_groups = Groups.of(journals, [JOURNAL, *group_keys], "line_count")
    return flagged_groups.matching(filter_eligible_lines(keyed_df, rule)).drop(
        *group_keys
    )


def _sum_amounts(ledger: DataFrame, rule: BalanceRule) -> Column:
    if isinstance(ledger.select(AMOUNT).schema[0].dataType, DecimalType):
        return F.sum(AMOUNT)
    return money.propagating_sum(
        money.nan_to_zero(AMOUNT) if rule.skips_nan else AMOUNT
    )
