"""Drill-downs for the completeness report: unreconciled accounts, causes and balances over time.

Null, NaN and infinite amounts are treated as 0 throughout this module.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, normalize_text, alias_columns
from tickmark.operators import imbalances, totals
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import pair_by_rank
from tickmark.operators.totals import FIGURES, REPORT_FIGURES
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    BALANCE_KEY,
    DATE,
    ENDING,
    JOURNAL,
    LEDGER_KEY,
    LINE,
    OPENING,
    UNIT_YEAR,
)

EVIDENCE_ORDER = [*LEDGER_KEY, JOURNAL, LINE]

# Account types whose ending balance carries forward as the next year's opening balance.
CARRY_FORWARD_TYPES = ["asset", "liability"]


def compute_account_totals(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return exact decimal totals and `difference` for each non-null account key in either table.

    `line_count` and `row_count` are the account's row counts in the ledger and the trial balance.
    """
    return _reconcile_non_null_keys(totals.aggregate_ledger(ledger), balance)


def find_unreconciled_accounts(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return the `compute_account_totals` rows with a difference of at least one cent."""
    return compute_account_totals(ledger, balance).filter(money.is_off("difference"))


def prepare_ledger_join(accounts: DataFrame, *columns: Column | str) -> Groups:
    """Key the `compute_account_totals` rows that have ledger lines by the ledger's join keys."""
    active_accounts = accounts.filter("line_count > 0")
    keyed = active_accounts.select(
        *alias_columns(ACCOUNT_KEY, LEDGER_KEY), "line_count", *columns
    )
    return Groups.of(keyed, LEDGER_KEY, "line_count")


def build_figure_aggregates() -> list[Column]:
    """Build aggregates that sum `compute_account_totals` rows and cast to double for reporting."""
    return [F.expr(f"double(sum({name})) as {name}") for name in REPORT_FIGURES]


def find_exceptions(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """The failing accounts, which table has them, and their lines in unbalanced journals."""
    status = (
        F.when(F.col("row_count") == 0, "ledger_only")
        .when(F.col("line_count") == 0, "balance_only")
        .otherwise("mismatch")
    )
    return (
        _totals_with_unbalanced_lines(ledger, balance)
        .filter(money.is_off("difference"))
        .select(
            *ACCOUNT_KEY,
            *money.as_doubles(*REPORT_FIGURES),
            status.alias("status"),
            "line_count",
            "unbalanced_line_count",
        )
    )


def find_exception_lines(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return every ledger line on an unreconciled account, with that account's `difference`."""
    accounts = prepare_ledger_join(
        find_unreconciled_accounts(ledger, balance), *money.as_doubles("difference")
    )
    return accounts.attach(ledger).select(*ledger.columns, "difference")


def build_scorecard(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Roll up the completeness and imbalance findings by unit and year, by unit, and overall."""
    is_unreconciled = money.is_off("difference")
    metrics = {
        "account_count": F.lit(1),
        "failing_accounts": is_unreconciled.cast("int"),
        "absolute_difference": F.when(is_unreconciled, F.abs("difference")),
        "line_count": F.col("line_count"),
        "unbalanced_line_count": F.col("unbalanced_line_count"),
    }
    accounts = _totals_with_unbalanced_lines(ledger, balance).withColumns(metrics)
    # A rollup of empty input has no grand total, so add a placeholder row and drop its subtotals.
    placeholder_row = ledger.sparkSession.range(1, numPartitions=1).select()
    return (
        accounts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*UNIT_YEAR)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'unit_year', 1, 'unit', 'all') as summary_level"
            ),
            *[F.expr(f"coalesce(sum({name}), 0) as {name}") for name in metrics],
        )
        .filter("account_count > 0 or summary_level = 'all'")
        .withColumn("absolute_difference", F.col("absolute_difference").cast("double"))
        .select("summary_level", *UNIT_YEAR, *metrics)
    )


def reconcile_normalized_keys(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Reconcile on trimmed, case-normalized keys, counting each key's raw variants as `spellings`.

    Normalization runs after aggregation, so once per account rather than once per line.
    """
    return (
        compute_account_totals(ledger, balance)
        .withColumns({name: normalize_text(name) for name in ACCOUNT_KEY})
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *build_figure_aggregates(),
            F.count("*").alias("spellings"),
            F.bool_and(all_not_null(ACCOUNT_KEY)).alias("is_whole"),
        )
        .filter("is_whole")
        .drop("is_whole")
    )


def find_offsetting_differences(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return pairs of accounts in the same unit and year whose differences offset to the cent."""
    accounts = find_unreconciled_accounts(ledger, balance).withColumns(
        {
            "amount": F.abs(money.in_cents("difference")),
            "is_over": F.col("difference") > 0,
        }
    )
    return pair_by_rank(
        accounts, [*UNIT_YEAR, "amount"], "is_over", ["account_number"]
    ).select(
        *UNIT_YEAR,
        F.col("plus.account_number").alias("over_account"),
        F.col("minus.account_number").alias("under_account"),
        *money.as_doubles("amount"),
    )


def check_footing(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Check that the opening, activity and ending totals each net to zero per unit and year.

    Null is treated as a regular key value.
    """
    figure_columns = dict(zip(["opening", "activity", "ending"], FIGURES))
    return totals.reconcile_tables(ledger, balance, UNIT_YEAR).select(
        *UNIT_YEAR,
        *[
            F.expr(f"double({figure}) as {name}_total")
            for name, figure in figure_columns.items()
        ],
        *[
            (~money.is_off(figure)).alias(f"{name}_ok")
            for name, figure in figure_columns.items()
        ],
    )


def find_rollforward_gaps(balance: DataFrame, chart: DataFrame) -> DataFrame:
    """Find asset and liability accounts whose opening balance differs from the prior year's ending.

    A year is checked only if the unit has such accounts in both that year and the prior one.
    """
    carry_forward_accounts = chart.filter(
        F.col("account_type").isin(CARRY_FORWARD_TYPES)
    ).select("account_number")
    # Unpivot each row into two: the opening balance in its own year, the ending balance in the next.
    unpivoted_balances = F.expr(
        f"stack(2, year, false, {OPENING}, null, year + 1, true, null, {ENDING})"
        " as (tested_year, is_prior, opening, ending)"
    )
    accounts = (
        balance.select(*alias_columns(BALANCE_KEY, ACCOUNT_KEY), OPENING, ENDING)
        .withColumn("year", dates.parse_year("fiscal_year"))
        .filter(all_not_null(["business_unit_code", "year"]))
        .select("business_unit_code", "account_number", unpivoted_balances)
        .groupBy("business_unit_code", "tested_year", "account_number")
        .agg(
            money.exact_sum("ending").alias("prior_ending"),
            money.exact_sum("opening").alias("opening_balance"),
            F.expr("bool_or(is_prior) as in_prior"),
            F.expr("bool_or(not is_prior) as in_tested"),
        )
        .join(carry_forward_accounts, "account_number", "left_semi")
    )
    # Window partition size is bounded by the number of accounts in the chart of accounts.
    window = Window.partitionBy("business_unit_code", "tested_year")
    has_both_years = F.max("in_prior").over(window) & F.max("in_tested").over(window)
    return (
        accounts.withColumn("is_tested", has_both_years)
        .withColumn("gap", F.col("opening_balance") - F.col("prior_ending"))
        .filter(F.col("is_tested") & money.is_off("gap"))
        .withColumn("fiscal_year", dates.year_text(F.col("tested_year")))
        .select(
            *ACCOUNT_KEY, *money.as_doubles("prior_ending", "opening_balance", "gap")
        )
    )


def compute_monthly_balances(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return debits, credits and the closing balance for each account and month with lines."""
    monthly_totals = (
        ledger.filter(all_not_null(LEDGER_KEY))
        .groupBy(
            *alias_columns(LEDGER_KEY, ACCOUNT_KEY),
            dates.parse_month(DATE).alias("month"),
        )
        .agg(
            money.exact_sum(money.debits(AMOUNT)).alias("debits"),
            money.exact_sum(money.credits(AMOUNT)).alias("credits"),
        )
    )
    # Each window partition has one row per month. The null month sorts last, which excludes undated
    # lines from every month's running total.
    running_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.asc_nulls_last("month"))
    return (
        monthly_totals.withColumn(
            "moved", F.expr("sum(debits + credits)").over(running_window)
        )
        .filter("month is not null")
        .join(totals.aggregate_balance(balance), ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            F.col("month").alias("posting_month"),
            *money.as_doubles("debits", "credits"),
            F.expr("double(coalesce(opening_balance, 0) + moved) as closing_balance"),
        )
    )


def _reconcile_non_null_keys(ledger_totals: DataFrame, balance: DataFrame) -> DataFrame:
    keys_not_null = all_not_null(ACCOUNT_KEY)
    return totals.reconcile_totals(
        ledger_totals.filter(keys_not_null),
        totals.aggregate_balance(balance).filter(keys_not_null),
    )


def _totals_with_unbalanced_lines(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    unbalanced_journals = imbalances.keyed_like_lines(
        imbalances.find_imbalances(ledger)
    )
    line_counts = (
        unbalanced_journals.matching(ledger.select(*LEDGER_KEY, JOURNAL))
        .groupBy(*alias_columns(LEDGER_KEY, ACCOUNT_KEY))
        .agg(F.count("*").alias("unbalanced_line_count"))
    )
    return _reconcile_non_null_keys(
        totals.aggregate_ledger(ledger).join(line_counts, ACCOUNT_KEY, "left"), balance
    )
