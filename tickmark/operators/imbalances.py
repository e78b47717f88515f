"""Follow up on the unbalanced-journal report by ranking imbalances and proposing corrections.

Throughout this module a journal is all lines that share an id, regardless of amount, and null,
NaN and infinite amounts are treated as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, alias_columns
from tickmark.operators import unbalanced
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import pair_by_rank
from tickmark.sources import scratch
from tickmark.sources.schemas import (
    ACCOUNT,
    AMOUNT,
    DATE,
    DOCUMENT,
    JOURNAL,
    LEDGER_SCHEMA,
    LINE,
    UNIT,
    UNIT_YEAR,
    YEAR,
)

# The account that proposed corrections are posted to, and the line number that identifies them.
CLEARING_ACCOUNT = "190000"
CORRECTION_LINE_NUMBER = "ADJ"


def find_imbalances(ledger: DataFrame) -> DataFrame:
    """Find journals unbalanced by a cent or more, with `line_count` and exact decimal `total`."""
    return (
        ledger.filter(F.col(JOURNAL).isNotNull())
        .groupBy(JOURNAL)
        .agg(
            F.count("*").alias("line_count"),
            money.exact_sum(AMOUNT).alias("total"),
            money.is_off(money.finite_sum(AMOUNT)).alias("is_off"),
        )
        .filter("is_off")
        .drop("is_off")
    )


def keyed_like_lines(journals: DataFrame, *columns: Column | str) -> Groups:
    """Prepare journals from `find_imbalances` for a join to their ledger lines."""
    return Groups.of(
        journals.select(JOURNAL, "line_count", *columns), [JOURNAL], "line_count"
    )


def largest(ledger: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` imbalances per unit and year, with their share of its absolute total.

    A null unit or year is treated as a regular grouping value.
    """
    journals = scratch.checkpoint(_find_imbalances_with_unit_year(ledger)).withColumns(
        {"magnitude": F.abs("total"), "unit_year": F.struct(*UNIT_YEAR)}
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a large group.
    rank_window = Window.partitionBy("unit_year").orderBy(F.desc("magnitude"), JOURNAL)
    ranked = journals.withColumn("imbalance_rank", F.row_number().over(rank_window))
    unit_year_totals = journals.groupBy("unit_year").agg(
        F.sum("magnitude").alias("whole")
    )
    return (
        ranked.filter(F.col("imbalance_rank") <= count)
        .join(unit_year_totals, "unit_year")
        .select(
            *UNIT_YEAR,
            "imbalance_rank",
            JOURNAL,
            *money.as_doubles("total"),
            F.expr("double(magnitude) / double(whole) as imbalance_share"),
        )
    )


def find_suspect_lines(ledger: DataFrame) -> DataFrame:
    """Find individual lines whose removal or sign flip would balance their journal."""
    total, amount = F.col("total"), F.col("amount")
    remedy = F.when(~money.is_off(total - amount), "remove").when(
        ~money.is_off(total - amount - amount), "flip_sign"
    )
    # Prefilter in floating point, with a tolerance for rounding error, so that nearly all lines
    # skip the decimal arithmetic.
    residual = (
        f"least(abs(journal_total - {AMOUNT}), abs(journal_total - 2 * {AMOUNT}))"
    )
    is_within_tolerance = f"{residual} < 0.01D + abs(journal_total) * 1e-12"
    journals = keyed_like_lines(
        find_imbalances(ledger), "total", F.expr("double(total) as journal_total")
    )
    return (
        journals.attach(ledger.select(*unbalanced.REPORT_COLUMNS))
        .withColumn("amount", money.to_decimal(AMOUNT))
        .withColumn("remedy", F.when(F.expr(is_within_tolerance), remedy))
        .filter("remedy is not null")
        .select(*unbalanced.REPORT_COLUMNS, "journal_total", "remedy")
    )


def find_offsetting_journals(ledger: DataFrame) -> DataFrame:
    """Pair journals in the same unit and year whose imbalances offset to the cent."""
    journals = (
        _find_imbalances_with_unit_year(ledger)
        .filter(all_not_null(UNIT_YEAR))
        .withColumns(
            {"amount": F.abs(money.in_cents("total")), "is_debit": F.col("total") > 0}
        )
    )
    return pair_by_rank(journals, [*UNIT_YEAR, "amount"], "is_debit", [JOURNAL]).select(
        *UNIT_YEAR,
        F.col("plus")[JOURNAL].alias("debit_journal_id"),
        F.col("minus")[JOURNAL].alias("credit_journal_id"),
        *money.as_doubles("amount"),
    )


def build_corrections(
    ledger: DataFrame, clearing_account: str = CLEARING_ACCOUNT
) -> DataFrame:
    """Build one balancing line per unbalanced journal, in the ledger schema."""
    header_aggregates = [F.min(name).alias(name) for name in (UNIT, DOCUMENT, YEAR)]
    latest_date = F.max(dates.parse_date(DATE)).cast("string").alias(DATE)
    journals = _aggregate_unbalanced_journals(
        ledger, [UNIT, DOCUMENT, YEAR, DATE], *header_aggregates, latest_date
    )
    return journals.withColumns(
        {
            LINE: F.lit(CORRECTION_LINE_NUMBER),
            ACCOUNT: F.lit(clearing_account),
            AMOUNT: F.expr("double(-total)"),
        }
    ).select(LEDGER_SCHEMA.names)


def find_monthly_imbalances(ledger: DataFrame) -> DataFrame:
    """Find the unbalanced posting months of journals that balance overall."""
    month = F.coalesce(dates.parse_month(DATE), F.lit("unknown"))
    # Nearly all months net to exactly zero and cannot affect the result, so filter them out before
    # the window function.
    return (
        ledger.filter(F.col(JOURNAL).isNotNull())
        .groupBy(JOURNAL, month.alias("posting_month"))
        .agg(
            F.count("*").alias("line_count"),
            money.finite_sum(AMOUNT).alias("month_total"),
            money.exact_sum(AMOUNT).alias("exact_total"),
        )
        .filter("month_total != 0")
        .withColumn("overall", F.sum("exact_total").over(Window.partitionBy(JOURNAL)))
        .filter(money.is_off("exact_total") & ~money.is_off("overall"))
        .drop("exact_total", "overall")
    )


def find_rule_disagreements(ledger: DataFrame) -> DataFrame:
    """Find journals flagged as unbalanced by some rules but not others."""
    amount, total = F.col(AMOUNT), F.col("total")
    return (
        ledger.filter(F.col(JOURNAL).isNotNull())
        .withColumn("above_noise", F.when(unbalanced.EPSILON.keeps(amount), amount))
        .groupBy(JOURNAL)
        .agg(
            money.finite_sum(AMOUNT).alias("total"),
            money.finite_sum("above_noise").alias("epsilon_total"),
        )
        .withColumns(
            {
                "by_cents": unbalanced.CENTS.flags(total),
                "by_half_even": unbalanced.HALF_EVEN.flags(total),
                "by_epsilon": unbalanced.EPSILON.flags(F.col("epsilon_total")),
            }
        )
        .filter("by_cents != by_half_even or by_cents != by_epsilon")
    )


def _find_imbalances_with_unit_year(ledger: DataFrame) -> DataFrame:
    return _aggregate_unbalanced_journals(
        ledger,
        [UNIT, YEAR],
        *alias_columns([f"min({UNIT})", f"min({YEAR})"], UNIT_YEAR),
    )


def _aggregate_unbalanced_journals(
    ledger: DataFrame, columns: list[str], *aggregates: Column
) -> DataFrame:
    """The unbalanced journals with their `total` and further aggregates over their lines.

    Spark finds the smallest of some texts by sorting the rows, which is left for these few lines.
    """
    lines = keyed_like_lines(find_imbalances(ledger)).matching(
        ledger.select(JOURNAL, AMOUNT, *columns)
    )
    return lines.groupBy(JOURNAL).agg(
        money.exact_sum(AMOUNT).alias("total"), *aggregates
    )
