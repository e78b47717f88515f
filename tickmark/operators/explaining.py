"""Find a small subset of an unreconciled account's lines that sums exactly to its difference.

All single lines and pairs of lines are checked in linear time, regardless of account size. Larger
subsets are checked only when they share a cause: the surplus copies of duplicate lines, the lines
of one journal, or all lines of the account. Arbitrary larger subsets are skipped because, among a
few hundred lines, some three sum to almost any amount by chance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import alias_columns
from tickmark.operators import accounts
from tickmark.operators.joins import Groups
from tickmark.sources import scratch
from tickmark.sources.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    DATE,
    JOURNAL,
    LEDGER_KEY,
    LINE,
)

LINE_COLUMNS = [JOURNAL, LINE, DATE, AMOUNT]

# Subset types, in tie-breaking order for subsets of equal size.
BASES = ["one_line", "repeated_lines", "one_journal", "all_lines", "two_lines"]
COPIES_PER_LOT = 100_000


def find_explaining_lines(ledger: DataFrame, balance: DataFrame) -> DataFrame:
    """Return the smallest subset found whose removal would reconcile each unreconciled account.

    The result has one row per line. `basis` is one of `BASES`, and `set_size` is the number of
    lines, with no upper limit. An account with no matching subset gets a single row with the basis
    'unexplained' and null line columns.
    """
    unreconciled = Groups.of(
        accounts.find_unreconciled_accounts(ledger, balance).select(
            *alias_columns(ACCOUNT_KEY, LEDGER_KEY),
            "line_count",
            "difference",
            F.monotonically_increasing_id().alias("account"),
        ),
        LEDGER_KEY,
        "line_count",
    )
    lines = (
        unreconciled.attach(ledger.select(*LEDGER_KEY, *LINE_COLUMNS))
        .select("account", *LINE_COLUMNS, money.round_amount(AMOUNT).alias("amount"))
        .filter("amount != 0")
    )
    duplicates = scratch.checkpoint(_find_duplicate_lines(lines))
    differences = Groups.of(
        unreconciled.table.drop(*LEDGER_KEY), ["account"], "line_count"
    )
    best_subsets = _select_smallest_candidates(
        _find_amount_candidates(lines, differences),
        _find_cause_candidates(lines, duplicates, differences),
    )
    subset_lines = _members(best_subsets.attach(lines), best_subsets.attach(duplicates))
    return unreconciled.table.join(subset_lines, "account", "left").select(
        *alias_columns(LEDGER_KEY, ACCOUNT_KEY),
        *money.as_doubles("difference"),
        F.expr("coalesce(basis, 'unexplained') as basis"),
        F.expr("coalesce(set_size, 0) as set_size"),
        *LINE_COLUMNS,
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each duplicated line with its number of `surplus` copies."""
    duplicates = lines.groupBy("account", *LINE_COLUMNS).count().filter("count > 1")
    return duplicates.withColumn("surplus", F.col("count") - 1).drop("count")


def _find_amount_candidates(lines: DataFrame, differences: Groups) -> DataFrame:
    """Find single amounts and (`low`, `high`) pairs that sum to the account's difference.

    Two amounts sum to the difference if they are symmetric around half of it, so grouping by the
    distance from that midpoint finds the pairs without a self-join.
    """
    amounts = differences.look_up(lines.groupBy("account", "amount").count())
    return (
        amounts.withColumn("exact", money.to_decimal("amount"))
        .withColumn("distance", F.expr("abs(exact + exact - difference)"))
        .groupBy("account", "line_count", "distance")
        .agg(
            F.expr("max(amount) filter (where exact = difference) as alone"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.sum("count").alias("lines"),
        )
        .filter("alone is not null or low != high or (distance = 0 and lines > 1)")
        .selectExpr(
            "account",
            "line_count",
            "if(alone is null, 'two_lines', 'one_line') as basis",
            "if(alone is null, 2L, 1L) as set_size",
            "coalesce(alone, low) as low",
            "coalesce(alone, high) as high",
        )
    )


def _find_cause_candidates(
    lines: DataFrame, duplicates: DataFrame, differences: Groups
) -> DataFrame:
    """Find each `journal`, entire account or set of surplus copies that sums to the difference."""
    journal_totals = lines.groupBy("account", F.col(JOURNAL).alias("journal")).agg(
        F.lit("one_journal").alias("basis"),
        F.count("*").alias("set_size"),
        money.exact_sum(AMOUNT).alias("total"),
    )
    account_totals = journal_totals.groupBy("account").agg(
        F.lit("all_lines").alias("basis"),
        F.sum("set_size").alias("set_size"),
        F.sum("total").alias("total"),
    )
    duplicate_totals = duplicates.groupBy("account").agg(
        F.lit("repeated_lines").alias("basis"),
        F.sum("surplus").alias("set_size"),
        money.exact_sum(AMOUNT, times="surplus").alias("total"),
    )
    candidates = journal_totals.unionByName(
        account_totals.union(duplicate_totals), allowMissingColumns=True
    )
    # Lines with a null id do not form a journal. A separate filter would be pushed down and cause
    # a second scan.
    is_valid_subset = "basis != 'one_journal' or journal is not null"
    return differences.look_up(candidates).filter(
        f"if({is_valid_subset}, total, null) = difference"
    )


def _select_smallest_candidates(
    amount_candidates: DataFrame, cause_candidates: DataFrame
) -> Groups:
    preference = F.array_position(F.lit(BASES), F.col("basis")).alias("preference")
    candidate = F.struct("set_size", preference, "basis", "low", "high", "journal")
    best_subsets = (
        amount_candidates.unionByName(cause_candidates, allowMissingColumns=True)
        .groupBy("account", "line_count")
        .agg(F.min(candidate).alias("set"))
        .select("account", "line_count", "set.*")
    )
    return Groups.of(best_subsets, ["account"], "line_count")


def _members(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the lines in each account's selected subset, taking the first when amounts tie."""
    # A constant rank limit lets Spark truncate each group before the shuffle, so no task receives
    # a whole group.
    amount_window = Window.partitionBy("account", "amount").orderBy(*LINE_COLUMNS)
    amount_matches = (
        lines.filter("amount in (low, high)")
        .withColumn("copy", F.row_number().over(amount_window))
        .filter("copy <= 2 and copy <= if(low != high, 1, set_size)")
    )
    cause_matches = lines.filter(f"{JOURNAL} = journal or basis = 'all_lines'")
    # Explode the copies in batches, since they may not fit in a single array.
    surplus_copies = (
        duplicates.filter("basis = 'repeated_lines'")
        .withColumn("lot", F.expr(f"explode(sequence(1L, surplus, {COPIES_PER_LOT}L))"))
        .withColumn("last", F.least(F.col("lot") + COPIES_PER_LOT - 1, "surplus"))
        .withColumn("copy", F.explode(F.sequence("lot", "last")))
    )
    return amount_matches.unionByName(
        cause_matches, allowMissingColumns=True
    ).unionByName(surplus_copies, allowMissingColumns=True)
