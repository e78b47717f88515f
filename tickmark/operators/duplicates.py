"""Detect duplicate and reversing journals. They balance, so neither report includes them.

A journal's content is the multiset of its lines' (unit, account, amount) triples. To avoid
collecting a journal into one row, its line hashes are summed into a fingerprint, which scales to
any journal size through partial aggregation. Journals with matching fingerprints are then compared
triple by triple to rule out hash collisions.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import null_safe_key
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import pair_by_rank
from tickmark.sources import scratch
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, JOURNAL, UNIT

TRIPLE = ["unit", "account", "amount"]
FINGERPRINT = ["print_a", "print_b"]

# Each hash is split into three 21-bit chunks, so trillions of lines can be summed without overflow.
PIECE_SHIFTS = (0, 21, 42)


def extract_triples(ledger: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return a non-null triple for each line with a journal id. Invalid amounts become 0."""
    return ledger.filter(F.col(JOURNAL).isNotNull()).select(
        JOURNAL,
        null_safe_key(UNIT).alias("unit"),
        null_safe_key(ACCOUNT).alias("account"),
        money.round_amount(AMOUNT).alias("amount"),
        *extra_columns,
    )


def find_duplicate_journals(ledger: DataFrame) -> DataFrame:
    """Find multi-line journals with identical content. `group_id` is each group's smallest id."""
    return find_duplicates_from_triples(extract_triples(ledger))


def find_duplicates_from_triples(lines: DataFrame) -> DataFrame:
    """Find duplicates as `find_duplicate_journals` does, given the output of `extract_triples`."""

    def find_candidates(seed: int) -> DataFrame:
        fingerprints = scratch.checkpoint(
            _compute_fingerprints(lines, seed, signed=True).filter("line_count > 1")
        )
        groups = fingerprints.groupBy(*FINGERPRINT).agg(
            F.min(JOURNAL).alias("group_id"), F.count("*").alias("group_size")
        )
        return Groups.of(
            groups.filter("group_size > 1"), FINGERPRINT, "group_size"
        ).attach(fingerprints)

    return _verify_candidates(find_candidates, lines).select(
        JOURNAL, "group_id", "group_size", "line_count"
    )


def find_reversed_journals(ledger: DataFrame) -> DataFrame:
    """Pair journals with their reversals (same content, negated amounts) in date order."""
    lines = extract_triples(ledger, dates.parse_date(DATE).alias("day"))

    def find_candidates(seed: int) -> DataFrame:
        dated_fingerprints = _compute_fingerprints(
            lines, seed, F.min("day").alias("day"), signed=False
        )
        fingerprints = scratch.checkpoint(
            dated_fingerprints.filter("side != 0 and day is not null")
        )
        reversal_groups = (
            fingerprints.groupBy(*FINGERPRINT)
            .agg(F.count("*").alias("group_size"), F.sum("side").alias("lean"))
            .filter("abs(lean) < group_size")
        )
        return Groups.of(reversal_groups, FINGERPRINT, "group_size").attach(
            fingerprints
        )

    journals = _verify_candidates(find_candidates, lines).withColumn(
        "is_plus", F.col("side") > 0
    )
    return (
        pair_by_rank(journals, FINGERPRINT, "is_plus", ["day", JOURNAL])
        .selectExpr("least(plus, minus) as earlier", "greatest(plus, minus) as later")
        .selectExpr(
            f"earlier.{JOURNAL} as journal_id",
            f"later.{JOURNAL} as reversal_id",
            "datediff(later.day, earlier.day) as days_apart",
        )
    )


def _compute_fingerprints(
    lines: DataFrame, seed: int, *extra_aggregates: Column, signed: bool
) -> DataFrame:
    """Compute each journal's `line_count`, fingerprint and `side`, a sign that flips on negation.

    The even sums ignore the sign of each amount and the odd sums keep it. Unless `signed` is set, a
    journal and its negation share a fingerprint. A journal that is its own negation has side 0.
    """
    sum_exprs = {"line_count": "abs(sign)"}
    for shift in PIECE_SHIFTS:
        sum_exprs[f"even_{shift}"] = f"abs(sign) * ((even << {shift}) >> 43)"
        sum_exprs[f"odd_{shift}"] = f"sign * ((odd << {shift}) >> 43)"
    nonzero_odd_sums = ", ".join(f"nullif(odd_{shift}, 0)" for shift in PIECE_SHIFTS)
    sign_factor = "1" if signed else "side"
    hash_inputs = ", ".join(
        f"even_{shift}, odd_{shift} * {sign_factor}" for shift in PIECE_SHIFTS
    )
    return (
        lines.select(
            "*",
            F.expr("bigint(sign(amount)) as sign"),
            _line_hash(2 * seed).alias("even"),
            _line_hash(2 * seed + 1).alias("odd"),
        )
        .groupBy(JOURNAL)
        .agg(
            *[F.expr(f"sum({expr}) as {name}") for name, expr in sum_exprs.items()],
            *extra_aggregates,
        )
        .withColumn("side", F.expr(f"int(sign(coalesce({nonzero_odd_sums}, 0)))"))
        .withColumns(
            {
                name: F.expr(f"xxhash64('{name}', line_count, {hash_inputs})")
                for name in FINGERPRINT
            }
        )
        .drop(*sum_exprs.keys() - {"line_count"})
    )


def _line_hash(seed: int) -> Column:
    return F.expr(f"xxhash64({seed}, unit, account, abs(amount))")


def _verify_candidates(
    find_candidates: Callable[[int], DataFrame], lines: DataFrame
) -> DataFrame:
    """Return the candidates from the first seed that produces no fingerprint collisions.

    A group is collision-free if each of its triples has the same count in all of its journals.
    """
    for seed in count():
        journals = Groups.of(find_candidates(seed), [JOURNAL], "line_count")
        group_keys = [*FINGERPRINT, "group_size", *TRIPLE]
        mismatches = (
            journals.attach(lines.select(JOURNAL, *TRIPLE))
            .withColumn("amount", F.expr("if(side < 0, -amount, amount)"))
            .groupBy(*group_keys, JOURNAL)
            .agg(F.count("*").alias("times"))
            .groupBy(*group_keys, "times")
            .count()
            .filter("count != group_size and amount != 0")
        )
        if mismatches.isEmpty():
            return journals.table
