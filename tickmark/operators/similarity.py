"""Near-duplicate journal detection using an exact set similarity join with prefix filtering.

Each journal's triples are sorted by ascending frequency. Two sufficiently similar journals must
share a triple in their prefixes, so only the prefixes are joined, and a triple that occurs in a
third of all journals generates no comparisons. (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008.) Journals with identical sets are deduplicated before the
comparison and expanded again in the output.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.operators.duplicates import (
    TRIPLE,
    find_duplicates_from_triples,
    extract_triples,
)
from tickmark.operators.joins import Groups, blocked_join
from tickmark.operators.ordering import with_position
from tickmark.sources import scratch
from tickmark.sources.schemas import JOURNAL


def find_near_duplicates(
    ledger: DataFrame, threshold: float = 0.7, min_triples: int = 5
) -> DataFrame:
    """Find journal pairs whose triple sets have a Jaccard similarity of at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    share = Fraction(threshold).limit_denominator(10_000)
    tokens = _tokenize_journals(ledger, share, min_triples)
    copies = find_duplicates_from_triples(
        tokens.filter("shared = size").select(JOURNAL, *TRIPLE)
    )
    redundant_journals = copies.filter(F.col(JOURNAL) != F.col("group_id")).select(
        JOURNAL, "line_count"
    )
    ranked_tokens = _rank_tokens(
        Groups.of(redundant_journals, [JOURNAL], "line_count").excluding(
            tokens.drop(*TRIPLE)
        )
    )
    self_pairs = copies.selectExpr("group_id as a", "group_id as b", "1D").distinct()
    pairs = _find_similar_pairs(ranked_tokens, share).union(self_pairs)
    return (
        _expand_duplicates(_expand_duplicates(pairs, "a", copies), "b", copies)
        .filter("a < b or similarity < 1")
        .selectExpr(
            "least(a, b) as journal_id_a",
            "greatest(a, b) as journal_id_b",
            "similarity",
        )
    )


def _expand_duplicates(pairs: DataFrame, side: str, copies: DataFrame) -> DataFrame:
    """Repeat each pair for every journal with the same triple set as the one in column `side`."""
    pairs = scratch.checkpoint(pairs)
    members = copies.selectExpr(f"group_id as {side}", JOURNAL)
    row_counts = [
        df.groupBy(side).agg(F.count("*").alias(name))
        for df, name in [(pairs, "left_rows"), (members, "right_rows")]
    ]
    row_counts = (
        row_counts[0]
        .join(row_counts[1], side)
        .selectExpr("*", "left_rows + right_rows as all_rows")
    )
    duplicate_groups = Groups.of(row_counts, [side], "all_rows")
    expanded_pairs = blocked_join(
        duplicate_groups.attach(pairs),
        duplicate_groups.attach(members).drop("all_rows"),
        [side],
    )
    expanded_pairs = expanded_pairs.withColumn(side, F.col(JOURNAL)).select(
        pairs.columns
    )
    return duplicate_groups.excluding(pairs).unionByName(expanded_pairs)


def _find_similar_pairs(tokens: DataFrame, share: Fraction) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard `similarity` is at least `share`."""
    candidates = _candidate_pairs(tokens, share)
    smaller_tokens = tokens.selectExpr(
        f"{JOURNAL} as smaller", "token", "1 as left_rows", "shared as right_rows"
    )
    larger_tokens = tokens.selectExpr(f"{JOURNAL} as larger", "token")
    pairs_with_counts = candidates.selectExpr(
        "smaller", "larger", "sizes", "1 as left_rows", "shared as right_rows"
    )
    return (
        blocked_join(pairs_with_counts, smaller_tokens, ["smaller"])
        .join(larger_tokens, ["larger", "token"])
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("overlap"))
        .filter(_meets_threshold_sql("overlap", share, "sizes - overlap"))
        .selectExpr(
            "smaller as a", "larger as b", "overlap / (sizes - overlap) as similarity"
        )
    )


def _tokenize_journals(
    ledger: DataFrame, share: Fraction, min_triples: int
) -> DataFrame:
    """Return a `token` for each triple that a candidate journal shares with other journals.

    `size` is the journal's triple count, `shared` is its token count, and `holders` is the number
    of journals containing the token.
    """
    triples = scratch.checkpoint(
        extract_triples(ledger).filter("amount != 0").distinct()
    )
    frequencies = (
        triples.groupBy(*TRIPLE)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    vocabulary = Groups.of(
        frequencies.withColumn("token", F.monotonically_increasing_id()),
        TRIPLE,
        "holders",
    )
    candidate_journals = (
        vocabulary.look_up(triples)
        .groupBy(JOURNAL)
        .agg(F.count("*").alias("size"), F.count("token").alias("shared"))
        .filter(
            f"size >= {min_triples} and {_meets_threshold_sql('shared', share, 'size')}"
        )
    )
    return scratch.table(
        vocabulary.attach(
            Groups.of(candidate_journals, [JOURNAL], "size").attach(triples)
        )
    )


def _rank_tokens(tokens: DataFrame) -> DataFrame:
    """Add `remaining`, the number of a journal's tokens from this one through its most frequent."""
    ranked_tokens = with_position(tokens, [JOURNAL], ["holders", "token"])
    return scratch.checkpoint(
        ranked_tokens.selectExpr(
            JOURNAL, "size", "shared", "token", "shared - position as remaining"
        )
    )


def _candidate_pairs(tokens: DataFrame, share: Fraction) -> DataFrame:
    """Return pairs with a common token and enough remaining tokens on both sides to reach `share`.

    The smaller journal must match a larger fraction of its own triples, so its prefix is shorter.
    """
    in_short_prefix = _meets_threshold_sql("remaining", 2 * share / (1 + share), "size")
    prefix_tokens = tokens.filter(_meets_threshold_sql("remaining", share, "size"))
    counts = prefix_tokens.groupBy("token").agg(
        F.expr(f"count_if({in_short_prefix}) as left_rows"),
        F.count("*").alias("right_rows"),
    )
    joinable_tokens = Groups.of(
        counts.filter("left_rows > 0 and right_rows > 1"), ["token"], "right_rows"
    )
    tokens_with_counts = joinable_tokens.attach(prefix_tokens)

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        journal_expr = f"struct(size, {JOURNAL} as id, shared, remaining) as {alias}"
        return df.selectExpr("token", "left_rows", "right_rows", journal_expr)

    max_overlap = "least(a.remaining, b.remaining)"
    return (
        blocked_join(
            build_join_side(tokens_with_counts.filter(in_short_prefix), "a"),
            build_join_side(tokens_with_counts, "b"),
            ["token"],
        )
        .filter(
            f"a < b and {_meets_threshold_sql(max_overlap, share / (1 + share), 'a.size + b.size')}"
        )
        .selectExpr(
            "a.id as smaller", "b.id as larger", "a.shared", "a.size + b.size as sizes"
        )
        .distinct()
    )


def _meets_threshold_sql(count_expr: str, share: Fraction, total_expr: str) -> str:
    """Build a SQL predicate for `count_expr >= share * total_expr`, in integers for exact ties."""
    return f"({count_expr}) * {share.denominator} >= ({total_expr}) * {share.numerator}"
