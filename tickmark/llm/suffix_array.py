"""Distributed suffix array construction and repeat detection over many integer sequences.

`sequences` is a materialized table with a unique `sequence` id and its non-negative `symbols`.
A suffix is keyed by (`sequence`, `offset`) and is "earlier" than another if its key is smaller.
All sorts break ties on this key, so any number of identical suffixes can be spread across tasks.
"""

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickmark.llm import arrays, tasks
from tickmark.operators import ordering
from tickmark.sources import scratch

SUFFIX_KEY = ["sequence", "offset"]
END_SENTINEL = -1
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
ROW_BITS = 33

MATCH_SCHEMA = (
    "position long, symbol long, sequence long, offset int, matched int, lcp int"
)


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its `position` in sorted order, its first `symbol` and its `lcp`.

    Identical suffixes are ordered deterministically by sequence, with much shorter sequences first.
    `lcp` is the length of the longest common prefix with the suffix at the previous position. If
    the same symbol precedes both, it is one less than the LCP of the suffix at the previous offset.
    Only the remaining (irreducible) values require symbol comparisons, and they sum to O(n log n).
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009.)
    """
    ranked = scratch.table(
        ordering.with_position(
            _rank_by_prefix_doubling(sequences), [], ["names", *SUFFIX_KEY]
        )
    )
    predecessors = ranked.select(
        (F.col("position") + 1).alias("position"), F.struct("*").alias("above")
    )
    num_equal_ranks = (
        "size(array_remove(zip_with(names, above.names, (a, b) -> a <=> b), false))"
    )
    compare_length = f"if(before = above.before, 0, shiftleft(1, {num_equal_ranks}))"
    symbol_matches = (
        "zip_with(theirs, slice(symbols, offset + 1, size(theirs)), (a, b) -> a <=> b)"
    )
    irreducible_lcp = f"coalesce(int(array_position(array_append({symbol_matches}, false), false)) - 1, 0)"
    match_end = F.max(F.col("offset") + F.expr(irreducible_lcp)).over(
        _sequence_window()
    )
    return (
        ranked.join(predecessors, "position", "left")
        .withColumn("other", F.col("above.sequence"))
        .join(sequences.selectExpr("sequence as other", "symbols"), "other", "left")
        .selectExpr(
            "position",
            "names[0] as symbol",
            *SUFFIX_KEY,
            f"slice(symbols, above.offset + 1, {compare_length}) as theirs",
        )
        .join(sequences.select("sequence", "symbols"), "sequence")
        .select(
            "position",
            "symbol",
            *SUFFIX_KEY,
            (match_end - F.col("offset")).alias("lcp"),
        )
    )


def find_earlier_matches(suffixes: DataFrame) -> DataFrame:
    """Return `matched`, the length of each suffix's longest common prefix with any earlier suffix.

    `suffixes` is the output of `build_suffix_array`. The match length is the depth of the deepest
    LCP interval in which the suffix is not the earliest. Each batch resolves the intervals it fully
    contains. For an interval that crosses a batch boundary, only the earliest suffix is deferred to
    a second pass, which groups the deferred suffixes by first symbol.
    """
    schema = tasks.parse_arrow_schema(MATCH_SCHEMA)

    def resolve_across_batches(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position").combine_chunks().to_batches()[0]
        return pa.table(tasks.to_record_batch(_compute_batch_matches(rows), schema))

    matches = scratch.table(
        tasks.map_batches(
            suffixes.orderBy("position"), _compute_batch_matches, MATCH_SCHEMA
        )
    )
    deferred = matches.filter("lcp is not null").groupBy("symbol")
    resolved = matches.filter("lcp is null").union(
        deferred.applyInArrow(resolve_across_batches, MATCH_SCHEMA)
    )
    return resolved.select(*SUFFIX_KEY, "matched")


def find_maximal_repeats(sequences: DataFrame) -> DataFrame:
    """Find spans of `matched` symbols that also occur earlier and lie in no longer such span."""
    matches = find_earlier_matches(build_suffix_array(sequences))
    prev_matched = F.lag("matched", default=0).over(_sequence_window())
    maximal = matches.withColumn("before", prev_matched).filter(
        "matched > 0 and matched >= before"
    )
    return maximal.drop("before")


def _rank_by_prefix_doubling(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its preceding symbol (`before`) and its prefix ranks (`names`).

    The ranks cover the first 1, 2, 4, ... symbols and preserve lexicographic order, so sorting by
    `names` sorts the suffixes. A sequence is excluded from further rounds once the prefix length
    covers all of it.
    """
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    suffixes = sequences.selectExpr(
        "sequence",
        "size(symbols) as length",
        """inline(transform(symbols, (symbol, at) ->
            struct(at as offset, get(symbols, at - 1) as before, array(symbol) as names)))""",
    )
    finished = [suffixes.filter("length = 1")]
    prefix_length = 1
    while prefix_length < max_length:
        rank = F.element_at("names", -1)
        next_rank = F.lead(rank, prefix_length, END_SENTINEL).over(_sequence_window())
        unfinished = suffixes.filter(F.col("length") > prefix_length)
        suffixes = _rank_pairs(
            unfinished.withColumns({"head": rank, "tail": next_rank})
        )
        prefix_length *= 2
        finished.append(suffixes.filter(F.col("length") <= prefix_length))
    return reduce(DataFrame.unionByName, finished).drop("length")


def _rank_pairs(suffixes: DataFrame) -> DataFrame:
    """Assign a rank to each distinct (`head`, `tail`) pair and append it to `names`.

    A pair that spans several partitions takes its rank from the last of them, so only the first
    row of each partition has to be collected and broadcast.
    """
    ordered = suffixes.orderBy("head", "tail", *SUFFIX_KEY)
    numbered = ordered.withColumn("name", F.monotonically_increasing_id())
    is_partition_start = f"name % {1 << ROW_BITS} = 0"
    ranked, metrics = scratch.materialize_with_metrics(
        scratch.table,
        tasks.map_partitions(
            numbered, _rank_within_partition, numbered.schema.toNullable().toDDL()
        ),
        firsts=f"to_json(collect_set(if({is_partition_start}, array(head, tail, name), null)))",
    )
    boundary_rows = {
        tuple(row[:2]): row for row in sorted(json.loads(metrics["firsts"]))
    }
    columns = tasks.rows_to_columns(boundary_rows.values(), 3)
    boundary_ranks = tasks.to_record_batch(
        columns, tasks.parse_arrow_schema("head long, tail long, shared long")
    )
    boundary_ranks = suffixes.sparkSession.createDataFrame(pa.table(boundary_ranks))
    return (
        ranked.join(F.broadcast(boundary_ranks), ["head", "tail"], "left")
        .withColumn("names", F.array_append("names", F.coalesce("shared", "name")))
        .select("sequence", "length", "offset", "before", "names")
    )


def _rank_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Give each row in a sorted partition the rank (`name`) of the first row with the same pair."""
    last_row = [END_SENTINEL, END_SENTINEL, END_SENTINEL]
    for batch in batches:
        fields = zip(last_row, ["head", "tail", "name"])
        heads, tails, ranks = [
            np.append(prev_value, batch[field]) for prev_value, field in fields
        ]
        ranks = np.maximum.accumulate(
            np.where(arrays.run_starts(heads, tails), ranks, END_SENTINEL)
        )
        last_row = [heads[-1], tails[-1], ranks[-1]]
        yield [
            ranks[1:] if field == "name" else batch[field]
            for field in batch.column_names
        ]


def _compute_batch_matches(batch: pa.RecordBatch) -> tasks.Columns:
    """Compute the `MATCH_SCHEMA` columns for a batch of consecutive suffixes.

    `lcp` stays non-null only for suffixes that may have a longer match outside the batch, and is
    recomputed against the previous such suffix. The last row is always one of them.
    """
    lcps = batch["lcp"].to_numpy()
    suffix_keys = list(zip(*[batch[name].to_numpy().tolist() for name in SUFFIX_KEY]))
    match_lengths = _compute_interval_depths(suffix_keys, lcps.tolist())
    left_boundary_lcps = np.minimum.accumulate(lcps)
    right_boundary_lcps = np.append(np.minimum.accumulate(lcps[:0:-1])[::-1], np.inf)
    is_deferred = match_lengths < np.maximum(left_boundary_lcps, right_boundary_lcps)
    deferred_lcps = np.zeros_like(lcps)
    deferred_lcps[is_deferred] = np.minimum.reduceat(
        lcps, np.flatnonzero(np.append(True, is_deferred[:-1]))
    )
    passthrough_columns = [batch[name] for name in ("position", "symbol", *SUFFIX_KEY)]
    return (
        *passthrough_columns,
        match_lengths,
        pa.array(deferred_lcps, mask=~is_deferred),
    )


def _compute_interval_depths(
    suffix_keys: list[tuple[int, int]], lcps: list[int]
) -> np.ndarray:
    """Compute match lengths by merging LCP intervals bottom-up.

    Each merge compares the earliest suffix on either side and assigns its depth to the later one.
    """
    depths = np.zeros(len(suffix_keys), np.int32)
    open_intervals = []
    for earliest, next_lcp in enumerate([*lcps[1:], 0]):
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, later = open_intervals.pop()
            if suffix_keys[later] < suffix_keys[earliest]:
                earliest, later = later, earliest
            depths[later] = depth
        open_intervals.append((next_lcp, earliest))
    return depths


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")
