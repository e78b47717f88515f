"""Skew-tolerant joins against the full ledger, where one key may hold a third of the rows.

Most reports aggregate the ledger by journal or account, filter the groups, and join back to their
lines. Spark would shuffle the whole ledger for that join before it learns how few groups remain.
The groups are therefore checkpointed and measured first to choose a join strategy:

* groups within the broadcast threshold are broadcast, which avoids the shuffle;
* otherwise a Bloom filter drops most non-matching lines before the shuffle,
* and hot keys are salted to spread their lines across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark import session
from tickmark.functions.keys import all_not_null
from tickmark.sources import scratch

# A group is hot above this many rows. The threshold scales with the data so that at most
# MAX_HOT_GROUPS exceed it, which bounds the broadcast list of hot keys.
HOT_GROUP_ROWS = 100_000
MAX_HOT_GROUPS = 100_000
# When sizes are estimated, the expected number of sampled rows for a group at the hot threshold.
SAMPLED_PER_HOT_GROUP = 20

# The Bloom filter ("screen") is a table of at most this many 64-bit words, with three bits set per
# key. Above MAX_KEYS_PER_WORD its false positive rate would reach about 50%, so it is skipped. It
# also speeds up broadcast joins with more than CACHED_KEYS keys, which do not fit in the CPU cache.
MAX_SCREEN_WORDS = 1 << 20
KEYS_PER_WORD = 6
MAX_KEYS_PER_WORD = 32
CACHED_KEYS = 200_000

# Target number of rows per key in each block of a many-to-many join.
BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class Groups:
    """A checkpointed table with one row per join key, and its size statistics.

    `size` names the column holding the key's row count on the other side of the join. Without it,
    call `against` to detect hot keys, or skew handling is left to adaptive query execution (AQE).
    """

    table: DataFrame
    keys: list[str]
    size: str | None
    count: int
    size_in_bytes: int
    largest: int
    covered_rows: int
    frequent: DataFrame | None = None

    @classmethod
    def of(
        cls, groups: DataFrame, keys: Sequence[str], size: str | None = None
    ) -> "Groups":
        """Checkpoint the groups and collect statistics, dropping null keys as they never match."""
        table, metrics = scratch.materialize_with_metrics(
            scratch.checkpoint,
            groups.filter(all_not_null(keys)),
            count="count(*)",
            size_in_bytes=f"sum({row_size_sql(groups)})",
            largest=f"max({size or 1})",
            covered_rows=f"sum({size or 1})",
        )
        return cls(
            table,
            list(keys),
            size,
            **{name: value or 0 for name, value in metrics.items()},
        )

    def against(self, rows: DataFrame) -> "Groups":
        """Return the groups with `frequent` set to the hot keys of `rows`, matched or not.

        Sampling is sufficient, since it only determines the number of salt buckets per key.
        """
        if self._fits_broadcast:
            return self
        sample_fraction = min(SAMPLED_PER_HOT_GROUP / HOT_GROUP_ROWS, 1.0)
        hot_keys = (
            rows.filter(all_not_null(self.keys))
            .select(self.keys)
            .sample(sample_fraction, seed=0)
            .groupBy(self.keys)
            .agg(
                F.ceil(F.count("*") / (sample_fraction * HOT_GROUP_ROWS)).alias("_ways")
            )
            .filter("_ways > 1")
            .orderBy(F.desc("_ways"))
            .limit(MAX_HOT_GROUPS)
        )
        return replace(self, frequent=scratch.checkpoint(hot_keys))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches a group (left semi join)."""
        return self._join(self._narrowed(rows), "left_semi").select(rows.columns)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter to the `matching` rows without a shuffle. May include false positives."""
        return self.matching(rows) if self._fits_broadcast else self._narrowed(rows)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner join the rows to the groups, adding each group's columns."""
        return self._join(self._narrowed(rows), "inner")

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Left join the rows to the groups. Intended for joins where most rows match."""
        return self._join(rows, "left")

    def excluding(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches no group (left anti join)."""
        if self.count == 0:
            return rows
        if self._fits_broadcast or not self._is_worth_a_screen:
            return self._join(rows, "left_anti").select(rows.columns)
        flagged_rows = self._screened(rows)
        non_candidates = flagged_rows.filter("not _candidate").select(rows.columns)
        candidates = flagged_rows.filter("_candidate").select(rows.columns)
        return non_candidates.unionByName(self._join(candidates, "left_anti"))

    @property
    def _fits_broadcast(self) -> bool:
        return self.size_in_bytes <= session.get_broadcast_threshold(
            self.table.sparkSession
        )

    @property
    def _is_worth_a_screen(self) -> bool:
        is_expensive_join = self.count > CACHED_KEYS or not self._fits_broadcast
        return is_expensive_join and self.count <= MAX_SCREEN_WORDS * MAX_KEYS_PER_WORD

    def _narrowed(self, rows: DataFrame) -> DataFrame:
        if not self._is_worth_a_screen:
            return rows.filter(all_not_null(self.keys))
        return self._screened(rows).filter("_candidate").select(rows.columns)

    def _screened(self, rows: DataFrame) -> DataFrame:
        """Add the Bloom filter flag `_candidate`, which is false only if a row cannot match."""
        word_count = min(MAX_SCREEN_WORDS, self.count // KEYS_PER_WORD + 1)
        word_index = F.expr(f"(_digest >>> 32) % {word_count}")
        bitmask = F.expr(
            " | ".join(
                f"(1L << int((_digest >> {shift}) & 63))" for shift in (0, 6, 12)
            )
        )
        bloom_filter = (
            self.table.select(F.xxhash64(*self.keys).alias("_digest"))
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(bitmask).alias("_bits"))
        )
        all_bits_set = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return (
            rows.withColumn("_digest", F.xxhash64(*self.keys))
            .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
            .select(
                *rows.columns,
                (all_bits_set & all_not_null(self.keys)).alias("_candidate"),
            )
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        rows_per_task = max(
            HOT_GROUP_ROWS, math.ceil(self.covered_rows / MAX_HOT_GROUPS)
        )
        num_buckets = F.expr(f"greatest(ceil({self.size or 1} / {rows_per_task}), 1)")
        table = self.table
        if self.frequent is not None:
            hot_keys = F.broadcast(self.frequent)
            num_buckets = F.coalesce("_ways", F.lit(1))
            annotated_rows = rows.join(hot_keys, self.keys, "left")
            table = table.join(hot_keys, self.keys, "left")
        elif self.largest > rows_per_task:
            hot_keys = self.table.select(*self.keys, num_buckets.alias("_ways")).filter(
                "_ways > 1"
            )
            annotated_rows = rows.join(F.broadcast(hot_keys), self.keys, "left")
        else:
            annotated_rows = rows.withColumn("_ways", F.lit(None).cast("long"))
        # Salt null keys too: they never match, but would all land in one partition. The partition
        # id spreads exact duplicates and, unlike a random number, is stable across task retries.
        row_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
        salt = (
            F.when(F.col("_ways").isNotNull(), F.pmod(row_hash, "_ways"))
            .when(all_not_null(self.keys), 0)
            .otherwise(row_hash)
        )
        replicated_groups = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        joined = annotated_rows.withColumn("_salt", salt).join(
            replicated_groups.hint(self._shuffled_strategy), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt", "_ways")

    @property
    def _shuffled_strategy(self) -> str:
        """Choose the join hint. Hash joins skip the sort but cannot spill, so need small partitions."""
        bytes_per_partition = self.size_in_bytes / session.get_shuffle_partitions(
            self.table.sparkSession
        )
        return (
            "shuffle_hash"
            if bytes_per_partition <= session.BROADCAST_BYTES
            else "merge"
        )


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, splitting hot keys into blocks.

    Both inputs must have `left_rows` and `right_rows`, the key's row count on each side. A hot key
    is split into a grid of blocks that are joined independently, so work is distributed by output
    size. The partition count is fixed because AQE would coalesce blocks whose input looks small.
    """
    block_keys = [*keys, "_left_block", "_right_block"]

    def assign_blocks(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_block_count, other_block_count = (
            F.expr(f"greatest(ceil({side}_rows / {BLOCK_ROWS}), 1)")
            for side in (this_side, other_side)
        )
        return (
            rows.withColumn(
                f"_{this_side}_block",
                F.pmod(F.xxhash64(*rows.columns), this_block_count),
            )
            .withColumn(
                f"_{other_side}_block",
                F.explode(F.sequence(F.lit(0), other_block_count - 1)),
            )
            .drop("left_rows", "right_rows")
            .repartition(session.get_shuffle_partitions(rows.sparkSession), *block_keys)
        )

    joined = assign_blocks(left, "left", "right").join(
        assign_blocks(right, "right", "left").hint("merge"), block_keys
    )
    return joined.drop("_left_block", "_right_block")


def row_size_sql(rows: DataFrame) -> str:
    """Build SQL to estimate a row's in-memory size, which compressed files greatly understate."""
    size_exprs = [str(16 * len(rows.columns))]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "struct", "map")):
            size_exprs.append(f"coalesce(2 * octet_length(to_json({name})), 0)")
    return " + ".join(size_exprs)
