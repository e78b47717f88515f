"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Each fingerprint is split into blocks. Two fingerprints within Hamming distance d differ in at most
d blocks, so joining on every combination of all but d blocks finds every such pair. (Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling", 2007.) Only distinct fingerprints are
joined.

The same argument applies to the bits that vary within an oversized bucket, so the bucket is split
recursively on blocks of those bits while that saves comparisons. Buckets that remain oversized are
hash-partitioned into cells, and each pair of cells emits a spanning forest instead of all edges.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.llm import components, documents, skew, tasks
from tickmark.llm.documents import DOC_KEY
from tickmark.sources import scratch

BITS = 64
SEED = 42
CELL_SIZE = 512
# Up to this many cells, comparing all pairs in a bucket is cheaper than another pass to split it.
FEW_CELLS = 16
MAX_AGREEING_BLOCKS = 4


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the signed `fingerprint` and `component_id` for each input row.

    `component_id` is the minimum id in the row's connected component, or null if all its ids are
    null. Shingles are word n-grams with ASCII letters lowercased; a text shorter than
    `shingle_words` is a single shingle. Null, empty and whitespace-only texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first row of each `near_duplicates` group, with all its columns.

    Null, empty and whitespace-only texts fall in the same group. Ties between rows with the same id
    and text are broken by the remaining columns cast to a string, in ascending order.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    duplicates = grouped.filter("doc != first.doc or tag != first.tag")
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return (
        documents.pack_rows(docs)
        .join(duplicates, DOC_KEY, "left_anti")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker)),
        )
        .filter("copy = 1")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of a text: the bitwise majority of its shingles' XXH64 hashes."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" %b " % normalized, np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(boundaries) - 1)
    spans = zip(
        boundaries[:-shingle_size].tolist(), (boundaries[shingle_size:] - 1).tolist()
    )
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(normalized[start:end], SEED) for start, end in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def links(fingerprints: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Build the near-duplicate edge list for `count` distinct fingerprints.

    The edges have the same connected components as the graph of all pairs within `max_distance`.
    """
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _block_masks(count, max_distance)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    cells = scratch.table(_build_candidate_cells(entries, max_distance))
    cell_pairs = cells.selectExpr(
        "bucket", "explode(sequence(0, cell)) as cell", "members"
    ).join(cells.selectExpr("bucket", "cell", "members as others"), ["bucket", "cell"])
    verify = partial(_verify_candidates, max_distance=max_distance)
    return tasks.map_batches(
        cell_pairs.select("members", "others"), verify, components.EDGE_SCHEMA
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and `first`, the key and id of its group's first row."""
    if shingle_words < 1 or not 0 <= max_distance <= BITS - MAX_AGREEING_BLOCKS:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 60"
        )
    hashed_docs = scratch.table(
        tasks.map_column(
            documents.select_keyed_text(docs),
            "text",
            lambda texts: [
                [fingerprint(text, shingle_words) for text in texts.to_pylist()]
            ],
            "fingerprint long",
        )
    )
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"), F.count("*").alias("uses")
    )
    fingerprints, metrics = scratch.materialize_with_metrics(
        scratch.table, fingerprints, count="count(*)"
    )
    roots = components.find_roots(links(fingerprints, metrics["count"], max_distance))
    labeled = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    groups = labeled.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("uses")
    )
    representatives = skew.salted_join(
        labeled.drop("first"), groups, "root", ["fingerprint"]
    )
    return skew.salted_join(
        hashed_docs, representatives.drop("root"), "fingerprint", DOC_KEY
    )


def _block_masks(count: int, max_distance: int) -> list[int]:
    """Return a bit mask for each combination of blocks that must match.

    Uses enough blocks, up to `MAX_AGREEING_BLOCKS`, that random collisions alone do not fill a cell.
    """
    for num_matching in range(2, MAX_AGREEING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if count <= CELL_SIZE << (BITS * num_matching // num_blocks - 1):
            break
    bounds = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    masks = [high - low for low, high in zip(bounds, bounds[1:])]
    unsigned_masks = [
        sum(combination) for combination in combinations(masks, num_matching)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_candidate_cells(entries: DataFrame, max_distance: int) -> DataFrame:
    """Collect the `members` of each `bucket` and `cell`, splitting oversized buckets.

    Members of a bucket that are within `max_distance` still share a bucket after a split.
    """
    varying_bits = "bit_or(fingerprint) ^ bit_and(fingerprint)"
    oversized = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("uses"), F.expr(varying_bits).alias("varying"))
        .withColumn("cells", F.ceil(F.col("uses") / CELL_SIZE))
        .filter("cells > 1")
    )
    oversized, metrics = scratch.materialize_with_metrics(
        scratch.table, oversized, most="coalesce(max(cells), 0)"
    )

    def join_entries(buckets: DataFrame, how: str) -> DataFrame:
        return skew.salted_join(entries, buckets, "bucket", ["fingerprint"], how)

    if metrics["most"] <= FEW_CELLS:
        return _group_into_cells(join_entries(oversized, "left"))
    split_candidates = oversized.filter(F.col("cells") > FEW_CELLS).withColumn(
        "masks", _split_varying_bits(max_distance + 1)
    )
    buckets_to_split = (
        _explode_by_mask(join_entries(split_candidates, "inner"))
        .groupBy("bucket", "part")
        .count()
        .groupBy("bucket")
        .agg(F.expr(f"sum(double(count) * ceil(count / {CELL_SIZE})) as work"))
        .join(split_candidates, "bucket")
        .filter("2 * work < double(uses) * cells")
    )
    buckets_to_split = scratch.table(buckets_to_split.select("bucket", "uses", "masks"))
    split_entries = _explode_by_mask(
        join_entries(buckets_to_split, "inner")
    ).selectExpr("fingerprint", "part as bucket")
    all_entries = join_entries(
        oversized.join(buckets_to_split.drop("uses"), "bucket", "left"), "left"
    )
    return _group_into_cells(all_entries.filter("masks is null")).union(
        _build_candidate_cells(scratch.table(split_entries), max_distance)
    )


def _split_varying_bits(count: int) -> Column:
    """Distribute the set bits of `varying` round-robin across `count` masks."""
    set_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, at) -> at % {count} = block)"
    mask = f"aggregate({block_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {count - 1}), block -> {mask})")


def _explode_by_mask(entries: DataFrame) -> DataFrame:
    """Emit one row per entry and mask, hashing the masked bits into the sub-bucket key `part`."""
    exploded = entries.select("bucket", "fingerprint", F.explode("masks").alias("mask"))
    return exploded.withColumn(
        "part", F.expr("xxhash64(bucket, mask, fingerprint & mask)")
    )


def _group_into_cells(entries: DataFrame) -> DataFrame:
    return (
        entries.fillna({"cells": 1})
        .groupBy(
            "bucket", "cells", F.pmod(F.xxhash64("fingerprint"), "cells").alias("cell")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("cells > 1 or size(members) > 1")
    )


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> tasks.Columns:
    edges = [np.empty((2, 0), np.int64)]
    for members, others in zip(batch["members"], batch["others"]):
        members = members.values.to_numpy()
        others = others.values.to_numpy()
        distances = np.bitwise_count((members[:, None] ^ others).view(np.uint64))
        left, right = np.nonzero((distances <= max_distance) & (distances > 0))
        if len(left):
            edges.append(components.contract_to_stars(members[left], others[right]))
    return components.contract_to_stars(*np.concatenate(edges, axis=1))
