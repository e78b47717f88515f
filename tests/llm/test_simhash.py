import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    id_order,
    prose,
    read,
    with_edge_case_rows,
    split_words,
)
from tickmark.llm import components, queries, simhash


def reference_fingerprint(text, size=4):
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def close_pairs(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints, close_pairs(set(fingerprints)))
    member_ids = [
        [row[0] for row, other_fp in zip(rows, fingerprints) if other_fp in groups[fp]]
        for fp in fingerprints
    ]
    return [
        (row[0], fp, min(ids, key=id_order))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    ]


def make_near_duplicate_chain():
    """Return texts that include one-word variants of a base text, to form near-duplicate chains."""
    words = prose(1, 600).split()
    texts = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in range(0, 600, 20)]
    return [
        prose(2, 50),
        prose(3, 50),
        prose(4, 50),
        *texts,
        texts[0].upper(),
        prose(5, 30_000),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, salted):
    rows = with_edge_case_rows(make_near_duplicate_chain())
    actual = simhash.near_duplicates(create_docs_df(spark, rows)).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == to_multiset(expected_groups(rows))


def test_query_matches_brute_force(spark, sample):
    expected = expected_groups(read(sample, "documents", "doc_id", "text"))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert to_multiset(queries.near_duplicate_groups(spark, sample)) == to_multiset(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1, 900), prose(2, 90)
    rows = [
        (7, text),
        (3, text + " end"),
        (3, text + " end"),
        (None, text),
        (3, other_text),
    ]
    docs_df = create_docs_df(spark, [*rows, (9, None), (8, "")])
    deduplicated_df = simhash.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(3, text + " end"), (3, other_text), (8, "")]
    )


def test_deduplicate_handles_empty_input(spark):
    assert simhash.deduplicate(create_docs_df(spark, [])).count() == 0


def test_skewed_buckets_preserve_connected_components(spark, salted, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 16)
    rng = random.Random(1)
    fingerprints = {
        -9 ^ sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(300)
    }
    edges_df = simhash.links(
        spark.createDataFrame([[fp] for fp in fingerprints], "fingerprint long"), 300, 4
    )
    actual = reference_components(fingerprints, edges_df.collect())
    assert actual == reference_components(fingerprints, close_pairs(fingerprints))


def test_splits_oversized_bucket_without_losing_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 16)
    rng = random.Random(1)
    # A third of the fingerprints also share every fifth bit, so one sub-bucket must be split again.
    shared_mask = sum(1 << bit for bit in range(24, 64, 5))
    fingerprints = [
        rng.getrandbits(40) << 24 | shared_mask * (i % 3 == 0) for i in range(1200)
    ]
    fingerprints += [
        fp ^ sum(1 << bit for bit in rng.sample(range(24, 64), 4))
        for fp in fingerprints[:300]
    ]
    fingerprints = [unsigned - 2**63 for unsigned in fingerprints]
    entries_df = spark.createDataFrame(
        [(fp, 0) for fp in fingerprints], "fingerprint long, bucket long"
    )
    buckets = defaultdict(list)
    for cell in simhash._build_candidate_cells(entries_df, 4).collect():
        buckets[cell.bucket] += cell.members
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= set(close_pairs(sorted(fingerprints)))
    assert len(candidate_pairs) < math.comb(len(fingerprints), 2) / 20


@pytest.mark.parametrize("count", [10, 10**10, 10**12])
def test_close_fingerprints_match_on_at_least_one_block_mask(count):
    masks = simhash._block_masks(count, 4)
    rng = random.Random(count)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_of_long_chain_and_large_star(spark, salted):
    chain = random.Random(1).sample(range(-500, 500), 1000)
    pairs = [*zip(chain, chain[1:]), *[(9000, leaf) for leaf in range(1000, 1300)]]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], components.EDGE_SCHEMA
    )
    expected = [(node, -500) for node in range(-499, 500)]
    expected += [(node, 1000) for node in [*range(1001, 1300), 9000]]
    assert to_multiset(components.find_roots(edges_df)) == to_multiset(expected)
