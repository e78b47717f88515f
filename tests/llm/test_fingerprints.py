import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    get_executed_plan,
    create_docs_df,
    prose,
    with_edge_case_rows,
    split_words,
)
from tickmark.llm import fingerprints


def reference_sketch(text, scale):
    """Compute the expected sketch. As in Spark, each hash in a shingle seeds the next."""
    word_hashes = [
        xxhash.xxh64_intdigest(word, 42) for word in split_words((text or "").lower())
    ]
    shingle_hashes = set()
    for start in range(max(len(word_hashes) - 4, 1) if word_hashes else 0):
        value = 42
        for word_hash in word_hashes[start : start + 5]:
            value = xxhash.xxh64_intdigest(struct.pack("<Q", word_hash), value)
        shingle_hashes.add(value - (value >> 63 << 64))
    return sorted(value for value in shingle_hashes if (value + 2**63) * scale < 2**64)


def compute_sketches(spark, **texts):
    df = spark.createDataFrame([texts])
    return df.select(*[fingerprints.sketch(F.col(name)).alias(name) for name in texts])


@pytest.mark.parametrize("scale", [1, 8])
def test_edge_case_sketches_match_brute_force(spark, scale):
    rows = with_edge_case_rows(
        [prose(1, 5), prose(2, 200), "la " * 500, prose(3, 30_000)]
    )
    actual_df = fingerprints.compute_fingerprints(create_docs_df(spark, rows), scale)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, reference_sketch(text, scale)) for doc_id, text in rows
    )
    assert "Python" not in get_executed_plan(
        actual_df
    ) and "MapInArrow" not in get_executed_plan(actual_df)


def test_empty_input_returns_no_sketches(spark):
    assert fingerprints.compute_fingerprints(create_docs_df(spark, [])).count() == 0


def test_estimates_containment_for_very_different_text_lengths(spark):
    quoted_text = prose(1, 1000)
    unique_text = prose(2, 1000)
    df = compute_sketches(
        spark,
        quote=quoted_text,
        half=f"{quoted_text} {unique_text}",
        book=f"{prose(3, 99_000)} {quoted_text}",
    )
    full_containment, half_containment, jaccard = df.select(
        fingerprints.containment(df.quote, df.book),
        fingerprints.containment(df.half, df.book),
        fingerprints.jaccard_similarity(df.quote, df.book),
    ).first()
    assert full_containment == 1 and half_containment == pytest.approx(0.5, abs=0.1)
    assert jaccard == pytest.approx(0.01, abs=0.003)


def test_empty_sketches_return_null_for_undefined_estimates(spark):
    df = compute_sketches(spark, empty="", full=prose(1, 100))
    actual_df = df.select(
        fingerprints.containment(df.empty, df.full),
        fingerprints.jaccard_similarity(df.empty, df.empty),
        fingerprints.jaccard_similarity(df.empty, df.full),
    )
    assert tuple(actual_df.first()) == (None, None, 0)


def test_merging_sketches_returns_union_of_hashes(spark):
    texts = [prose(1, 300), prose(1, 400), prose(2, 300)]
    expected = sorted({value for text in texts for value in reference_sketch(text, 8)})
    df = compute_sketches(spark, a=texts[0], b=texts[1], c=texts[2])
    merged = fingerprints.merge_sketches(fingerprints.merge_sketches(df.a, df.b), df.c)
    assert df.select(merged).first()[0] == expected
    sketches_df = fingerprints.compute_fingerprints(
        create_docs_df(spark, [(1, text) for text in texts])
    )
    assert to_multiset(
        fingerprints.merge_sketches_by(sketches_df, "doc_id")
    ) == to_multiset((1, value) for value in expected)
