from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    get_executed_plan,
    create_docs_df,
    id_order,
    prose,
    read,
    sha256,
    with_edge_case_rows,
    split_words,
)
from tickmark.llm import queries, substring_dedup


def expected_dedup_rows(rows, size=13):
    def get_ngrams(words):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for ngram in get_ngrams(split_words(text)):
            first_seen.setdefault(ngram, id_order(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if first_seen[ngram] < id_order(doc_id)
        ]
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + size)
        }
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text.decode()


@pytest.mark.parametrize("size", [1, 13])
def test_matches_brute_force_on_edge_cases(spark, size):
    passage = prose(0, 60)
    short_passage = prose(1, 12)
    texts = [
        f"{prose(seed, 20)}\n{passage}\t{prose(-seed, 5)} {short_passage}"
        for seed in range(2, 40)
    ]
    texts += [prose(seed, 300, vocabulary=2) for seed in range(8)]
    texts += [
        f"{prose(50, 20)} " * 3,
        passage.upper(),
        short_passage,
        "la " * 50_000,
        "la " * 14,
    ]
    rows = with_edge_case_rows(texts)
    result_df = substring_dedup.remove_repeated_substrings(
        create_docs_df(spark, rows), size
    )
    assert to_multiset(result_df) == to_multiset(expected_dedup_rows(rows, size))


def test_query_matches_brute_force_and_scans_input_once(spark, sample):
    expected = list(expected_dedup_rows(read(sample, "documents", "doc_id", "text")))
    assert any(num_removed for _, _, num_removed, _ in expected)
    result_df = queries.repeated_substrings(spark, sample)
    assert to_multiset(result_df) == to_multiset(
        (*fields, sha256(text)) for *fields, text in expected
    )
    assert get_executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        substring_dedup.remove_repeated_substrings(create_docs_df(spark, rows))
    ) == to_multiset(expected_dedup_rows(rows))


@pytest.mark.parametrize(("width_bits", "most_false"), [(8, 1.0), (22, 0.001)])
def test_sketch_never_underestimates_counts(monkeypatch, width_bits, most_false):
    monkeypatch.setattr(substring_dedup, "SKETCH_WIDTH_BITS", width_bits)
    hashes = np.random.default_rng(1).integers(0, 400_000, 100_000).astype(np.uint32)
    counts = Counter(hashes.tolist())
    overcounts = substring_dedup.estimate_counts(hashes) - np.array(
        [counts[h] for h in hashes.tolist()]
    )
    assert overcounts.min() >= 0 and np.mean(overcounts > 0) <= most_false
