import itertools
import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_docs_df,
    prose,
    read,
    with_edge_case_rows,
    split_words,
)
from tickmark.llm import arrays, lm_scoring, queries, subword_model
from tickmark.llm.attention import Network
from tickmark.llm.subword_model import SubwordModel

TINY_NETWORK = Network(
    stride=3, overlap=2, width=4, hidden=5, inputs=7, classes=6, batch_windows=2
)


def random_case(lengths):
    rng = np.random.default_rng(1)
    weights = rng.normal(
        0, 0.6, len(TINY_NETWORK.initial_weights(np.ones(TINY_NETWORK.classes)))
    )
    inputs, targets = [
        rng.integers(0, high, sum(lengths))
        for high in (TINY_NETWORK.inputs, TINY_NETWORK.classes)
    ]
    return weights, inputs, targets, arrays.lengths_to_offsets(lengths)


def random_model(vocab_size):
    rng = np.random.default_rng(1)
    counts = rng.zipf(2, vocab_size) - 1.0
    order = rng.permutation(vocab_size)
    model = SubwordModel.untrained(replace(TINY_NETWORK, inputs=None), counts, order)
    return replace(
        model, weights=model.weights + rng.normal(0, 0.4, len(model.weights))
    )


def pack_texts(texts, vocab_size):
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    return subword_model.pack(np.concatenate(texts), offsets, vocab_size)


def reference_log_probability(weights, context_ids, target):
    layers = TINY_NETWORK._layers(weights)
    keys = layers["embedding"][context_ids]
    attention = np.exp(
        keys @ layers["query"] @ keys[-1] + layers["distance"][: len(context_ids)][::-1]
    )
    context_vector = attention @ keys / attention.sum()
    hidden = np.maximum(
        layers["token"] @ keys[-1] + layers["context"] @ context_vector, 0
    )
    logits = layers["output"] @ [1, *hidden[1:]]
    return logits[target] - np.log(np.exp(logits).sum())


def assert_base_scores(actual, rows, is_held_out):
    texts = [[word.lower() for word in split_words(text)] + [None] for _, text in rows]
    counts = Counter(
        t for row, text in zip(rows, texts) if not is_held_out(row[0]) for t in text
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (doc_id, is_held_out(doc_id), len(text), sum(token in counts for token in text))
        + (
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in text),
        )
        for (doc_id, _), text in zip(rows, texts)
    ]
    sorted_results = [
        sorted(result, key=lambda row: repr(row[:4])) for result in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], 1e-9, 1e-9
        )
        assert -math.inf < row.score < 0


def test_windows_score_each_token_once_with_causal_context():
    weights, inputs, targets, offsets = random_case([1, 3, 11, 4, 1, 6])
    batches = TINY_NETWORK.batches(inputs, targets, offsets)
    actual = np.concatenate(
        [TINY_NETWORK.log_probabilities(weights, batch) for batch in batches]
    )
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        for i in range(start, end):
            context_start = max(
                i - (i - start) % TINY_NETWORK.stride - TINY_NETWORK.overlap, start
            )
            expected.append(
                reference_log_probability(
                    weights, inputs[context_start : i + 1], targets[i]
                )
            )
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    weights, *batch_args = random_case([8, 2, 4])
    for batch in TINY_NETWORK.batches(*batch_args):
        differences = [
            TINY_NETWORK.log_probabilities(weights - d, batch)
            - TINY_NETWORK.log_probabilities(weights + d, batch)
            for d in 1e-6 * np.eye(len(weights))
        ]
        assert TINY_NETWORK.gradient(weights, batch) == pytest.approx(
            np.sum(differences, 1) / 2e-6, abs=1e-6
        )


def test_subword_probabilities_sum_to_one_within_each_class():
    rng = np.random.default_rng(1)
    model = SubwordModel.untrained(
        TINY_NETWORK, rng.zipf(1.5, 200) - 1.0, rng.permutation(200)
    )
    class_totals = np.bincount(model.classes, np.exp(model.log_shares))
    assert (
        class_totals[class_totals > 0] == pytest.approx(1, abs=1e-5)
        and model.symbols.max() < TINY_NETWORK.inputs
    )


def test_bigram_counts_redistribute_probability_only_within_a_class():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.2, 5000) % 200
    network = Network(inputs=30, classes=4)
    model = SubwordModel.untrained(network, np.bincount(ids), rng.permutation(200))
    model = model.with_pairs(np.bincount(model.pairs(np.sort(ids)), minlength=30 * 30))
    log_lifts = model.log_lifts.reshape(30, 30)
    assert log_lifts[model.symbols[1], model.symbols[1]] > 0
    for context_log_lifts in log_lifts:
        probabilities = np.exp(model.log_shares + context_log_lifts[model.symbols])
        assert np.bincount(model.classes, probabilities) == pytest.approx(1, abs=1e-5)


def test_network_probabilities_sum_to_one_over_vocabulary():
    model = random_model(60)
    texts = subword_model.unpack(
        pack_texts([[7, 31, last_id] for last_id in range(60)], 60), 60
    )
    log_probs = [
        model.network.log_probabilities(model.weights, b)
        for b in model._batches(*texts)
    ]
    assert np.exp(np.concatenate(log_probs)[2::4]).sum() == pytest.approx(1)


def test_full_subword_gradient_matches_finite_differences():
    model = random_model(30)
    network, weights = model.network, model.weights
    texts = pack_texts([[3, 17, 3, 3, 8, 21, 17, 0], [5], [28, 11, 11]], 30)
    for batch in model._batches(*subword_model.unpack(texts, 30)):
        differences = [
            network.log_probabilities(weights - d, batch).sum()
            - network.log_probabilities(weights + d, batch).sum()
            for d in 1e-6 * np.eye(len(weights))
        ]
        assert network.gradient(weights, batch) == pytest.approx(
            np.divide(differences, 2e-6), abs=1e-6
        )


def test_each_subword_has_unique_input_symbol():
    model = SubwordModel.untrained(Network(), np.ones(70_000), np.arange(70_000))
    assert len(set(model.symbols)) == model.network.inputs == 70_000


def test_layers_use_chunked_matmul_for_large_batches():
    sizes = []

    class MatmulSpy(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            inputs = [
                x.view(np.ndarray) if isinstance(x, MatmulSpy) else x for x in inputs
            ]
            if ufunc is np.matmul:
                sizes.extend(size for x in inputs for size in x.shape[-2:])
            return getattr(ufunc, method)(*inputs, **kwargs)

    model = SubwordModel.untrained(Network(), np.ones(500), np.arange(500))
    batch = next(
        model._batches(
            *subword_model.unpack(pack_texts([np.arange(4000) % 499], 500), 500)
        )
    )
    model.network.slopes(model.weights.view(MatmulSpy), batch)
    assert max(sizes) < 1000 < len(batch.targets)


def test_scores_and_gradient_are_independent_of_batch_size():
    model = random_model(60)
    rng = np.random.default_rng(2)
    texts = pack_texts(
        [rng.integers(0, 59, length) for length in (700, 1, 1500, 2, 300)], 60
    )
    results = []
    for batch_size in (7, 384):
        batched_model = replace(
            model, network=replace(model.network, batch_windows=batch_size)
        )
        batches = batched_model._batches(*subword_model.unpack(texts, 60))
        gradient = sum(
            batched_model.network.gradient(batched_model.weights, batch)
            for batch in batches
        )
        results.append(np.append(batched_model.scores(texts), gradient))
    assert results[1] == pytest.approx(results[0], rel=1e-9, abs=1e-9)


def test_query_has_exact_counts_and_beats_unigram_baseline(
    spark, data_dir, tokenizer_file
):
    sf_dir = str(data_dir / "sf0.01")
    rows = read(sf_dir, "documents", "doc_id", "text")
    actual = queries.language_model_scores(spark, sf_dir).collect()
    assert_base_scores(
        actual, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )

    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    normalized_texts = {
        doc_id: b" ".join([b"", *split_words(text)]).lower().decode()
        for doc_id, text in rows
    }
    ids = {
        doc_id: [*reference_tokenizer.encode(text).ids, None]
        for doc_id, text in normalized_texts.items()
    }
    counts = Counter(
        token for row in actual if not row.held_out for token in ids[row.doc_id]
    )
    held_out = [row for row in actual if row.held_out]
    total = counts.total()
    unigram_score = sum(
        math.log10((counts[t] + 0.01) / total) for r in held_out for t in ids[r.doc_id]
    )
    assert (
        0.95 * unigram_score < sum(row.score for row in held_out) < 0.5 * unigram_score
    )


def test_normalizes_whitespace_between_words():
    fragments = [b"", b" ", b"\t\n\v\f\r", b"Ab", "\x1c\xa0Ä".encode()]
    texts = [b"".join(parts) for parts in itertools.product(fragments, repeat=3)]
    words = lm_scoring._Words.of(pa.table({"text": texts}), shards=3)
    expected = [
        b"".join(b" " + word for word in text.lower().split()) for text in texts
    ]
    assert words.texts.to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]


def test_edge_case_rows_are_counted_and_equal_texts_have_equal_scores(spark):
    rows = with_edge_case_rows(
        [prose(1, 30), prose(2, 40), prose(3, 50), prose(4, 50_000)]
    )
    actual = lm_scoring.score(
        create_docs_df(spark, rows), F.col("doc_id") % 3 == 2
    ).collect()
    assert_base_scores(
        actual, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 2
    )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[3] == pytest.approx(scores[-5]) and scores[4] == pytest.approx(
        scores[5]
    )


@pytest.mark.parametrize("rows", [[], [(1, "the"), (2, None)]])
def test_empty_training_set_gives_uniform_distribution(spark, rows):
    actual = lm_scoring.score(create_docs_df(spark, rows), F.lit(True)).collect()
    assert_base_scores(actual, rows, lambda _: True)
    for row in actual:
        assert row.score == pytest.approx(-row.n_tokens * math.log10(50_258), rel=1e-4)
