import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, create_docs_df, read, with_edge_case_rows
from tickmark.llm import language_id, queries

# Ten synthetic languages, so that the bitmasks need a second byte. The alphabets are disjoint.
ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "éàü", "где", "日本語"]


def random_text(alphabet, seed, num_words=200):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def create_labelled_df(spark):
    rows = [
        (random_text(alphabet, seed), alphabet)
        for alphabet in ALPHABETS
        for seed in range(5)
    ]
    rows += [(None, "abc"), ("123", "digits"), (random_text("xyz", 1), None)]
    rows += [(random_text("abc", 9, 9), "def")]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(spark):
    return language_id.fit(create_labelled_df(spark))


def test_predicts_language_of_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    labels = dict(read(sf_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sf_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "abc cab", "secret" if zlib.crc32(b"%d" % i) % 4 == 2 else None)
        for i in range(40)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.predicted_languages(spark, str(tmp_path))
    assert to_multiset(actual_df.select("lang_pred", "score")) == {("und", 0.0): 40}


def test_identifies_each_language_using_full_text(filters):
    assert sorted(filters.languages) == sorted(ALPHABETS)
    texts = [random_text(alphabet, 99, 5).upper() for alphabet in ALPHABETS]
    languages, _ = filters.predict(
        pa.array([*texts, random_text("abc", 1, 9000) + " fed" * 20_000])
    )
    assert languages.tolist() == [*ALPHABETS, "def"]


def test_edge_case_rows_are_classified_independently(spark, filters):
    rows = with_edge_case_rows(
        ["a", "1234 !?", "😀", "b", random_text("где", 1, 50_000)]
    )
    actual_df = language_id.identify_languages(create_docs_df(spark, rows), filters)
    expected = [
        [column[0] for column in filters.predict(pa.array([text or ""]))]
        for _, text in rows
    ]
    assert to_multiset(actual_df) == to_multiset(
        (row[0], *prediction) for row, prediction in zip(rows, expected)
    )
    for (_, text), (language, score) in zip(rows, expected):
        assert (language != "und") == any(
            map(str.isalpha, text or "")
        ) and 0 <= score <= 1
    assert (
        language_id.identify_languages(create_docs_df(spark, []), filters).count() == 0
    )


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    planes = filters.planes.copy()
    rates = filters.false_positive_rates.copy()
    planes[0] |= np.random.default_rng(1).random(planes.shape[1]) < 0.85
    rates[0] = 0.85**3
    unseen_alphabet = [chr(code_point) for code_point in range(0xAC00, 0xD000)]
    text = f"{random_text(filters.languages[-1], 1, 1500)} {random_text(unseen_alphabet, 1, 1000)}"
    corrected = language_id.LanguageFilters(filters.languages, planes, rates)
    uncorrected = language_id.LanguageFilters(filters.languages, planes, 0 * rates)
    assert corrected.predict(pa.array([text]))[0][0] == filters.languages[-1]
    assert uncorrected.predict(pa.array([text]))[0][0] == filters.languages[0]


def test_drops_texts_in_unknown_languages(spark, filters):
    known_rows = [
        (1, random_text("abc", 7)),
        (1, random_text("abc", 7)),
        (None, random_text("где", 7)),
    ]
    docs = create_docs_df(
        spark, [*known_rows, (2, random_text("xyz", 1)), (3, None), (4, "12 34")]
    )
    filtered_df = language_id.keep_identified(docs, filters)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(known_rows)


def test_empty_training_set_drops_only_texts_without_letters(spark):
    docs = create_docs_df(spark, [(1, "é"), (2, "12"), (3, None)])
    filtered_df = language_id.keep_identified(
        docs, language_id.fit(create_labelled_df(spark).limit(0))
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset([(1,)])
