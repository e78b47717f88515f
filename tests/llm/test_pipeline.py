"""All documents in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tickmark.sources import scratch

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_line(seed, num_words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(num_words))


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, random_line(0)), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, tables):
    long_text = random_line(4, 20_000)
    clean_rows = [
        (1, f"{random_line(1)}\n{random_line(2)}"),
        (3, long_text),
        (4, random_line(5)),
        (None, random_line(6)),
    ]
    dropped_by_stage = [
        [(10, None), (11, ""), (12, "12 34"), (13, "щыж фыщ")],
        [(20, clean_rows[0][1])],
        [(30, f"{long_text} nein"), clean_rows[2]],
        [(40, f"{random_line(7)} {random_line(0).upper()}")],
    ]
    rows = [
        *clean_rows,
        (2, f"{random_line(3)}\n{random_line(2)}"),
        *[row for dropped in dropped_by_stage for row in dropped],
    ]
    labelled_rows = [
        (*row, "xx" if row[0] in (1, 3, 10) else None, None, None) for row in rows
    ]
    docs_df = input_df = with_conflicting_columns(
        spark.createDataFrame(labelled_rows, DOCUMENTS_SCHEMA)
    )
    for (_, stage), expected_dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        ids_before = to_multiset(docs_df.select("doc_id"))
        docs_df = scratch.table(stage(spark, docs_df, tables))
        assert ids_before - to_multiset(docs_df.select("doc_id")) == to_multiset(
            row[:1] for row in expected_dropped
        )
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.filter(~F.length("text").eqNullSafe(docs_df.n_chars)).isEmpty()
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
    assert to_multiset(tokens_df.select("doc_id", "decoded")) == to_multiset(
        [*clean_rows, (2, random_line(3))]
    )


def test_empty_input_produces_no_tokens(spark, tables):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tables}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, tables)
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "packed_ids", "decoded"]
        and tokens_df.isEmpty()
    )
