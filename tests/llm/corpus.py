"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "tag",
    "row",
    "block",
    "uses",
    "salt",
    "score",
    "fingerprint",
    "n_words",
    "ids",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE école\xa0nbsp\N{EM SPACE}em \x85next \x1cfile",
    "日本語のテキスト 😀😀 \x00 nul",
    "\n\nblank\n\n\nlines\n",
]


def create_docs_df(spark, rows, num_partitions=3):
    """Create a repartitioned DataFrame from (doc_id, text) rows and add the conflicting columns."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(num_partitions, "doc_id")
    return with_conflicting_columns(docs)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).withColumn("nothing", F.lit(None).cast("string"))


def with_edge_case_rows(texts):
    """Enumerate `texts` and the edge cases; add a duplicate row and duplicate/null/negative ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[1]),
        (None, "no id"),
        (-5, texts[-1]),
    ]


def prose(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def read(table_dir, table_name, *columns):
    table = pq.read_table(f"{table_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def id_order(doc_id):
    return math.inf if doc_id is None else doc_id


def split_words(text):
    return (text or "").encode().split()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def to_multiset(rows):
    """Return the rows as a multiset, converting list values to tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_executed_plan(df):
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
