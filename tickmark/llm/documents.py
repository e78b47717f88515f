"""Helpers for identifying documents and joining results back to their input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of document id and text hash, since ids may be null or duplicated.
DOC_KEY = ["doc", "tag"]
MAX_DOC_ID = 2**63 - 1


def text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def texts(docs: DataFrame) -> DataFrame:
    """Select the normalized `doc_id` and `text` columns."""
    return docs.select(doc_id().alias("doc_id"), text().alias("text"))


def doc_key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, which are never null and preserve id ordering."""
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text").alias("tag"),
    ]


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `DOC_KEY`, `doc_id`, any extra columns and `text` as binary."""
    return docs.select(
        *doc_key_columns(),
        doc_id().alias("doc_id"),
        *extra_cols,
        text().cast("binary").alias("text")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for null ids."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
