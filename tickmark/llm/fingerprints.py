"""FracMinHash text sketches, implemented with built-in Spark functions.

A sketch keeps every shingle hash in a fixed bottom fraction of the hash range, so it grows with the
text and each shingle is sampled consistently across texts. Sketches can be merged by union, and
overlap estimates are unbiased even when the texts differ greatly in length.
(Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022.)
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm import documents

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def compute_fingerprints(
    docs: DataFrame, scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id` and a `sketch` of the full text for each row.

    Null or empty text yields an empty sketch. Duplicate rows and rows with null ids are preserved;
    other columns are ignored.
    """
    sketch_col = sketch(documents.text(), scale, shingle_words)
    return docs.select(documents.doc_id().alias("doc_id"), sketch_col.alias("sketch"))


def sketch(text: Column, scale: int = 8, shingle_words: int = 5) -> Column:
    """Return the sorted, distinct shingle hashes in the bottom 1/`scale` of the 64-bit range.

    Text is lowercased and split on ASCII whitespace. Shingles are runs of `shingle_words` words; a
    shorter text forms a single shingle. The sketch is empty for null or blank text, and is often
    empty for text with fewer than `scale` shingles.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be positive")
    max_hash = -(2**63) + (2**64 - 1) // scale

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda pos: F.xxhash64(
                *[F.get(words, pos + i) for i in range(shingle_words)]
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.array_remove(F.split(F.lower(text), WHITESPACE_PATTERN), "")
    hashes = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
    )
    return F.sort_array(
        F.array_distinct(F.filter(hashes, lambda value: value <= max_hash))
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches_by(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches by group, returning one row per `hash` since a merged sketch is unbounded."""
    return sketches.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts; null if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def to_hex_string(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    Spark recomputes an expression for every element if a lambda references it directly.
    """
    return F.transform(F.array(value), func)[0]
