"""Language identification using bit-sliced n-gram Bloom filters.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash
functions, and each cell stores one bit per language, so ANDing an n-gram's cells gives a bitmask of
the languages that contain it. Counting each bit over a text gives a hit rate per language, which is
then corrected for the filter's false-positive rate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.llm import arrays, documents, tasks
from tickmark.sources import scratch

UNDETERMINED = "und"
# N-gram lengths in bytes. N-grams are extracted from lowercased, space-separated words.
NGRAM_ORDERS = [2, 4]
# Minimum frequency of an n-gram within a language to enter its filter. Bounds the fill ratio.
MIN_RATE = 1e-6
# Minimum frequency relative to the language that uses the n-gram most. Without this, quotations and
# mislabelled rows in a large corpus would add every n-gram to every language.
MIN_RELATIVE_RATE = 0.25

CELL_BITS = 20
# Odd multipliers below 2**31, one for each hash function.
HASH_MULTIPLIERS = [0x61C88647, 0x27D4EB2F, 0x165667B1]
# Caps the broadcast at 64 MB (1 MB per eight languages).
MAX_LANGUAGES = 512

PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with one row of `planes` per eight languages.

    `languages` is sorted by amount of training text, descending.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tasks.Columns:
        """Return each text's language and corrected hit rate. Ties go to the earlier language."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ngrams, counts = _extract_ngrams(texts)
        hit_rates = (
            self._hits(ngrams, counts)
            / np.maximum(counts * len(NGRAM_ORDERS), 1)[:, None]
        )
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(counts > 0, predictions, UNDETERMINED), scores.max(axis=1).clip(
            0, 1
        )

    def _hits(self, ngrams: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """Count Bloom filter hits per text and language."""
        bit_table = np.arange(256)[:, None] >> np.arange(8) & 1
        bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
        hits = np.zeros((len(counts), len(self.planes), 8))
        for values in ngrams:
            cells = [
                values * np.uint32(factor) >> (32 - CELL_BITS)
                for factor in HASH_MULTIPLIERS
            ]
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in cells])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(counts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ bit_table
        return hits.reshape(len(counts), -1)[:, : len(self.languages)]


def fit(labelled_docs: DataFrame) -> LanguageFilters:
    """Build the filters from the `text` of all rows whose `lang` is not null."""
    train_df = labelled_docs.filter("lang is not null").select(
        F.col("lang").cast("string"), documents.text().alias("text")
    )
    counts_df = scratch.table(
        tasks.map_partitions(
            train_df, _count_ngrams, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    lang_ids = np.arange(len(totals))
    lang_df = labelled_docs.sparkSession.createDataFrame(
        totals.append_column("number", [lang_ids])
    )

    hashes = [
        f"shiftright(gram * {m} & {2**32 - 1}, {32 - CELL_BITS})"
        for m in HASH_MULTIPLIERS
    ]
    cells = (
        counts_df.join(F.broadcast(lang_df), "lang")
        .withColumn("rate", F.col("count") / F.col("total"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(f"rate >= {MIN_RATE} and rate >= {MIN_RELATIVE_RATE} * highest")
        .selectExpr("number", f"explode(array({', '.join(hashes)})) as cell")
        .groupBy(
            F.expr("int(number div 8) as plane"),
            F.col("cell").cast("int").alias("cell"),
        )
        .agg(F.expr("smallint(bit_or(shiftleft(1, int(number % 8)))) as mask"))
        .toArrow()
    )
    planes = np.zeros((-(-len(totals) // 8), 1 << CELL_BITS), np.uint8)
    planes[cells["plane"].to_numpy(), cells["cell"].to_numpy()] = cells[
        "mask"
    ].to_numpy()
    fill_ratios = np.array(
        [np.mean(planes[i // 8] >> i % 8 & 1) for i in range(len(totals))]
    )
    return LanguageFilters(
        totals["lang"].to_pylist(), planes, fill_ratios ** len(HASH_MULTIPLIERS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] per row, based only on its full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the filters
    contain no languages. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)
    texts_df = documents.texts(docs)
    return tasks.map_column(
        texts_df,
        "text",
        lambda batch: filters_bc.value.predict(batch),
        PREDICTION_SCHEMA,
    )


def keep_identified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep rows that `identify_languages` assigns a language with a score of at least `min_score`.

    All columns are preserved. If the filters contain no languages, texts cannot be scored, so every
    text containing a letter is kept.
    """
    if not filters.languages:
        return docs.filter(documents.text().rlike(r"\p{L}"))
    tasks.prepare_session(docs.sparkSession)
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        languages, scores = filters_bc.value.predict(texts)
        return pa.array((np.asarray(languages) != UNDETERMINED) & (scores >= min_score))

    return docs.filter(is_identified(documents.text()))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
            yield pa.repeat(language, len(ngrams)), ngrams, counts


def _extract_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the integer-encoded n-grams of each order, and each text's n-gram count per order.

    An n-gram ends at every byte of a letter and at the space after each word.
    """
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    is_letter = arrays.classify_bytes(data, _build_letter_mask())
    keep_mask = is_letter | np.roll(is_letter, 1)
    counts = arrays.row_sums(keep_mask, offsets)
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask].tobytes()
    windows = np.ndarray(
        len(normalized), "<u4", b"   " + normalized, strides=(1,)
    ).copy()
    # Left-pad each text with spaces so its n-grams do not include bytes from the previous text.
    for pos in range(3):
        boundary_indices = arrays.lengths_to_offsets(counts)[:-1][counts > pos] + pos
        windows.view(np.uint8).reshape(-1, 4)[boundary_indices, : 3 - pos] = ord(" ")
    return [windows >> 8 * (4 - order) for order in NGRAM_ORDERS], counts


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
