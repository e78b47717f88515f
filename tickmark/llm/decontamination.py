"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency.
A document that contains a fraction t of a set of n shingles must contain one of the first
n - ceil(t * n) + 1. Full containment is required here, so the prefix is just the rarest shingle.
Documents are joined on that shingle, filtered by length and position, and verified word for word.

The benchmark can be arbitrarily large. Only a Bloom filter of bounded size is broadcast, and it
prunes most non-matching shingles before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm import arrays, documents, skew, tasks
from tickmark.llm.documents import DOC_KEY
from tickmark.sources import scratch

SHINGLE_WORDS = 4
# Caps the Bloom filter at 2**21 64-bit cells (16 MB).
MAX_SCREEN_BITS = 21

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

PROBES = (
    "n_words long, probes array<struct<shingle long, position int, context string>>"
)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and `contaminated` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    `hit_words` lists the word positions covered by matching windows. A document is contaminated if
    it has a match and at least `min_percent` percent of its words are covered.

    Null or empty text in either table has no words. `item_ids` holds distinct, sorted strings, with
    null ids mapped to the empty string. Every row of `docs` gets a result, including duplicates;
    other columns are ignored.
    """
    return _score_contamination(docs, benchmark, window_words, min_percent).drop(
        *DOC_KEY
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows flagged by `detect_contamination`, keeping all columns and rows with null text."""
    flagged = _score_contamination(docs, benchmark, window_words, min_percent).filter(
        "contaminated"
    )
    contaminated_keys = scratch.table(flagged.select(*DOC_KEY))
    return (
        documents.pack_rows(docs)
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Screen:
    """A blocked Bloom filter that sets three bits in a single 64-bit cell per shingle."""

    cells: Broadcast
    sizes: Sequence[int]

    SHIFTS = (40, 46, 52)

    @classmethod
    def of(cls, shingles: DataFrame, count: int, sizes: Sequence[int]) -> "_Screen":
        cells = np.zeros(1 << min(count.bit_length() + 3, MAX_SCREEN_BITS), np.int64)
        bits = " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in cls.SHIFTS
        )
        cell_index = F.col("shingle").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            shingles.groupBy(cell_index)
            .agg(F.expr(f"bit_or({bits}) as bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(cells), sizes)

    def passing(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and start positions of shingles that may be in the filter."""
        cells = self.cells.value
        candidates = [np.empty((2, 0), np.int64)]
        for size in self.sizes:
            shingles = _hash_shingles(word_hashes, size)
            cell_masks = cells[shingles & (len(cells) - 1)]
            starts = np.flatnonzero(cell_masks)
            for shift in self.SHIFTS:
                starts = starts[
                    cell_masks[starts] >> (shingles[starts] >> shift & 63) & 1 == 1
                ]
            starts = starts[
                starts + size <= offsets[arrays.find_row_indices(starts, offsets) + 1]
            ]
            candidates.append(np.stack([shingles[starts], starts]))
        shingles, starts = np.concatenate(candidates, axis=1)
        return shingles, starts


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int, min_percent: int
) -> DataFrame:
    if size < 1:
        raise ValueError("window_words must be positive")
    windows, metrics = scratch.materialize_with_metrics(
        scratch.table,
        _benchmark_windows(benchmark, size),
        count="count(*)",
        sizes=f"collect_set(least(length, {SHINGLE_WORDS}))",
    )
    build_bloom_filter = partial(
        _Screen.of, count=metrics["count"], sizes=list(metrics["sizes"])
    )
    texts = documents.select_keyed_text(docs)
    shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = _count_shingles(texts, shingles, build_bloom_filter(shingles))
    prefixes = scratch.table(
        _select_prefix_shingles(shingles, frequencies).join(windows, "window")
    )

    build_probes = partial(
        _build_probes, screen=build_bloom_filter(prefixes), size=size
    )
    doc_probes = scratch.table(tasks.map_column(texts, "text", build_probes, PROBES))
    hits = _hits(doc_probes, prefixes.drop("shingles"), size)
    return doc_probes.join(hits, DOC_KEY, "left").selectExpr(
        *DOC_KEY,
        "doc_id",
        "n_words",
        "coalesce(hit_words, array()) as hit_words",
        "coalesce(item_ids, array()) as item_ids",
        f"hit_words is not null and 100L * size(hit_words) >= {min_percent} * n_words contaminated",
    )


def _benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each distinct window with its word count, shingle hashes and source item ids."""

    def generate_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for item_id, text in zip(
            batch["item_id"].to_pylist(), _normalize_texts(batch["text"])
        ):
            words = text.split()
            length = min(size, len(words))
            shingle_size = min(SHINGLE_WORDS, length)
            shingles = _hash_shingles(arrays.hash_words([text])[0], shingle_size)
            for start in range(len(words) - length + 1 if words else 0):
                window = b" ".join(words[start : start + length])
                yield item_id, window, length, shingles[
                    start : start + length - shingle_size + 1
                ]

    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        documents.text().cast("binary").alias("text"),
    )
    schema = "item_id string, window string, length int, shingles array<long>"
    return (
        tasks.map_batches(
            items,
            lambda batch: tasks.rows_to_columns(generate_windows(batch), 4),
            schema,
        )
        .groupBy("window", "length", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _count_shingles(
    texts: DataFrame, window_shingles: DataFrame, screen: _Screen
) -> DataFrame:
    """Count each benchmark shingle in the corpus (`frequency`) and in the windows (`uses`)."""

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        shingles, _ = screen.passing(
            *arrays.hash_words(_normalize_texts(batch["text"]))
        )
        return np.unique(shingles, return_counts=True)

    return (
        tasks.map_batches(texts.select("text"), count_batch, "shingle long, found long")
        .unionByName(window_shingles.select("shingle", F.lit(0).alias("found")))
        .groupBy("shingle")
        .agg(
            F.sum("found").alias("frequency"),
            F.count_if(F.col("found") == 0).alias("uses"),
        )
        .filter("uses > 0")
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle and offset, dropping the window if no document has it."""
    return (
        skew.salted_join(window_shingles, frequencies, "shingle", ["window"])
        .groupBy("window")
        .agg(F.min(F.struct("frequency", "shingle", "offset")).alias("rarest"))
        .selectExpr(
            "window", "rarest.shingle", "rarest.offset", "rarest.frequency as uses"
        )
        .filter("uses > 0")
    )


def _build_probes(texts: pa.Array, screen: _Screen, size: int) -> tasks.Columns:
    """Return each text's word count and candidate prefix shingles, with context to verify them."""
    texts = _normalize_texts(texts)
    word_hashes, offsets = arrays.hash_words(texts)
    shingles, starts = screen.passing(word_hashes, offsets)
    rows = arrays.find_row_indices(starts, offsets)
    words_by_row = {row: texts[row].split() for row in np.unique(rows)}
    probes = [[] for _ in texts]
    for row, shingle, position in zip(
        rows, shingles.tolist(), (starts - offsets[rows]).tolist()
    ):
        context = words_by_row[row][max(position - size + 1, 0) : position + size]
        probes[row].append((shingle, position, b" ".join(context)))
    return np.diff(offsets), probes


def _hits(doc_probes: DataFrame, prefixes: DataFrame, size: int) -> DataFrame:
    """Return the matched word positions and item ids for each document that contains a window."""
    probes = doc_probes.select(*DOC_KEY, "n_words", F.inline("probes"))
    candidate_words = (
        f"slice(split(context, ' '), least(position, {size - 1}) - offset + 1, length)"
    )
    in_bounds = "length <= n_words and position - offset between 0 and n_words - length"
    hit_positions = F.expr(
        "sequence(position - offset, position - offset + length - 1)"
    )
    return (
        skew.salted_join(probes, prefixes, "shingle", DOC_KEY)
        .filter(f"if({in_bounds}, array_join({candidate_words}, ' '), '') = window")
        .groupBy(*DOC_KEY)
        .agg(
            *[
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
                    name
                )
                for name, column in [
                    ("hit_words", hit_positions),
                    ("item_ids", "item_ids"),
                ]
            ]
        )
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [text.translate(WORD_BYTES) for text in texts.to_pylist()]


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    return arrays.hash_windows(word_hashes[:, 0], size).view(np.int64)
