"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its word windows. The sketches are shuffled in sparse
   form and merged per shard, so the merged sketch scales with the corpus and never saturates.
2. A count-min sketch never underestimates, so only windows with an estimated count of at least two
   are grouped by their 128-bit digests to find the first document containing each.
3. Each block removes the windows that first occurred in another document.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickmark.llm import arrays, tasks
from tickmark.llm.blocks import Blocks, ShuffleEntries

SKETCH_DEPTH = 4
SKETCH_WIDTH_BITS = 22

# A sparse sketch is a list of hash codes. Each increments one counter per row of its shard's sketch.
CODE = np.dtype("<u4")
PLACE = np.dtype("<u4")
WINDOW = np.dtype(
    [("digest", "<u8", 2), ("doc", "<i8"), ("place", PLACE), ("settled", "?")]
)
RESULT = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_substrings(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Null, empty and short
    texts have no windows. Repeats within a text or across rows with the same id are kept, and null
    ids sort last.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by single spaces)
    for every input row. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    blocks = Blocks.of(docs)
    sketch_params = {"size": window_words, "shards": blocks.count}
    likely_duplicates = blocks.send(
        partial(_build_sketch, **sketch_params), CODE
    ).answer(_find_likely_duplicates, CODE)
    candidates = blocks.send(
        partial(_find_candidate_windows, **sketch_params), WINDOW, likely_duplicates
    )
    duplicates = candidates.answer(_find_duplicate_windows, PLACE)
    return blocks.map(
        partial(_remove_duplicate_windows, size=window_words), RESULT, duplicates
    )


def estimate_counts(codes: np.ndarray) -> np.ndarray:
    """Build a count-min sketch of `codes` and return the estimated count of each."""
    estimates = np.full(len(codes), len(codes), np.uint32)
    hashes = codes.astype(np.uint64)
    for _ in range(SKETCH_DEPTH):
        hashes *= arrays.MIX_MULTIPLIER
        buckets = (hashes >> np.uint64(64 - SKETCH_WIDTH_BITS)).view(np.int64)
        counters = np.zeros(1 << SKETCH_WIDTH_BITS, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _compute_window_digests(
    rows: pa.Table, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window digests, their word positions in the block, and the text offsets."""
    word_hashes, offsets = arrays.hash_words(rows["text"].to_pylist())
    positions = arrays.window_starts(offsets, size)
    return (
        arrays.hash_windows(word_hashes, size).take(positions, axis=0),
        positions,
        offsets,
    )


def _compute_slots(digests: np.ndarray, shards: int) -> np.ndarray:
    """Pack each window's shard (high 32 bits) and hash code (low 32 bits) into one integer."""
    return (digests[:, 0] % np.uint64(shards)) << np.uint64(32) | digests[:, 1].astype(
        CODE
    )


def _build_sketch(rows: pa.Table, size: int, shards: int) -> ShuffleEntries:
    """Build a block's sparse sketch. Counts are capped at two, which is all the prefilter needs."""
    slots, counts = np.unique(
        _compute_slots(_compute_window_digests(rows, size)[0], shards),
        return_counts=True,
    )
    slots = np.repeat(slots, np.minimum(counts, 2))
    return ShuffleEntries(slots >> np.uint64(32), slots.astype(CODE))


def _find_likely_duplicates(sketches: ShuffleEntries) -> ShuffleEntries:
    is_repeated = estimate_counts(sketches.values) > 1
    return ShuffleEntries(sketches.addresses[is_repeated], sketches.values[is_repeated])


def _find_candidate_windows(
    rows: pa.Table, suspects: ShuffleEntries, size: int, shards: int
) -> ShuffleEntries:
    """Return the block's windows that pass the prefilter.

    Windows that also occur in an earlier document of the same block are known duplicates and are
    marked `settled`. Their digests are zeroed and they are routed to the shard matching the block
    number, so a frequent passage does not cause shard skew.
    """
    digests, positions, offsets = _compute_window_digests(rows, size)
    candidate_slots = (
        suspects.addresses.astype(np.uint64) << np.uint64(32) | suspects.values
    )
    is_candidate = pc.is_in(
        _compute_slots(digests, shards), pa.array(candidate_slots)
    ).to_numpy(False)
    windows = np.zeros(np.count_nonzero(is_candidate), WINDOW)
    windows["digest"], windows["place"] = digests[is_candidate], positions[is_candidate]
    windows["doc"] = rows["doc"].to_numpy()[
        arrays.find_row_indices(positions[is_candidate], offsets)
    ]
    windows["settled"] = is_duplicate = _has_earlier_occurrence(windows)
    addresses = windows["digest"][:, 0] % np.uint64(shards)
    addresses[is_duplicate], windows["digest"][is_duplicate] = (
        rows["block"][0].as_py(),
        0,
    )
    return ShuffleEntries(addresses, windows)


def _find_duplicate_windows(candidates: ShuffleEntries) -> ShuffleEntries:
    is_duplicate = candidates.values["settled"] | _has_earlier_occurrence(
        candidates.values
    )
    return ShuffleEntries(
        candidates.addresses[is_duplicate], candidates.values["place"][is_duplicate]
    )


def _has_earlier_occurrence(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose digest also appears with a smaller document id."""
    order = np.lexsort([windows["doc"], *windows["digest"].T])
    doc_ids = windows["doc"][order]
    is_run_start = arrays.run_starts(*windows["digest"][order].T)
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = doc_ids > doc_ids[is_run_start][np.cumsum(is_run_start) - 1]
    return is_duplicate


def _remove_duplicate_windows(
    rows: pa.Table, later: ShuffleEntries, size: int
) -> tasks.Columns:
    positions = np.sort(later.values).astype(np.int64)
    results, offset = [], 0
    for text in rows["text"].to_pylist():
        words = text.split()
        start, end = np.searchsorted(positions, [offset, offset + len(words)])
        kept_words = words
        if start < end:
            window_starts = positions[start:end] - offset
            coverage_deltas = np.bincount(window_starts, minlength=len(words) + 1)
            coverage_deltas[window_starts + size] -= 1
            kept_words = list(
                compress(words, (np.cumsum(coverage_deltas) == 0).tolist())
            )
        results.append(
            (len(words), len(words) - len(kept_words), b" ".join(kept_words))
        )
        offset += len(words)
    return rows["doc_id"].combine_chunks(), *tasks.rows_to_columns(results, 3)
