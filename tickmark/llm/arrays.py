"""Helpers for text and list batches stored as flat numpy arrays with row `offsets`."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

# Odd 64-bit constants with well-mixed bits: the golden ratio and a SplitMix64 multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return two 64-bit hashes per word, plus the text offsets."""
    digests = [b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts]
    offsets = lengths_to_offsets([len(digest) // 16 for digest in digests])
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2), offsets


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every sliding window of `size` items that fits within a row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` hashes by repeatedly doubling the window span."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        hashes *= MIX_MULTIPLIER
        span += step
    return hashes ^ (hashes >> np.uint64(32))


def classify_bytes(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the lookup table entry for its character's code point."""
    classes = np.frombuffer(
        bytearray(data).translate(lookup_table[:256].tobytes()), lookup_table.dtype
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        lookup_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes
