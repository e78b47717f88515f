"""Byte-level BPE encoding and decoding using a `tokenizers` vocabulary file.

The file is broadcast, and each Python worker compiles its merge rules into a `TokenAutomaton` once.
Each batch of texts is pre-tokenized into words, and only the distinct words are encoded.
"""

import json
import os
import re
import sys
from collections.abc import Callable
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tickmark.llm import arrays, documents, tasks
from tickmark.llm.token_automaton import Merge, TokenAutomaton

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 32 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)
# Contraction suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `token_ids`.

    `path` is the vocabulary file and defaults to `DEFAULT_VOCAB_FILE` in `$TOKENIZER_DIR`. Special
    tokens in the text are mapped to their ids, but none are added. Null or empty text yields an
    empty list. Duplicate rows and rows with null ids are preserved; other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, path)

    def encode_batch(texts: pa.Array) -> tasks.Columns:
        ids, offsets = get_tokenizer().encode(texts)
        return [pa.ListArray.from_arrays(offsets, ids)]

    return tasks.map_column(
        documents.texts(docs), "text", encode_batch, "token_ids array<int>"
    )


def decode(df: DataFrame, path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_tokenizer = broadcast_tokenizer(df.sparkSession, path)
    ids_df = df.select(
        documents.doc_id().alias("doc_id"), F.col("token_ids").cast("array<long>")
    )

    def decode_batch(batch: pa.Array) -> tasks.Columns:
        offsets = arrays.lengths_to_offsets(
            batch.value_lengths().fill_null(0).to_numpy()
        )
        return [
            get_tokenizer().decode(batch.flatten().fill_null(-1).to_numpy(), offsets)
        ]

    return tasks.map_column(ids_df, "token_ids", decode_batch, "text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    Ids are packed as little-endian uint32, the format that training data loaders expect.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, path)

    def round_trip_batch(texts: pa.Array) -> tasks.Columns:
        ids, offsets = get_tokenizer().encode(texts)
        packed_ids = arrays.to_binary_array(ids.astype("<u4"), offsets)
        return np.diff(offsets), packed_ids, get_tokenizer().decode(ids, offsets)

    schema = "n_tokens long, packed_ids binary, decoded string"
    return tasks.map_column(documents.texts(docs), "text", round_trip_batch, schema)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Tokenizer"]:
    """Broadcast a vocabulary file and return a tokenizer loader for the driver or executors."""
    broadcast = spark.sparkContext.broadcast((_read(path), character_kinds()))
    return lambda: _build_tokenizer(*broadcast.value)


def ids_sorted_by_bytes(path: str | None = None) -> np.ndarray:
    """Return all token ids in a vocabulary file, sorted by their byte sequences."""
    return (
        pc.sort_indices(pa.array(_decode_vocab(json.loads(_read(path)))))
        .to_numpy()
        .astype(np.int64)
    )


@cache
def character_kinds() -> bytes:
    """Classify each code point using the `tokenizers` Unicode version, which is not Python's."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.arange(len(table), dtype="<u4")
    code_points[0xD800:0xE000] = 0
    for kind, pattern in [(LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")]:
        splitter = Split(Regex(pattern), "removed", invert=True)
        for plane, kinds in zip(
            code_points.reshape(-1, 1 << 16), table.reshape(-1, 1 << 16)
        ):
            for _, (start, end) in splitter.pre_tokenize_str(
                plane.tobytes().decode("utf-32-le")
            ):
                kinds[start:end] = kind
    return table.tobytes()


class Tokenizer:
    """Batch encoder and decoder built from vocabulary JSON and a character class lookup table."""

    def __init__(self, definition: bytes, kinds: bytes) -> None:
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.kinds = np.frombuffer(kinds, np.uint8)
        pairs = [
            rule.split() if type(rule) is str else rule
            for rule in spec["model"]["merges"]
        ]
        merges = [
            Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self.automaton = TokenAutomaton(_decode_vocab(spec), merges)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, offsets = arrays.flatten_bytes(texts)
        special_spans = self._special_spans(data.tobytes(), offsets)
        is_start = _word_starts(data, np.append(offsets, special_spans), self.kinds)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        bounds = np.flatnonzero(is_start)
        words = arrays.to_binary_array(data, bounds).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[bounds.searchsorted(offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        unknown_indices = np.flatnonzero(
            (ids < 0) | (ids >= len(self.automaton.labels))
        )
        offsets = offsets - np.searchsorted(unknown_indices, offsets)
        texts = self.automaton.decode(np.delete(ids, unknown_indices), offsets)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = self.automaton.encode(*arrays.flatten_bytes(words))
        encoded = pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))
        special_indices = pc.index_in(words, pa.array(list(self.specials), words.type))
        if special_indices.null_count == len(words):
            return encoded
        encoded_specials = pa.array(
            [[token] for token in self.specials.values()], encoded.type
        )
        return pc.coalesce(encoded_specials.take(special_indices), encoded)

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        present = sorted(
            (token for token in self.specials if token in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present)))
        row_bounds = zip(offsets, offsets[1:]) if present else []
        spans = [
            match.span()
            for bounds in row_bounds
            for match in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _read(path: str | None) -> bytes:
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary file")
    return file.read_bytes()


def _decode_vocab(spec: dict) -> list[bytes]:
    """Return each token id's bytes. The file maps unprintable bytes to U+0100 and above."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_map = dict(enumerate(unprintable, 0x100))
    vocab = spec["model"]["vocab"]
    bytes_by_id = {
        vocab[token]: token.translate(byte_map).encode("latin-1") for token in vocab
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


@lru_cache(maxsize=1)
def _build_tokenizer(definition: bytes, kinds: bytes) -> Tokenizer:
    return Tokenizer(definition, kinds)


def _word_starts(
    data: np.ndarray, boundaries: np.ndarray, kind_table: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts and the end of the data. Words never cross `boundaries`.

    A word is a run of characters of the same class. When more text follows a whitespace run, its
    last character is split off: a space prefixes the next word, and any other forms its own word.
    """
    kinds = arrays.classify_bytes(data, kind_table)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= kinds[1:] != kinds[:-1]

    last_spaces = np.flatnonzero((kinds == SPACE) & is_start[1:] & ~is_boundary[1:])
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    unsupported = [
        spec["normalizer"],
        splitter.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ["single_word", "lstrip", "rstrip"])
    config = model["type"], splitter.get("type"), splitter.get("use_regex", True)
    if config != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE with the usual word split is supported"
        )
