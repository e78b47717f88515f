"""Score documents with a subword self-attention model and a word unigram baseline.

Both models are fit on all training documents. The word vocabulary grows with the corpus, so counts
are aggregated and looked up per shard and never collected to the driver.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm import arrays, bpe, subword_model, tasks
from tickmark.llm.attention import Network
from tickmark.llm.blocks import Blocks, ShuffleEntries
from tickmark.sources import scratch

WORD_SMOOTHING = 0.1
# Lowercases A-Z and maps ASCII whitespace to a space.
BYTE_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

# One half of a word's 128-bit hash selects its shard; the other is its key within the shard.
WORD_COUNT_DTYPE = np.dtype([("word", "<u8"), ("count", "<u4")])
# Exactly one block requesting a known word is its `owner` and adds it to the distinct word count.
WORD_TOTAL_DTYPE = np.dtype([("total", "<i8"), ("owner", "?")])
DOC_COUNTS_SCHEMA = """
    doc long, doc_id long, held_out boolean,
    n_words long, n_known long, log_counts double, owned long, ids binary
"""


def score(
    docs: DataFrame,
    held_out: Column,
    network: Network = Network(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each output
    row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (total training tokens), the smoothed unigram `base_score` and the model's `score`. Scores are
    base-10 log probabilities. `vocab_path` is the `bpe` vocabulary file for subword tokenization.

    A null or empty text is just the end token, and a null `held_out` is treated as false. Duplicate
    rows are counted and returned separately. With no training rows, all subwords are equally
    likely. Other columns are ignored.
    """
    load_tokenizer = bpe.broadcast_tokenizer(docs.sparkSession, vocab_path)
    blocks = Blocks.of(docs, held_out.eqNullSafe(True).alias("held_out"))
    counts = blocks.send(partial(_count_words, shards=blocks.count), WORD_COUNT_DTYPE)
    count_fn = partial(_compute_doc_counts, shards=blocks.count, load=load_tokenizer)
    counts_df, metrics = scratch.materialize_with_metrics(
        scratch.table,
        blocks.map(
            count_fn,
            DOC_COUNTS_SCHEMA,
            counts.answer(_sum_word_counts, WORD_TOTAL_DTYPE),
        ),
        ends="count_if(not held_out)",
        tokens="coalesce(sum(if(held_out, 0, n_words + 1)), 0)",
        distinct_words="coalesce(sum(owned), 0)",
    )
    order = bpe.ids_sorted_by_bytes(vocab_path)
    model = subword_model.fit(
        counts_df.filter("not held_out"), np.append(len(order), order), network
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = tasks.map_column(
        counts_df, "ids", lambda ids: [model_bc.value.scores(ids)], "score double"
    )

    eos_known = min(metrics["ends"], 1)
    normalizer = metrics["tokens"] + WORD_SMOOTHING * (
        metrics["distinct_words"] + eos_known + 1
    )
    log_counts = F.col("log_counts") + F.log10(F.lit(metrics["ends"] + WORD_SMOOTHING))
    n_tokens = F.col("n_words") + 1
    return scored_df.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + eos_known).alias("n_known"),
        F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * F.log10(F.lit(normalizer))).alias("base_score"),
        "score",
    )


class _Words(NamedTuple):
    """A block's normalized `texts` (one space before each word) and dictionary-encoded words."""

    texts: pa.Array
    indices: np.ndarray
    offsets: np.ndarray
    names: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, shards: int) -> "_Words":
        data, offsets = _normalize_texts(rows["text"].combine_chunks())
        texts = arrays.to_binary_array(data, offsets)
        word_offsets = np.append(np.flatnonzero(data == ord(" ")), len(data))
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        digests, _ = arrays.hash_words(
            [arrays.flatten_bytes(words.dictionary)[0].tobytes()]
        )
        offsets = np.searchsorted(word_offsets, offsets)
        return cls(
            texts,
            words.indices.to_numpy(),
            offsets,
            digests[:, 0],
            digests[:, 1] % shards,
        )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply `BYTE_NORMALIZATION_TABLE` and return the flattened bytes and text offsets.

    Each word is preceded by a single space. All other whitespace is removed.
    """
    data, offsets = arrays.flatten_bytes(texts)
    joined = b" ".join([b"", *np.split(data, offsets[1:])]).translate(
        BYTE_NORMALIZATION_TABLE
    )
    data = np.frombuffer(joined, np.uint8)
    offsets = offsets + np.arange(len(offsets))
    is_space = data == ord(" ")
    is_redundant = is_space[:-1] & is_space[1:]
    return data[:-1][~is_redundant], offsets - np.flatnonzero(
        is_redundant
    ).searchsorted(offsets)


def _count_words(rows: pa.Table, shards: int) -> ShuffleEntries:
    """Return each distinct word in a block with its count in training rows, which may be 0."""
    words = _Words.of(rows, shards)
    train_mask = np.repeat(~rows["held_out"].to_numpy(), np.diff(words.offsets))
    counts = np.bincount(words.indices[train_mask], minlength=len(words.names))
    return ShuffleEntries(
        words.shards, np.rec.fromarrays([words.names, counts], WORD_COUNT_DTYPE)
    )


def _sum_word_counts(asked: ShuffleEntries) -> ShuffleEntries:
    word_keys, indices = np.unique(asked.values["word"], return_inverse=True)
    totals = np.bincount(indices, asked.values["count"])
    owners = np.zeros(len(word_keys), np.int64)
    np.maximum.at(owners, indices, np.arange(len(indices)))
    responses = np.zeros(len(indices), WORD_TOTAL_DTYPE)
    responses["total"], responses["owner"][owners[totals > 0]] = totals[indices], True
    return ShuffleEntries(asked.addresses, responses)


def _compute_doc_counts(
    rows: pa.Table,
    answers: ShuffleEntries,
    shards: int,
    load: Callable[[], bpe.Tokenizer],
) -> tasks.Columns:
    """Build the `DOC_COUNTS_SCHEMA` columns. The first row holds the block's `owned` word count."""
    words, tokenizer = _Words.of(rows, shards), load()
    totals = np.empty(len(words.names))
    totals[np.argsort(words.shards, kind="stable")] = answers.values["total"]
    owned_counts = np.zeros(rows.num_rows, np.int64)
    owned_counts[0] = answers.values["owner"].sum()
    return (
        *[rows[name].combine_chunks() for name in ("doc", "doc_id", "held_out")],
        np.diff(words.offsets),
        arrays.row_sums((totals > 0)[words.indices], words.offsets),
        arrays.row_sums(
            np.log10(totals + WORD_SMOOTHING)[words.indices], words.offsets, float
        ),
        owned_counts,
        subword_model.pack(
            *tokenizer.encode(words.texts), len(tokenizer.automaton.labels) + 1
        ),
    )
