"""Corpus-wide word lookups without exploding documents into one Spark row per word.

Documents are shuffled once into blocks of a few megabytes, and lookup keys are hash-partitioned
into the same number of shards. Each block pre-aggregates its entries and sends one packed message
per shard. Each shard processes its entries from the whole corpus and replies to each block.
Nothing is broadcast, and even a hot key reaches its shard only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark import session
from tickmark.llm import arrays, documents, tasks
from tickmark.llm.documents import DOC_KEY

BLOCK_BYTES = 4 << 20
MESSAGE_SCHEMA = "sender int, receiver int, content binary"


class ShuffleEntries(NamedTuple):
    """Values paired with the id of their source or destination shard or block."""

    addresses: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Parcels:
    """Shuffle messages: `MESSAGE_SCHEMA` rows whose payloads are serialized `dtype` arrays."""

    rows: DataFrame
    dtype: np.dtype

    def answer(
        self, func: Callable[[ShuffleEntries], ShuffleEntries], dtype: np.dtype
    ) -> "Parcels":
        """Apply `func` to each shard's incoming entries to produce replies for the blocks."""
        request_dtype = self.dtype
        schema = tasks.parse_arrow_schema(MESSAGE_SCHEMA)

        def process_shard(key: tuple, messages: pa.Table) -> pa.Table:
            entries = func(_unpack(messages, request_dtype))
            return pa.table(
                tasks.to_record_batch(_pack(key[0].as_py(), entries, dtype), schema)
            )

        return Parcels(
            self.rows.groupBy("receiver").applyInArrow(process_shard, MESSAGE_SCHEMA),
            dtype,
        )


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into `count` blocks. Each pass sees a block's rows sorted by key.

    All passes belong to one query, so Spark reuses the same shuffle. Duplicate texts are
    distributed by id; only rows with the same id and text are guaranteed to share a block.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, *extra_cols: Column) -> "Blocks":
        spark = docs.sparkSession
        tasks.prepare_session(spark)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 32
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES), session.get_shuffle_partitions(spark)
        )
        block_id = F.pmod(F.xxhash64(*DOC_KEY), F.lit(num_blocks)).cast("int")
        return cls(
            documents.select_keyed_text(docs, *extra_cols).withColumn(
                "block", block_id
            ),
            num_blocks,
        )

    def send(
        self,
        func: Callable[..., ShuffleEntries],
        dtype: np.dtype,
        replies: Parcels | None = None,
    ) -> Parcels:
        """Apply `func` to each block and its optional replies to produce messages for shards."""

        def build_messages(
            rows: pa.Table, *reply_entries: ShuffleEntries
        ) -> tasks.Columns:
            return _pack(rows["block"][0].as_py(), func(rows, *reply_entries), dtype)

        return Parcels(self.map(build_messages, MESSAGE_SCHEMA, replies), dtype)

    def map(
        self,
        func: Callable[..., tasks.Columns],
        schema_ddl: str,
        replies: Parcels | None = None,
    ) -> DataFrame:
        """Apply `func` to each block and its optional replies to produce `schema_ddl` rows."""
        schema = tasks.parse_arrow_schema(schema_ddl)

        def process_block(rows: pa.Table, *reply_entries: ShuffleEntries) -> pa.Table:
            rows = rows.sort_by([(name, "ascending") for name in DOC_KEY])
            return pa.table(tasks.to_record_batch(func(rows, *reply_entries), schema))

        grouped = self.rows.groupBy("block")
        if replies is None:
            return grouped.applyInArrow(lambda rows: process_block(rows), schema_ddl)
        dtype = replies.dtype
        return grouped.cogroup(replies.rows.groupBy("receiver")).applyInArrow(
            lambda rows, messages: process_block(rows, _unpack(messages, dtype)),
            schema_ddl,
        )


def _pack(sender: int, entries: ShuffleEntries, dtype: np.dtype) -> tasks.Columns:
    """Serialize entries into one message per address, byte-shuffled for better compression."""
    order = np.argsort(entries.addresses, kind="stable")
    addresses = entries.addresses[order]
    byte_matrix = (
        entries.values[order].astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize)
    )
    starts = np.flatnonzero(arrays.run_starts(addresses))
    payloads = [chunk.T.tobytes() for chunk in np.split(byte_matrix, starts)[1:]]
    return [sender] * len(starts), addresses[starts], payloads


def _unpack(messages: pa.Table, dtype: np.dtype) -> ShuffleEntries:
    """Deserialize messages into entries sorted by sender, preserving each sender's order."""
    messages = messages.sort_by("sender")
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in messages["content"].to_pylist()
    ]
    byte_matrix = np.concatenate(
        [np.empty((dtype.itemsize, 0), np.uint8), *chunks], axis=1
    )
    senders = np.repeat(
        messages["sender"].to_numpy(), [chunk.shape[1] for chunk in chunks]
    )
    return ShuffleEntries(senders, np.frombuffer(byte_matrix.T.tobytes(), dtype))
