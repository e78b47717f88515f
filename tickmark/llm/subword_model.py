"""Train the attention network on a table of subword ids and score texts with it.

The network has one embedding per subword and predicts the next subword over the full vocabulary
with a hierarchical softmax: first its class, then a binary decision at each tree node below it.
Classes are contiguous ranges of lexicographically sorted subwords with similar total frequency.

Setting `inputs` on the network gives a cheaper, less accurate model. It maps rare subwords to
their class and predicts only classes. Symbol bigram counts give the within-class probabilities.

Training runs for one epoch, split into stages. In each stage, every task trains a replica of the
weights on its partition, and Spark averages the replicas.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm import arrays, tasks
from tickmark.llm.attention import Batch, Network, Trainer
from tickmark.llm.subword_tree import Tree

# (percentage of rows, learning rate) per stage. Replicas diverge fastest early in training.
TRAINING_SCHEDULE = [(8, 0.02), (17, 0.02), (30, 0.01), (45, 0.005)]
# Initial learning rate multiplier for per-subword weight rows, which are rarely updated.
ROW_LEARNING_RATE = 10
# Target tokens per replica. Small stages are split further to use all cores, but not below the
# minimum, since a few long training runs learn more than many short ones.
TOKENS_PER_REPLICA = 16_000_000
MIN_TOKENS_PER_REPLICA = 500_000
SMOOTHING = 0.01
# Weight of the within-class unigram prior, as a pseudocount per class and preceding symbol.
PRIOR_PAIRS = 10
# Chunk size for averaging replica updates. Updates are shuffled as float16 values, whose sums are
# exact in float64, so the result does not depend on summation order.
WEIGHTS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SubwordModel:
    """A network, its weights, and each id's input symbol, class and within-class probability.

    If the network has no tree, `log_lifts` holds, for each symbol bigram, the log of the factor by
    which the first symbol scales the within-class probability of the second.

    Texts are packed ids of type `id_dtype`, terminated by the highest id, the EOS token.
    """

    network: Network
    weights: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_lifts: np.ndarray | None

    @classmethod
    def untrained(
        cls, network: Network, counts: np.ndarray, order: np.ndarray
    ) -> "SubwordModel":
        """Build a unigram model from per-id counts. `order` lists ids sorted by subword text."""
        probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        classes = np.empty(len(counts), np.int32)
        classes[order] = (np.cumsum(probs[order]) - probs[order] / 2) * network.classes
        class_probs = np.bincount(classes, probs, network.classes)
        if network.inputs is None:
            tree = Tree.of(
                probs, classes, order[np.lexsort((-probs[order], classes[order]))]
            )
            network = replace(network, inputs=len(counts), tree=tree)
            symbols = np.arange(len(counts), dtype=np.int32)
            log_lifts = None
        else:
            # The most frequent subwords get dedicated symbols; the rest use their class symbol.
            own_symbols = (
                np.argsort(np.argsort(-counts, kind="stable")) + network.classes
            )
            symbols = np.where(
                own_symbols < network.inputs, own_symbols, classes
            ).astype(np.int32)
            log_lifts = np.zeros(network.inputs**2, np.float32)
        log_shares = np.log(probs / class_probs[classes]).astype(np.float32)
        weights = network.initial_weights(class_probs)
        return cls(network, weights, symbols, classes, log_shares, log_lifts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the log10 probability of each text."""
        ids, offsets = unpack(texts, len(self.symbols))
        batches = self._batches(ids, offsets)
        log_probs = np.concatenate(
            [self.network.log_probabilities(self.weights, b) for b in batches]
        )
        if not self.network.tree:
            log_probs += self.log_shares[ids] + self.log_lifts.take(self.pairs(ids))
        return arrays.row_sums(log_probs, offsets, np.float64) / np.log(10)

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of the symbol bigram ending at each id. Expects complete texts."""
        symbols = self.symbols[ids]
        return np.roll(symbols, 1) * self.network.inputs + symbols

    def with_pairs(self, counts: np.ndarray) -> "SubwordModel":
        """Return a model fitted to bigram counts. Within-class probabilities still sum to 1."""
        size = self.network.inputs
        counts = counts.reshape(size, size)
        probs = np.bincount(self.symbols, np.exp(self.log_shares), size)
        classes = np.zeros(size, np.intp)
        classes[self.symbols] = self.classes
        class_counts = (counts @ np.eye(self.network.classes)[classes])[:, classes]
        lifts = (counts / np.where(probs > 0, probs, 1) + PRIOR_PAIRS) / (
            class_counts + PRIOR_PAIRS
        )
        return replace(self, log_lifts=np.log(lifts).astype(np.float32).ravel())

    def trained_on(self, texts_df: DataFrame, lr: float) -> "SubwordModel":
        """Train one replica per partition and return their average, weighted by step count."""
        broadcast_model = texts_df.sparkSession.sparkContext.broadcast(self)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            model = broadcast_model.value
            trainer = Trainer(model.network, model.weights, lr, ROW_LEARNING_RATE * lr)
            for record_batch in batches:
                for batch in model._batches(
                    *unpack(record_batch["ids"], len(model.symbols))
                ):
                    trainer.step(batch)
            if trainer.steps:
                deltas = (trainer.weights - model.weights).astype("<f2")
                starts = np.arange(0, len(deltas), WEIGHTS_PER_CHUNK)
                chunks = arrays.to_binary_array(deltas, np.append(starts, len(deltas)))
                yield starts, np.full(len(starts), trainer.steps), chunks

        averages = (
            tasks.map_partitions(
                texts_df.select("ids"), train, "start long, steps long, run binary"
            )
            .groupBy("start")
            .applyInArrow(_average_updates, "start long, run binary")
            .toArrow()
        )
        weights = self.weights.copy()
        for start, chunk in zip(
            averages["start"].to_pylist(), averages["run"].to_pylist()
        ):
            weights[start : start + WEIGHTS_PER_CHUNK] += np.frombuffer(chunk, "<f4")
        return replace(self, weights=weights)

    def _batches(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[Batch]:
        """Batch inputs and targets. Each text's EOS token is also the next text's start token."""
        targets = ids if self.network.tree else self.classes[ids]
        return self.network.batches(np.roll(self.symbols[ids], 1), targets, offsets)


def fit(texts_df: DataFrame, order: np.ndarray, network: Network) -> SubwordModel:
    """Initialize from unigram counts of `ids`, then train on all rows in stages split by `doc`."""
    counts = _count_ids_per_cell(texts_df, len(order), lambda ids: ids, len(order))
    model = SubwordModel.untrained(network, counts, order)
    start = 0
    cores = texts_df.sparkSession.sparkContext.defaultParallelism
    for percent, lr in TRAINING_SCHEDULE:
        in_stage = F.pmod(F.xxhash64("doc"), F.lit(100)).between(
            start, start + percent - 1
        )
        stage_df = texts_df.filter(in_stage).coalesce(
            _num_replicas(counts.sum() * percent / 100, cores)
        )
        model = model.trained_on(stage_df, lr)
        start = start + percent
    if model.network.tree:
        return model
    return model.with_pairs(
        _count_ids_per_cell(texts_df, len(order), model.pairs, network.inputs**2)
    )


def id_dtype(id_count: int) -> np.dtype:
    return np.min_scalar_type(id_count - 1).newbyteorder("<")


def pack(ids: np.ndarray, offsets: np.ndarray, id_count: int) -> pa.Array:
    """Serialize each text's ids to bytes, appending the EOS token."""
    ids_with_eos = np.insert(ids.astype(id_dtype(id_count)), offsets[1:], id_count - 1)
    return arrays.to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))


def unpack(texts: pa.Array, id_count: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    return (
        data.view(id_dtype(id_count)).astype(np.intp),
        offsets // id_dtype(id_count).itemsize,
    )


def _num_replicas(num_tokens: float, cores: int) -> int:
    full_wave_replicas = cores * math.ceil(num_tokens / TOKENS_PER_REPLICA / cores)
    return max(min(full_wave_replicas, int(num_tokens // MIN_TOKENS_PER_REPLICA)), 1)


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average all replicas' updates to one chunk of weights, weighted by step count."""
    weighted_sum, steps = 0, 0
    for batch in batches:
        deltas = (
            arrays.flatten_bytes(batch["run"])[0]
            .view("<f2")
            .reshape(batch.num_rows, -1)
        )
        weighted_sum += batch["steps"].to_numpy() @ deltas.astype(np.float64)
        steps += batch["steps"].to_numpy().sum()
    mean = (weighted_sum / steps).astype("<f4").tobytes()
    yield pa.record_batch({"start": batch["start"][:1], "run": pa.array([mean])})


def _count_ids_per_cell(
    texts_df: DataFrame,
    id_count: int,
    cell_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count all rows' ids in a histogram of `size` cells, using `cell_fn` to map ids to cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(counts, cell_fn(unpack(batch["ids"], id_count)[0]), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = tasks.map_partitions(
        texts_df.select("ids"), count, "cell int, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), size)
