"""A small causal self-attention model: one head with relative position bias, then a hidden layer.

Activations have one column per token, and each window has its own attention matrix. With a single
head, the key and value projections are absorbed into the `query` and `context` matrices.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from tickmark.llm import arrays, matrices
from tickmark.llm.matrices import (
    column_sums,
    concat_products,
    sum_outer_products,
    matmul,
    sums_by_key,
)
from tickmark.llm.subword_tree import Paths, Tree

# Logits are clipped to this magnitude to keep their exponentials and sums finite and positive.
MAX_SCORE = 30
# Layers with one row per subword. Each batch uses only a few of the rows.
EMBEDDING_TABLES = ["embedding", "fork"]


class Batch(NamedTuple):
    """A batch of consecutive windows.

    `inputs` is prefixed with the first window's overlap. The `real` mask is False for padding.
    """

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens_text: np.ndarray
    paths: Paths | None


class SparseGradient(NamedTuple):
    """A layer's gradient at the unique indices in `rows`. All other rows are zero."""

    rows: np.ndarray | slice
    values: np.ndarray


class _Activations(NamedTuple):
    tokens: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    picks: np.ndarray


class _Turns(NamedTuple):
    """The token index and odds against the target branch for each node on a batch's tree paths."""

    hidden: np.ndarray
    tokens: np.ndarray
    odds_against: np.ndarray

    @classmethod
    def of(cls, node_weights: np.ndarray, hidden: np.ndarray, paths: Paths) -> "_Turns":
        hidden_rows = np.ascontiguousarray(hidden.T)
        token_indices = np.repeat(np.arange(len(hidden_rows)), paths.lengths)
        logits = np.einsum(
            "ij,ij->i",
            node_weights.take(paths.forks, axis=0),
            hidden_rows.take(token_indices, axis=0),
        )
        return cls(hidden_rows, token_indices, _exp_in_place(-paths.sides * logits))


@dataclass(frozen=True)
class Network:
    """Architecture of a next-token prediction model over a vocabulary of `inputs` symbols.

    The output is a hierarchical softmax: it predicts one of `classes`, then a branch at each
    internal node of `tree` under that class. Fitting sets `inputs` and `tree` from the full
    vocabulary unless `inputs` is given. Without a tree, the targets are the classes themselves.

    A window has `overlap + stride` tokens and predicts only at its last `stride` positions. Windows
    start one stride apart, so each token is predicted once. Weights are stored as one flat vector.
    """

    stride: int = 24
    overlap: int = 8
    width: int = 32
    hidden: int = 32
    inputs: int | None = None
    classes: int = 64
    batch_windows: int = 128
    tree: Tree | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        classes_fit_vocab = self.inputs is None or self.classes <= self.inputs
        if not (0 < self.overlap <= self.stride and classes_fit_vocab):
            raise ValueError(
                "overlap must be from 1 to stride, and classes at most inputs"
            )

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Initialize weights to predict the class priors and branch odds regardless of context."""
        size = sum(np.prod(shape) for shape in self._shapes.values())
        weights = (
            np.random.default_rng(0)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        layers = self._layers(weights)
        layers["distance"][:] = -np.log1p(np.arange(self.overlap + self.stride))
        layers["output"][:] = 0
        layers["output"][:, 0] = np.log(np.maximum(class_priors, np.exp(-MAX_SCORE)))
        if self.tree:
            layers["fork"][:] = 0
            layers["fork"][:, 0] = self.tree.log_odds
        return weights

    def batches(
        self, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Batch]:
        """Split non-empty texts into batches of windows. `targets` has each input's next token."""
        lengths = np.diff(offsets)
        spans = np.stack([lengths, -lengths % self.stride], axis=1)
        token_mask = np.repeat(np.tile([True, False], len(lengths)), spans.ravel())
        padded_inputs = np.zeros(self.overlap + len(token_mask), inputs.dtype)
        padded_targets = np.zeros(len(token_mask), targets.dtype)
        padded_inputs[self.overlap :][token_mask], padded_targets[token_mask] = (
            inputs,
            targets,
        )
        is_text_start = np.zeros(len(token_mask) // self.stride, bool)
        is_text_start[
            arrays.lengths_to_offsets(spans.sum(axis=1))[:-1] // self.stride
        ] = True
        for first_window in range(0, len(is_text_start), self.batch_windows):
            start = first_window * self.stride
            end = (first_window + self.batch_windows) * self.stride
            batch_targets = padded_targets[start:end]
            yield Batch(
                padded_inputs[start : end + self.overlap],
                self.tree.classes[batch_targets] if self.tree else batch_targets,
                token_mask[start:end],
                is_text_start[first_window : first_window + self.batch_windows],
                (
                    self.tree.paths_to(batch_targets, token_mask[start:end])
                    if self.tree
                    else None
                ),
            )

    def log_probabilities(self, weights: np.ndarray, batch: Batch) -> np.ndarray:
        """Return the natural log probability of each non-padding target."""
        layers = self._layers(weights)
        state = self._forward(layers, batch)
        log_probs = np.log(state.odds.ravel("K").take(state.picks) / state.totals)
        if batch.paths:
            branches = _Turns.of(layers["fork"], state.hidden, batch.paths)
            log_probs -= np.bincount(
                branches.tokens, np.log1p(branches.odds_against), len(log_probs)
            )
        return log_probs[batch.real]

    def gradient(self, weights: np.ndarray, batch: Batch) -> np.ndarray:
        """Return the gradients from `slopes` as a flat vector with the same layout as `weights`."""
        flat_grad = np.zeros_like(weights)
        for name, (rows, values) in self.slopes(weights, batch).items():
            self._layers(flat_grad)[name][rows] = values
        return flat_grad

    def slopes(self, weights: np.ndarray, batch: Batch) -> dict[str, SparseGradient]:
        """Compute per-layer gradients of the summed negative log-likelihood."""
        layers = self._layers(weights)
        dense_grads = {}
        sparse_grads = {}
        state = self._forward(layers, batch)
        by_window = self._by_window

        d_logits = state.odds
        d_logits *= batch.real / state.totals
        d_logits.ravel("K")[state.picks] -= batch.real
        dense_grads["output"] = sum_outer_products(d_logits, state.hidden.T)
        d_hidden = matmul(layers["output"].T, d_logits)
        if batch.paths:
            branches = _Turns.of(layers["fork"], state.hidden, batch.paths)
            d_branches = (
                -batch.paths.sides * branches.odds_against / (1 + branches.odds_against)
            )
            node_ids = batch.paths.forks
            sparse_grads["fork"] = SparseGradient(
                *sums_by_key(node_ids, branches.hidden, branches.tokens, d_branches)
            )
            d_hidden_rows = np.zeros_like(branches.hidden)
            by_token = matrices.sums_by_run(
                branches.tokens, layers["fork"], node_ids, d_branches
            )
            matrices.put_rows(d_hidden_rows, *by_token)
            d_hidden += d_hidden_rows.T
        d_hidden *= state.hidden > 0
        d_hidden[0] = 0
        dense_grads["token"] = sum_outer_products(d_hidden, state.tokens)
        dense_grads["context"] = sum_outer_products(d_hidden, state.attended.T)
        d_attended = matmul(layers["context"].T, d_hidden)

        d_attention = self._with_keys(state.keys, d_attended)
        d_attention -= by_window(column_sums(d_attended * state.attended)[None])
        d_attention *= state.attention
        by_position = np.ones(len(state.keys), weights.dtype) @ d_attention.swapaxes(
            0, 1
        )
        dense_grads["distance"] = np.bincount(
            self._distances.clip(0).ravel(), by_position.ravel()
        )
        d_queries = concat_products(state.keys.mT, d_attention)
        dense_grads["query"] = sum_outer_products(d_queries, state.tokens)

        d_keys = d_attention @ by_window(state.queries).mT
        d_keys += state.attention @ by_window(d_attended).mT
        d_tokens = matrices.transposed_matmul(d_hidden, layers["token"])
        d_tokens += matrices.transposed_matmul(d_queries, layers["query"])
        d_windows = d_tokens.reshape(-1, self.stride, self.width)
        d_windows += d_keys[:, self.overlap :]
        d_windows[:-1, -self.overlap :] += d_keys[1:, : self.overlap]
        d_embedded = np.concatenate([d_keys[0, : self.overlap], d_tokens])
        positions = np.arange(len(d_embedded))
        ones = np.ones(len(d_embedded), weights.dtype)
        sparse_grads["embedding"] = SparseGradient(
            *sums_by_key(batch.inputs, d_embedded, positions, ones)
        )
        return {
            name: SparseGradient(slice(None), values)
            for name, values in dense_grads.items()
        } | sparse_grads

    def _forward(self, layers: dict[str, np.ndarray], batch: Batch) -> _Activations:
        embedded = layers["embedding"].take(batch.inputs, axis=0)
        tokens = embedded[self.overlap :]
        shape = len(batch.opens_text), self.overlap + self.stride, self.width
        keys = as_strided(
            embedded, shape, (self.stride * embedded.strides[0], *embedded.strides)
        )
        queries = matmul(layers["query"], tokens.T)

        attention = _exp_in_place(self._with_keys(keys, queries))
        attention *= np.exp(layers["distance"][self._distances]) * (
            self._distances >= 0
        )
        attention[batch.opens_text, : self.overlap] = 0
        attention *= 1 / (np.ones((1, shape[1]), attention.dtype) @ attention)
        attended = concat_products(keys.mT, attention)

        hidden = matmul(layers["token"], tokens.T)
        hidden += matmul(layers["context"], attended)
        hidden.clip(0, np.inf, out=hidden)
        # A constant unit provides the output layer's bias term.
        hidden[0] = 1
        exp_logits = _exp_in_place(matmul(layers["output"], hidden))
        target_indices = matrices.flat_indices(exp_logits, batch.targets)
        exp_sums = column_sums(exp_logits)
        return _Activations(
            tokens,
            keys,
            queries,
            attention,
            attended,
            hidden,
            exp_logits,
            exp_sums,
            target_indices,
        )

    def _with_keys(self, keys: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the dot products between each window's keys and its token columns."""
        return keys @ np.ascontiguousarray(self._by_window(columns))

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        return matrices.tile_columns(columns, self.stride)

    def _layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        layers, end = {}, 0
        for name, shape in self._shapes.items():
            start, end = end, end + math.prod(shape)
            layers[name] = weights[start:end].reshape(shape)
        return layers

    @cached_property
    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "distance": (self.overlap + self.stride,),
            "token": (self.hidden, self.width),
            "context": (self.hidden, self.width),
            "output": (self.classes, self.hidden),
            "fork": (len(self.tree.log_odds) if self.tree else 0, self.hidden),
        }

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative distance from each key to each query in a window; negative for future keys."""
        positions = np.arange(self.overlap + self.stride)
        return positions[self.overlap :] - positions[:, None]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        # The epsilon keeps the moments of unused inputs from decaying into slow subnormal floats.
        grad = gradient + 1e-12
        self.steps += 1
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= (
            self.rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-4)
        )


class Trainer:
    """Trains a copy of a network's weights at a per-step cost independent of vocabulary size.

    `EMBEDDING_TABLES` use row-wise Adagrad, updating only the rows that a batch references. All
    other layers use Adam.
    """

    def __init__(
        self,
        network: Network,
        weights: np.ndarray,
        learning_rate: float,
        row_learning_rate: float,
    ) -> None:
        self.network = network
        self.weights = weights.copy()
        self.row_rate = row_learning_rate
        self.steps = 0
        self.layers = network._layers(self.weights)
        self.squares = {
            name: np.full(len(self.layers[name]), 0.1, np.float32)
            for name in EMBEDDING_TABLES
        }
        self.adams = {
            name: Adam(self.layers[name], learning_rate)
            for name in self.layers.keys() - EMBEDDING_TABLES
        }

    def step(self, batch: Batch) -> None:
        self.steps += 1
        for name, (rows, values) in self.network.slopes(self.weights, batch).items():
            layer = self.layers[name]
            if name in EMBEDDING_TABLES:
                squared_grads = np.einsum("ij,ij->i", values, values) / layer.shape[1]
                squared_grads += self.squares[name].take(rows)
                self.squares[name].put(rows, squared_grads)
                values *= (self.row_rate / np.sqrt(squared_grads))[:, None]
                matrices.put_rows(layer, rows, layer.take(rows, axis=0) - values)
            else:
                self.adams[name].step(values)
                layer[:] = self.adams[name].weights


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max(initial=0) > MAX_SCORE or logits.min(initial=0) < -MAX_SCORE:
        logits.clip(-MAX_SCORE, MAX_SCORE, out=logits)
    return np.exp(logits, out=logits)
