"""A hierarchical softmax tree in which each class is recursively bisected into single subwords.

Choosing a class and then a branch at each internal node gives a normalized distribution over the
full vocabulary, at a cost logarithmic in its size. (Morin and Bengio, 2005.)
"""

from typing import NamedTuple

import numpy as np

from tickmark.llm import arrays


class Paths(NamedTuple):
    """Paths to subwords: the internal nodes (`forks`) and branches taken (`sides`, -1 or 1)."""

    lengths: np.ndarray
    forks: np.ndarray
    sides: np.ndarray


class Tree(NamedTuple):
    """Each id's class and path, and the empirical `log_odds` of branch 1 at each internal node."""

    classes: np.ndarray
    paths: Paths
    starts: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, probs: np.ndarray, classes: np.ndarray, order: np.ndarray) -> "Tree":
        """Build the tree by recursively bisecting each class by probability mass.

        `probs` must be positive, and `order` lists the ids sorted by class. Each internal node is
        numbered by its split point: the index in `order` of the first id in its right subtree.
        """
        cumulative = np.append(0, np.cumsum(probs[order]))
        midpoints = cumulative[:-1] + probs[order] / 2
        low, high = (
            np.searchsorted(classes[order], classes, side) for side in ("left", "right")
        )
        ids, positions, log_odds = (
            np.arange(len(order)),
            np.argsort(order),
            np.zeros(len(order)),
        )
        levels = []
        while len(ids):
            ids, low, high = (column[high - low > 1] for column in (ids, low, high))
            splits = np.searchsorted(
                midpoints, (cumulative[low] + cumulative[high]) / 2
            )
            splits = splits.clip(low + 1, high - 1)
            is_right = positions[ids] >= splits
            branch_probs = np.bincount(2 * splits + is_right, probs[ids])
            log_odds[splits] = np.log(
                branch_probs[2 * splits + 1] / branch_probs[2 * splits]
            )
            levels.append((ids, splits, is_right))
            low, high = np.where(is_right, splits, low), np.where(
                is_right, high, splits
            )
        ids, splits, is_right = map(np.concatenate, zip(*levels))
        by_id = np.argsort(ids, kind="stable")
        lengths = np.bincount(ids, minlength=len(order))
        paths = Paths(
            lengths,
            splits[by_id].astype(np.int32),
            2 * is_right[by_id].astype(np.int8) - 1,
        )
        return cls(classes, paths, arrays.lengths_to_offsets(lengths), log_odds)

    def paths_to(self, ids: np.ndarray, mask: np.ndarray) -> Paths:
        """Return the concatenated paths to `ids`, with an empty path wherever `mask` is false."""
        lengths = self.paths.lengths[ids] * mask
        indices = arrays.concat_ranges(self.starts[ids], lengths)
        return Paths(lengths, self.paths.forks[indices], self.paths.sides[indices])
