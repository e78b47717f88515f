"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from a single state with a self-loop for each byte. Each merge of u and v adds
an arc uv parallel to every path u, v, and redirects arcs u to a copy of their target state without
the arc v. After the last merge, each byte string matches exactly one path, which is its encoding.
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024.)

All arcs with the same label lead to the same state. The transition table is therefore stored as
one target state per label, plus a bitmap of the missing arcs by state and label.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickmark.llm import arrays

# Sentinel for "no label". As an index, it selects the extra last entry of each label-indexed table.
NONE = -1
# Vectorized encoding is only worthwhile with more than this many words.
FEW_WORDS = 16


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A BPE tokenization DFA.

    `labels` holds the bytes of each token id and must include every single byte. `merges` must be
    ordered by priority, highest first.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]) -> None:
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len({labels[token] for token in byte_tokens}) != 256:
            raise ValueError("the vocabulary must have a token for every byte")
        self.labels = pa.array(labels, pa.large_binary())
        self.lengths = np.array([*map(len, labels), 0])
        self.columns, forbidden_ranges = _assign_label_columns(
            len(labels), byte_tokens, merges
        )

        # Each label's target state, represented as a bitmask of the columns where it has no arc.
        state_masks = dict.fromkeys(byte_tokens, 0)
        for (left, right, merged), (low, high) in zip(merges, forbidden_ranges):
            if (
                left in state_masks
                and right in state_masks
                and not state_masks[left] >> low & 1
            ):
                state_masks[merged] = state_masks[right]
                state_masks[left] |= (1 << high) - (1 << low)

        state_ids = {
            state: i
            for i, state in enumerate(dict.fromkeys([0, *state_masks.values()]))
        }
        self.targets = np.zeros(len(labels) + 1, np.int64)
        self.targets[list(state_masks)] = [
            state_ids[state] for state in state_masks.values()
        ]
        self.missing = np.empty((len(state_ids), self.columns.max() // 8 + 1), np.uint8)
        for state, row in zip(state_ids, self.missing):
            row[:] = np.frombuffer(state.to_bytes(len(row), "little"), np.uint8)
        self.spellings = _Trie(
            {labels[token]: token for token in state_masks}, len(labels)
        )

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        columns = self.columns[labels]
        return (self.missing[states, columns >> 3] >> (columns & 7) & 1 == 0) & (
            labels != NONE
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the token ids and each word's offset into them.

        The search is vectorized across words. Each step takes the longest matching label that has
        an arc from the current state, and backtracks if none remains. A prefix has only one path,
        so no position is reached twice and the running time is linear.
        """
        longest = np.append(self.spellings.longest_at(data, offsets), NONE)
        path = np.full(len(data), NONE)
        starts, ends = offsets[:-1], offsets[1:]
        pos, label = starts, longest[starts]
        while len(pos) > FEW_WORDS:
            previous = np.where(pos > starts, path[pos - 1], NONE)
            advance = self.has_arc(self.targets[previous], label)
            backtrack = label == NONE
            pos = pos + advance * self.lengths[label]
            moved = np.flatnonzero(advance | backtrack)
            path[pos[moved] - 1] = label[moved]
            pos -= backtrack * self.lengths[previous]
            shorter = self.spellings.shorter[np.where(backtrack, previous, label)]
            label = np.where(advance, longest[pos], shorter)
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            label = label[active]
            starts = starts[active]
            ends = ends[active]
        for word_state in np.stack([starts, pos, ends, label], axis=1).tolist():
            self._finish(longest.data, path.data, *word_state)
        token_ends = np.flatnonzero(path != NONE)
        return path[token_ends], np.searchsorted(token_ends, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row's token ids to bytes."""
        data, label_offsets = arrays.flatten_bytes(self.labels.take(ids))
        return arrays.to_binary_array(data, label_offsets[offsets])

    def _finish(
        self,
        longest: memoryview,
        path: memoryview,
        start: int,
        pos: int,
        end: int,
        label: int,
    ) -> None:
        """Finish encoding one word in a scalar loop; very long words can take millions of steps."""
        targets = self.targets.data
        columns = self.columns.data
        missing = self.missing.data
        lengths = self.lengths.data
        shorter = self.spellings.shorter.data
        while pos < end:
            previous = path[pos - 1] if pos > start else NONE
            column = columns[label]
            if label == NONE:
                path[pos - 1] = NONE
                pos = pos - lengths[previous]
                label = shorter[previous]
            elif missing[targets[previous], column >> 3] >> (column & 7) & 1:
                label = shorter[label]
            else:
                pos += lengths[label]
                path[pos - 1], label = label, longest[pos]


def _assign_label_columns(
    count: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[np.ndarray, list[list[int]]]:
    """Return each label's transition table column and the range of columns each merge forbids.

    A state without the arc v never gains the arcs that later merges derive from v. Labels are
    ordered so that those directly follow v, and labels that no merge distinguishes share a column.
    """
    sizes = [1] * count
    parent_offsets = [0] * count
    widths = []
    for left, right, merged in reversed(merges):
        parent_offsets[merged] = sizes[left]
        sizes[left] += sizes[merged]
        widths.append(sizes[right])
    positions = dict(
        zip(
            byte_tokens,
            arrays.lengths_to_offsets([sizes[token] for token in byte_tokens]),
        )
    )
    for left, right, merged in merges:
        if merged in positions or left not in positions or right not in positions:
            raise ValueError("each merge must make a new token out of two earlier ones")
        positions[merged] = positions[left] + parent_offsets[merged]
    range_starts = np.array([positions[merge.right] for merge in merges], np.int64)
    forbidden_ranges = np.stack([range_starts, range_starts + widths[::-1]], axis=1)
    bounds = np.union1d(forbidden_ranges, [0])
    columns = arrays.find_row_indices(
        [positions.get(token, 0) for token in range(count + 1)], bounds
    )
    return columns, arrays.find_row_indices(forbidden_ranges, bounds).tolist()


class _Trie:
    """A trie for longest-prefix matching. `shorter` maps each label to the next shorter match."""

    def __init__(self, tokens: dict[bytes, int], count: int) -> None:
        prefixes = {label[:end] for label in tokens for end in range(1, len(label) + 1)}
        nodes = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        # Siblings have consecutive ids, so one byte per edge stores its rank, or 0 for no edge.
        self.ranks = np.zeros((len(nodes), 256), np.uint8)
        self.before_children = np.zeros(len(nodes), np.int64)
        self.longest = np.array([tokens.get(prefix, NONE) for prefix in nodes])
        self.shorter = np.full(count + 1, NONE)
        for prefix, node in list(nodes.items())[256:]:
            parent = nodes[prefix[:-1]]
            if not self.before_children[parent]:
                self.before_children[parent] = node - 1
            self.ranks[parent, prefix[-1]] = node - int(self.before_children[parent])
            if prefix in tokens:
                self.shorter[tokens[prefix]] = self.longest[parent]
            else:
                self.longest[node] = self.longest[parent]

    def longest_at(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest label that matches at each byte without crossing a word boundary."""
        within_word = np.ones(len(data) + 1, np.uint8)
        within_word[offsets] = 0
        deepest_nodes = data.astype(np.int64)
        positions = np.arange(len(data))
        nodes = deepest_nodes
        depth = 1
        while len(positions):
            next_pos = positions + depth
            ranks = (
                self.ranks.take(nodes << 8 | data.take(next_pos, mode="clip"))
                * within_word[next_pos]
            )
            active = np.flatnonzero(ranks > 0)
            positions = positions[active]
            nodes = self.before_children[nodes[active]] + ranks[active]
            deepest_nodes[positions] = nodes
            depth += 1
        return self.longest[deepest_nodes]
