"""Applying byte-pair merges with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and
each internal node stores the minimum of its children. The root therefore identifies the pair with
the lowest rank, with ties going to the leftmost. A merge updates three leaves, each in O(log n).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from cartstrata.llm.batches import sizes_to_offsets, concat_ranges

# Sentinel for word boundaries and for symbols that were merged into their left neighbour.
_REMOVED_ID = -1
# Below this many words, the overhead of vectorization outweighs the speedup.
_MIN_VECTORIZED_WORDS = 24


class MergeTable:
    """BPE merge rules, given as (left, right, merged) token ids in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self._no_rank = len(merges)
        self._rank_of = {
            pair: rank for rank, pair in enumerate(_encode_pair(left, right).tolist())
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the concatenated words in ``symbols`` and return tokens and offsets."""
        symbols = symbols.astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        heights = np.frexp(sizes + 1)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            word_indices = np.flatnonzero(heights == height)
            if len(word_indices) >= _MIN_VECTORIZED_WORDS:
                positions = concat_ranges(offsets[word_indices], sizes[word_indices])
                symbols[positions] = self._merge_in_step(
                    symbols[positions], sizes[word_indices], height
                )
            else:
                for word_index in word_indices:
                    positions = slice(offsets[word_index], offsets[word_index + 1])
                    symbols[positions] = self._merge_one(
                        symbols[positions].tolist(), height
                    )
        keep_mask = symbols != _REMOVED_ID
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]

    def _merge_one(self, word: list[int], height: int) -> list[int]:
        width = 1 << height
        symbols = [_REMOVED_ID, *word, _REMOVED_ID]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        no_merge = self._no_rank << height
        tree = [no_merge] * (2 * width)

        def update_tree(pos: int) -> None:
            rank = self._rank_of.get(_encode_pair(symbols[pos], symbols[next_pos[pos]]))
            node = width + pos
            value = no_merge if rank is None else rank << height | pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for pos in range(1, len(word)):
            update_tree(pos)
        while tree[1] < no_merge:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self._merged[rank]), _REMOVED_ID
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], right_pos, pos):
                update_tree(changed_pos)
        return symbols[1:-1]

    def _merge_in_step(
        self, words: np.ndarray, sizes: np.ndarray, height: int
    ) -> np.ndarray:
        """Run a vectorized ``_merge_one`` over many words, with one shared array per tree level."""
        width = 1 << height
        positions = concat_ranges(np.arange(len(sizes)) * width + 1, sizes)
        symbols = np.full(len(sizes) * width, _REMOVED_ID)
        symbols[positions] = words
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        no_merge = self._no_rank << height

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            ranks = self._ranks[
                self._pairs.get_indexer(
                    _encode_pair(symbols[indices], symbols[next_pos[indices]])
                )
            ]
            return ranks << height | indices & (width - 1)

        levels = [np.full(len(symbols), no_merge)]
        levels[0][positions] = compute_leaves(positions)
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        roots = levels[-1]
        while len(active := np.flatnonzero(roots < no_merge)):
            pos = active << height | roots[active] & (width - 1)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = (
                self._merged[roots[active] >> height],
                _REMOVED_ID,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            nodes = np.concatenate((prev_pos[pos], pos))
            levels[0][nodes], levels[0][right_pos] = compute_leaves(nodes), no_merge
            nodes = np.concatenate((nodes, right_pos))
            for child_level, parent_level in zip(levels, levels[1:]):
                min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_values
        return symbols[positions]


def _encode_pair(left, right):
    """Pack two ids (scalars or arrays) into one key, negative if either is ``_REMOVED_ID``."""
    return left << 32 | right
