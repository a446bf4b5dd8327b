"""A run-length Burrows-Wheeler transform (BWT) index over passages, with matching statistics.

The index stores only the BWT runs (sorted suffixes preceded by the same byte) and values derived
from suffix array samples at the run boundaries (Gagie, Navarro and Prezza, 2018). Duplicate
passages lengthen existing runs without adding new ones, so they add no cost.
"""

import numpy as np

from cartstrata.llm.batches import sizes_to_offsets, concat_ranges

# Suffixes are compared as 64-bit words: up to seven data bytes plus one length byte.
_WORD_BYTES = 7
_BYTE_STEPS = np.uint64(256) ** np.arange(1, _WORD_BYTES + 1, dtype=np.uint64)


class RunIndex:
    """An index of the passages concatenated in ``data``, with occurrence counts in ``copies``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        self._offsets = offsets
        self._end_rows = sizes_to_offsets(copies)[:-1]
        # Terminate each passage with a sentinel that sorts before all bytes and never matches.
        terminated_lengths = np.diff(offsets) + 1
        text = np.insert(data.astype(np.int16), offsets[1:], -1)
        words = _words(
            text, remaining=-concat_ranges(1 - terminated_lengths, terminated_lengths)
        )
        suffix_array = _build_suffix_array(words)

        bwt = text[suffix_array - 1]
        run_bounds = np.flatnonzero(
            np.concatenate(([True], bwt[1:] != bwt[:-1], [True]))
        )
        self._run_rows = sizes_to_offsets(
            np.repeat(copies, terminated_lengths)[suffix_array]
        )[run_bounds]

        # LF mapping: prepending a run's byte keeps its suffixes contiguous and orders runs by byte.
        order = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        self._shift = np.empty_like(order)
        self._shift[order] = sizes_to_offsets(np.diff(self._run_rows)[order])[:-1]
        self._shift -= self._run_rows[:-1]

        first_samples = suffix_array[run_bounds[:-1]]
        last_samples = suffix_array[run_bounds[1:] - 1]
        lcp = _common_prefix_lengths(
            words, last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        )
        self._match_above, self._match_below = np.zeros((2, len(order)), np.int32)
        self._match_above[order[1:]] = self._match_below[order[:-1]] = lcp

    @property
    def runs(self) -> int:
        return len(self._shift)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position.

        All passages are traversed backwards through the index at once. A suffix shares its longest
        common prefix (LCP) with the row above or below. Within a run, that neighbour is extended by
        the same byte, so the LCP grows by one; at a run boundary, the samples give the new LCP.
        """
        lengths = np.diff(self._offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        ends = self._offsets[1:][longest_first]
        rows = self._end_rows[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        lcp_above = lcp_below = np.zeros(len(lengths), np.int32)
        match_lengths = np.zeros(self._offsets[-1], np.int32)
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            run = self._run_rows.searchsorted(rows, "right") - 1
            is_first = rows == self._run_rows[run]
            is_last = rows + 1 == self._run_rows[run + 1]
            lcp_above = np.where(
                is_first, self._match_above[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                is_last, self._match_below[run], lcp_below[:n_active] + 1
            )
            rows = rows + self._shift[run]
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def _words(text: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Pack the bytes at each position into a 64-bit word that preserves lexicographic order."""
    padded = np.concatenate((text.astype(np.uint8), np.zeros(_WORD_BYTES, np.uint8)))
    words = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    byte_counts = np.minimum(remaining, _WORD_BYTES).astype(np.uint64)
    unused_bits = 8 * (_WORD_BYTES + 1 - byte_counts)
    return words >> unused_bits << unused_bits | byte_counts


def _get_byte_counts(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint8)


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(words)
    suffix_array = np.argsort(words)
    ranks = np.empty(size, np.int64)

    def break_ties(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        starts = suffix_array[rows]
        keys = ranks[starts] * size + by
        order = np.argsort(keys)
        suffix_array[rows] = starts = starts[order]
        return _rank_suffixes(rows, starts, keys[order], ranks)

    tied_rows = _rank_suffixes(
        np.arange(size), suffix_array, words[suffix_array], ranks
    )
    # Identical suffixes that end within their first word are sorted in passage order.
    is_terminated = _get_byte_counts(words)[suffix_array[tied_rows]] < _WORD_BYTES
    break_ties(tied_rows[is_terminated], by=suffix_array[tied_rows[is_terminated]])
    tied_rows = tied_rows[~is_terminated]
    prefix_length = _WORD_BYTES
    while len(tied_rows):
        tied_rows = break_ties(
            tied_rows, by=ranks[suffix_array[tied_rows] + prefix_length]
        )
        prefix_length = 2 * prefix_length
    return suffix_array


def _rank_suffixes(
    rows: np.ndarray, starts: np.ndarray, keys: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Set each suffix's rank in place to the first row with its key, and return the tied rows."""
    is_group_start = np.ones(len(rows) + 1, bool)
    is_group_start[1:-1] = keys[1:] != keys[:-1]
    ranks[starts] = np.maximum.accumulate(rows * is_group_start[:-1])
    return rows[~(is_group_start[:-1] & is_group_start[1:])]


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in bytes, for each pair of suffix positions."""
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        left_words = words[left]
        right_words = words[right]
        matched_bytes = _WORD_BYTES - _BYTE_STEPS.searchsorted(
            left_words ^ right_words, "right"
        )
        matched_bytes = np.minimum(
            matched_bytes,
            np.minimum(_get_byte_counts(left_words), _get_byte_counts(right_words)),
        )
        lengths[active_pairs] += matched_bytes
        full_matches = np.flatnonzero(matched_bytes == _WORD_BYTES)
        active_pairs = active_pairs[full_matches]
        left = left[full_matches] + _WORD_BYTES
        right = right[full_matches] + _WORD_BYTES
    return lengths
