"""Splitting texts into overlapping passages so that duplicate substrings can be grouped.

Each sliding window of a text has an anchor (its minimizer): the minimum hash of its n-grams. A
passage is a run of consecutive windows with the same anchor. The anchor depends only on the window's
contents, so all occurrences of a window, in any text, fall in passages with the same anchor.
"""

from typing import NamedTuple

import numpy as np

# Long texts are hashed in segments of this many windows.
_SEGMENT_SIZE = 2**16
# Cap the passage size, because all windows of a purely repetitive text share the same anchor.
_MAX_WINDOWS = 1024
# Odd 64-bit multipliers: the polynomial hash base and a bit mixer.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xD6E8FEB86659FD93


class Passages(NamedTuple):
    """The passages of a text. ``recurs`` flags passages that may contain duplicate windows."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_passages(text: np.ndarray, window: int, gram: int) -> Passages:
    """Return passages covering each window exactly once. Requires ``len(text) >= window``."""
    segments = [
        _split_segment(
            text[start : start + _SEGMENT_SIZE + window - 1], start, window, gram
        )
        for start in range(0, len(text) - window + 1, _SEGMENT_SIZE)
    ]
    return Passages(*map(np.concatenate, zip(*segments)))


def _split_segment(text: np.ndarray, offset: int, window: int, gram: int) -> Passages:
    hashes = _hash_ngrams(text, gram)
    anchors = _sliding_minimum(hashes, window - gram + 1)
    same_anchor = anchors[1:] == anchors[:-1]
    bounds = np.concatenate(([True], ~same_anchor, [True])).nonzero()[0]
    if (bounds[1:] - bounds[:-1]).max() > _MAX_WINDOWS:
        split_points = [
            np.arange(start, stop, _MAX_WINDOWS)
            for start, stop in zip(bounds, bounds[1:])
        ]
        bounds = np.concatenate((*split_points, bounds[-1:]))
    starts = bounds[:-1]
    # The anchor repeats if it is unchanged after an n-gram with that hash leaves the window.
    anchor_repeats = same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
    recurs = np.logical_or.reduceat(np.append(anchor_repeats, False), starts)
    return Passages(
        offset + starts, bounds[1:] - starts + window - 1, anchors[starts], recurs
    )


def _hash_ngrams(text: np.ndarray, gram: int) -> np.ndarray:
    """Hash each n-gram, building up its length by double-and-add over the bits of ``gram``."""
    hashes = symbols = text.astype(np.uint64)
    length = 1
    for bit in f"{gram:b}"[1:]:
        hashes = hashes[:-length] * pow(_BASE, length, 2**64) + hashes[length:]
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + symbols[length:]
            length += 1
    return ((hashes ^ hashes >> 32) * _MIXER).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
