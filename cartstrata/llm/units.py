"""Byte-level and word-level views of texts, used to measure repeated sequences.

Both classes take texts concatenated in ``data``. Their ``offsets`` attribute is in units, not bytes.
"""

import numpy as np
import xxhash

from cartstrata.llm.batches import unflatten_bytes, sizes_to_offsets
from cartstrata.llm.run_index import RunIndex

# Words are indexed by dictionary id, encoded with seven bits per byte. The high bit flags an id's
# first byte, so a match that starts at a word boundary can only align with another word boundary.
_DIGIT_BITS = 7


class ByteUnits:
    """Treats each byte as one unit."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data, self.offsets = data, offsets

    def symbols(self) -> np.ndarray:
        """Return an integer per unit. Equal units get the same value across batches."""
        return self._data

    def match_lengths(self, copies: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated sequence starting at each unit."""
        return RunIndex(self._data, self.offsets, copies).matching_statistics()

    def byte_spans(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to start and end byte offsets in ``data``."""
        return start, stop


class WordUnits:
    """Treats each word delimited by ASCII whitespace as one unit. Same API as ``ByteUnits``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = self._starts.searchsorted(offsets)
        words = unflatten_bytes(
            data[in_word], sizes_to_offsets(self._ends - self._starts)
        )
        self._words = words.dictionary_encode()

    def symbols(self) -> np.ndarray:
        unique_words = self._words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[self._words.indices.to_numpy()]

    def match_lengths(self, copies: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, len(self._words.dictionary).bit_length(), _DIGIT_BITS)
        digits = (self._words.indices.to_numpy()[:, None] >> shifts) % 2**_DIGIT_BITS
        digits[:, 0] += 2**_DIGIT_BITS
        width = len(shifts)
        index = RunIndex(digits.astype(np.uint8).ravel(), self.offsets * width, copies)
        return index.matching_statistics()[::width] // width

    def byte_spans(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[start], self._ends[stop - 1]


Unit = type[ByteUnits] | type[WordUnits]
