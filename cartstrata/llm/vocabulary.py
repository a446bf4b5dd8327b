"""Batched BPE encoding and decoding within a single task."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartstrata.llm.batches import (
    slice_by_size,
    unflatten_bytes,
    to_code_points,
    flatten_bytes,
    sizes_to_offsets,
)
from cartstrata.llm.merges import MergeTable
from cartstrata.llm.tokenizer_files import splits_at_word_ends

TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMO_BYTES = 32 * 2**20
_MERGE_BATCH_BYTES = 2**17
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Code points of non-ASCII whitespace characters.
_NON_ASCII_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def validate_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` if ``Encoder`` cannot reproduce the tokenizer's ids."""
    config = json.loads(definition)
    if config["model"]["type"] != "BPE" or not splits_at_word_ends(definition):
        raise ValueError(
            "the tokenizer must be a BPE model whose tokens never span words"
        )
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if config["model"].get(name)]
    unsupported += [
        name
        for name in ("normalized", "lstrip")
        if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


class Encoder:
    """Encodes texts as packed ids. Each distinct word is merged once; recent words are cached."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        ids = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self._inner_ids = _build_char_id_lookup(ids, "")
        self._final_ids = _build_char_id_lookup(
            ids, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library only to normalize and pre-tokenize, so that its own Unicode tables apply.
        tokenizer = _build_tokenizer_without_vocabulary(config)
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._recall_or_merge(words.dictionary).take(words.indices)
        return _concat_by_offsets(ids, np.searchsorted(word_offsets, text_offsets))

    def _recall_or_merge(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known_words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        new_words = words.take(cache_misses).cast(pa.large_string())
        batches = slice_by_size(
            pc.binary_length(new_words).to_numpy(), _MERGE_BATCH_BYTES
        )
        ids = [self._known_ids.filter(positions.is_valid())]
        ids += [self._encode_words(new_words[batch].to_pylist()) for batch in batches]
        ids = pa.concat_arrays(ids).take(
            np.argsort(np.concatenate((cache_hits, cache_misses)))
        )
        self._remember(words, ids, others=positions.is_null())
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array, others: pa.Array) -> None:
        """Put ``words`` at the front of the LRU cache and evict entries over the size limit."""
        self._known_words = pa.concat_arrays([words, self._known_words.filter(others)])
        self._known_ids = pa.concat_arrays([ids, self._known_ids.filter(others)])
        cumulative_bytes = (
            flatten_bytes(self._known_words)[1] + flatten_bytes(self._known_ids)[1]
        )
        cutoff = np.searchsorted(cumulative_bytes, _MEMO_BYTES, "right") - 1
        self._known_words, self._known_ids = (
            self._known_words[:cutoff],
            self._known_ids[:cutoff],
        )
        # Arrow's allocator would otherwise retain several stale copies of the cache.
        pa.default_memory_pool().release_unused()

    def _encode_words(self, words: list[str]) -> pa.Array:
        # Special tokens and distinct pieces share one index space, with special tokens first.
        index_map = {
            token_id: index for index, token_id in enumerate(self._special_ids.values())
        }
        indices, offsets = [], [0]
        for word in words:
            for part in self._special.split(word):
                if part in self._special_ids:
                    indices.append(index_map[self._special_ids[part]])
                else:
                    for piece, _ in self._split(self._normalize(part)):
                        indices.append(index_map.setdefault(piece, len(index_map)))
            offsets.append(len(indices))
        special_ids = np.array(list(self._special_ids.values()), TOKEN_ID_DTYPE)
        pieces = pa.array(list(index_map)[len(special_ids) :], pa.string())
        ids = [
            unflatten_bytes(special_ids, np.arange(len(special_ids) + 1)),
            self._merge(pieces),
        ]
        return _concat_by_offsets(
            pa.concat_arrays(ids).take(np.array(indices, np.int64)), offsets
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        code_points, sizes = to_code_points(pieces)
        offsets = sizes_to_offsets(sizes)
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids.take(
            code_points[last_indices], mode="clip"
        )
        in_vocab = symbols >= 0
        tokens, offsets = self._merges.apply(
            symbols[in_vocab], np.diff(sizes_to_offsets(in_vocab)[offsets])
        )
        return unflatten_bytes(tokens.astype(TOKEN_ID_DTYPE), offsets)


class Decoder:
    """Decodes packed ids to texts, skipping out-of-vocabulary ids."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._joiner = _build_tokenizer_without_vocabulary(config).decoder

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(
                f"packed ids must take {TOKEN_ID_DTYPE.itemsize} bytes each"
            )
        ids = data.view(TOKEN_ID_DTYPE)
        in_vocab = self._known.take(ids, mode="clip")
        offsets = sizes_to_offsets(in_vocab)[offsets // TOKEN_ID_DTYPE.itemsize]
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._tokens.take(ids[in_vocab])
        )
        if self._joiner is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._joiner.decode, tokens.to_pylist()), pa.string())


def _build_tokenizer_without_vocabulary(config: dict) -> Tokenizer:
    model = config["model"] | {"vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps(config | {"model": model, "added_tokens": []}))


def _build_char_id_lookup(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of character + ``suffix``; unknowns and the last slot are -1."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in ids.items()
        if token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, -1)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts into words, each including its leading whitespace."""
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_ends = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    last_bytes = data[word_ends - 2].astype(np.int32) << 8 | data[word_ends - 1]
    whitespace_suffixes = [
        int.from_bytes(chr(code_point).encode()[-2:])
        for code_point in _NON_ASCII_WHITESPACE
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = ~np.isin(last_bytes, whitespace_suffixes)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_by_offsets(values: pa.Array, offsets) -> pa.Array:
    """Concatenate consecutive byte strings into groups that start at ``offsets``."""
    data, value_offsets = flatten_bytes(values)
    return unflatten_bytes(data, value_offsets[offsets])
