"""Chunked token counting that avoids materializing or transferring full token sequences."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartstrata.llm.batches import slice_by_size, make_batched_udf, sanitize_text
from cartstrata.llm.tokenizer_files import WORD_END_PATTERN, splits_at_word_ends

# The tokenizer libraries need on the order of 100 times the input size in memory.
_ENCODE_BATCH_BYTES = 2**17


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    part_chars: int = 8192,
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of each text.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.
    No special tokens are added and nothing is truncated or padded; special token strings in the
    text follow the library's own handling. Null and empty texts have zero tokens. Each row is
    counted independently, including duplicates.

    Long texts are encoded in chunks, each ending at the first word end after ``part_chars``
    characters, a boundary no token can cross. Longer words are never split, and chunking is
    disabled for tokenizers whose tokens may span words.
    """
    path = Path(tokenizer_file)
    if (kind := path.suffix) not in _COUNTERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(_COUNTERS_BY_EXTENSION)}"
        )
    # Safe to broadcast: the file size is bounded by the vocabulary.
    definition = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counter = _get_counter(kind, definition.value)
        doc_indices = []
        chunks = []
        for doc_index, text in enumerate(texts.to_pylist()):
            for chunk in _parts(text, counter.safe_cut, part_chars):
                doc_indices.append(doc_index)
                chunks.append(chunk)
        batches = slice_by_size(
            np.array([len(chunk.encode()) for chunk in chunks]), _ENCODE_BATCH_BYTES
        )
        counts = [
            count for batch in batches for count in counter.lengths(chunks[batch])
        ]
        return pa.array(np.bincount(doc_indices, counts).astype(np.int64))

    count_udf = make_batched_udf(docs.sparkSession, count_batch_tokens, "long")
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_column)))


class _TokenizersCounter:
    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        supports_chunking = splits_at_word_ends(definition.decode())
        self.safe_cut = (
            re.compile(f"(?:{WORD_END_PATTERN.pattern})()")
            if supports_chunking
            else None
        )

    def lengths(self, chunks: list[str]) -> Iterator[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        )


class _SentencePieceCounter:
    """Count SentencePiece tokens. Splits drop the space because the model prepends one per chunk."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        spans_words = any("▁" in piece.lstrip("▁") or " " in piece for piece in pieces)
        supports_chunking = not spans_words and model.normalize("a b") == "▁a▁b"
        self.safe_cut = re.compile(r"\w( )(?=\w)") if supports_chunking else None

    def lengths(self, chunks: list[str]) -> Iterator[int]:
        return map(len, self._model.encode(chunks, num_threads=1))


_COUNTERS_BY_EXTENSION = {".json": _TokenizersCounter, ".model": _SentencePieceCounter}


@lru_cache(maxsize=1)
def _get_counter(
    kind: str, definition: bytes
) -> _TokenizersCounter | _SentencePieceCounter:
    return _COUNTERS_BY_EXTENSION[kind](definition)


def _parts(
    text: str, split_pattern: re.Pattern | None, part_chars: int
) -> Iterator[str]:
    """Yield chunks of ``text``. The capture group in ``split_pattern`` matches the separator."""
    start = 0
    while split_pattern and (match := split_pattern.search(text, start + part_chars)):
        yield text[start : match.start(1)]
        start = match.end(1)
    yield text[start:]
