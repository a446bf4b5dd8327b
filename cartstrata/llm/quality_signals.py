"""Document-level text statistics used as inputs to the quality rules."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartstrata.llm.batches import (
    make_batched_udf,
    to_code_points,
    to_struct_array,
    split_words,
    sanitize_text,
    with_struct_fields,
)

SIGNALS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that come twice or more, the first included",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
    "n_mark_words": "words without a letter or digit",
    "n_doubled_words": "words that equal the one before",
    "top_word_count": "occurrences of the most frequent word",
}

_REPEAT_WINDOW = 5
_CHAR_CLASSES = (
    _OTHER,
    _SPACE,
    _SYMBOL,
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _STOP,
    _EXCLAMATION,
) = range(8)


def with_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a long column for each entry in ``SIGNALS``. All signals are 0 for null or empty text."""
    return_schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals_udf = make_batched_udf(docs.sparkSession, _compute_signals, return_schema)
    return with_struct_fields(docs, signals_udf(sanitize_text(text_column)), SIGNALS)


def _compute_signals(texts: pa.Array) -> pa.Array:
    signals = (
        _compute_character_signals(texts)
        | _compute_word_signals(texts)
        | _compute_line_signals(texts)
    )
    return to_struct_array(**{name: signals[name].astype(np.int64) for name in SIGNALS})


def _compute_character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, lengths = to_code_points(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_CHAR_CLASSES), lengths
    ) + _build_char_class_table().take(code_points)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CHAR_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    return {
        "word_chars": lengths - counts[_SPACE],
        "n_symbols": counts[_SYMBOL],
        "n_letters": counts[_SMALL] + counts[_CAPITAL],
        "n_capitals": counts[_CAPITAL],
        "n_digits": counts[_DIGIT],
        "n_stops": counts[_STOP],
        "n_exclamations": counts[_EXCLAMATION],
    }


def _compute_word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_indices = split_words(texts)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    is_non_alnum = ~np.asarray(pc.match_substring_regex(words.dictionary, r"[\pL\pN]"))
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )

    # Extend n-grams one word at a time, pruning those that no longer occur at least twice.
    _, ngram_ids, counts = np.unique(
        doc_indices * vocab_size + word_ids, return_inverse=True, return_counts=True
    )
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, doc_indices, counts[ngram_ids])
    starts = np.arange(len(word_ids))
    padded_doc_indices = np.append(doc_indices, -1)
    for offset in range(1, _REPEAT_WINDOW):
        is_candidate = (counts[ngram_ids] > 1) & (
            padded_doc_indices[starts + offset] == doc_indices[starts]
        )
        starts = starts[is_candidate]
        extended_keys = ngram_ids[is_candidate] * vocab_size + word_ids[starts + offset]
        _, ngram_ids, counts = np.unique(
            extended_keys, return_inverse=True, return_counts=True
        )
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[
        starts[counts[ngram_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True

    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "n_repeat_words": np.bincount(
            doc_indices[in_repeated_ngram], minlength=len(texts)
        ),
        "n_mark_words": np.bincount(
            doc_indices[is_non_alnum[word_ids]], minlength=len(texts)
        ),
        "n_doubled_words": np.bincount(
            doc_indices[1:][repeats_previous], minlength=len(texts)
        ),
        "top_word_count": top_word_count,
    }


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    doc_indices = pc.list_parent_indices(lines)
    lines = lines.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    doc_indices = doc_indices.filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(doc_indices * len(lines) + line_ids, return_index=True)
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(doc_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    is_letter = np.strings.isalpha(characters)
    char_classes[is_letter] = _SMALL
    char_classes[is_letter & np.strings.isupper(characters)] = _CAPITAL
    char_classes[np.strings.isdecimal(characters)] = _DIGIT
    chars_by_class = {
        _SPACE: " \t\n\v\f\r",
        _SYMBOL: "#*$%&|<>",
        _STOP: ".?。？।؟",
        _EXCLAMATION: "!！",
    }
    for char_class, chars in chars_by_class.items():
        char_classes[list(map(ord, chars))] = char_class
    return char_classes
