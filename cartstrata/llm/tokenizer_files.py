"""Tokenizer definitions in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Matches the last character of a word: any non-space before whitespace, or a character before
# punctuation that stays alphanumeric under any normalization. The second case handles text without
# spaces, such as code and Chinese.
WORD_END_PATTERN = re.compile(
    r"\S(?=[ \t-\r])|[0-9A-Za-z\u4e00-\u9fa5](?=[.,;:!?+/=，、。])"
)

# The split pattern used by vocabularies with an end-of-word suffix. It discards whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer steps that never look across a word boundary.
_PER_WORD_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Steps that also force a token boundary at the end of each word.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder`` (default: the ``TOKENIZER_DIR`` env variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, whose size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def splits_at_word_ends(definition: str) -> bool:
    """Check that splitting text after any ``WORD_END_PATTERN`` match preserves its tokens."""
    config = json.loads(definition)
    steps = _get_steps(config["normalizer"]) + _get_steps(config["pre_tokenizer"])
    spans_words = any(
        token["rstrip"]
        or token["single_word"]
        or WORD_END_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    return (
        not spans_words
        and all(_matches_any(step, _PER_WORD_STEPS + _WORD_SPLITTERS) for step in steps)
        and any(_matches_any(step, _WORD_SPLITTERS) for step in steps)
    )


def _get_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
