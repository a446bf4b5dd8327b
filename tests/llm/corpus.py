"""Synthetic texts and shared reference helpers for the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Covers null, empty and whitespace-only text, non-Latin scripts, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  One   TWO\n\nthree  ",
    "it's THEY'RE we'll 12345 3.14, #$%&*|<>",
    "<|endoftext|>",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n c",
    "ΟΔΟΣ İstanbul straße e\u0301 \u0301x ǅ ﬁ",
    "日本語のテキスト。 😀👍🏽 \x00 \x1c\x1f",
    "x\u00a0 y\u2003  z\u0085 \u200b w\u3000\n\nv à  b",
    "same line\nsame line\n \n \nsame line \nsame line",
]

_SYLLABLES = "ka lo mi ne su ta ri po de va chu ong el is an".split()


def prose(seed: int, words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [" ".join(tokens[start : start + 12]) for start in range(0, words, 12)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts``, using each list index as the ``doc_id``."""
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_ordered(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
