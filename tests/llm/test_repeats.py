import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from cartstrata.llm import queries
from cartstrata.llm.batches import flatten_bytes
from cartstrata.llm.repeats import remove_duplicate_substrings
from cartstrata.llm.run_index import RunIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
)


def brute_force(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    """Compute the expected removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for text, ngrams in zip(texts, ngrams_by_doc):
        removed_mask = np.zeros(len(text), bool)
        for i, ngram in enumerate(ngrams):
            removed_mask[i : i + window] |= counts[ngram] > 1
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def brute_force_with_words(
    texts: list[str | None], window: int, min_words: int
) -> list[tuple[list, bytes]]:
    """Like ``brute_force``, but also remove duplicate sequences of ``min_words`` words."""
    spans_by_doc = [spans for spans, _ in brute_force(texts, window)]
    texts = [(text or "").encode() for text in texts]
    occurrences = {}
    for doc_id, text in enumerate(texts):
        matches = list(re.finditer(rb"[^\x20\x09-\x0d]+", text))
        for first, last in zip(matches, matches[min_words - 1 :]):
            ngram = tuple(text[first.start() : last.end()].split())
            occurrences.setdefault(ngram, []).append(
                (doc_id, first.start(), last.end())
            )
    for doc_id, *span in (
        location
        for locations in occurrences.values()
        if len(locations) > 1
        for location in locations
    ):
        spans_by_doc[doc_id].append(span)
    results = []
    for text, spans in zip(texts, spans_by_doc):
        removed_mask = np.zeros(len(text), bool)
        for start, end in spans:
            removed_mask[start:end] = True
        merged_spans = [
            match.span() for match in re.finditer(rb"\x01+", removed_mask.tobytes())
        ]
        results.append(
            (merged_spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes())
        )
    return results


def run_repeat_removal(
    spark, texts: list[str | None], window: int, **options
) -> list[tuple[list, bytes]]:
    rows = sorted(
        remove_duplicate_substrings(
            documents(spark, texts), window, **options
        ).collect()
    )
    return [(row.removed_spans, row.kept_bytes) for row in rows]


def build_run_index(passages: list[bytes], copy_counts: list[int]) -> RunIndex:
    return RunIndex(*flatten_bytes(pa.array(passages)), np.array(copy_counts))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(b"\x00aab\xff"), min_size=1, max_size=40).map(
                bytes
            ),
            st.integers(1, 2),
        ),
        min_size=1,
        max_size=4,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(
    passage_counts,
):
    suffixes = [
        (copy_index, passage[start:])
        for passage, n_copies in passage_counts
        for copy_index in range(n_copies)
        for start in range(len(passage))
    ]

    def get_longest_match_length(index: int) -> int:
        other_suffixes = suffixes[:index] + suffixes[index + 1 :]
        matches = (
            os.path.commonprefix([suffixes[index][1], other])
            for _, other in other_suffixes
        )
        return max(map(len, matches), default=0)

    expected = [
        get_longest_match_length(index)
        for index, (copy_index, _) in enumerate(suffixes)
        if copy_index == 0
    ]
    assert (
        build_run_index(*map(list, zip(*passage_counts))).matching_statistics().tolist()
        == expected
    )


def test_duplicate_passages_add_no_runs_to_index():
    passage = prose(1, 100).encode()
    runs = build_run_index([passage], [1]).runs
    assert (
        build_run_index([passage] * 20, [1] * 20).runs
        == build_run_index([passage], [10**12]).runs
        == runs
    )


def test_removes_duplicate_at_minimum_length_and_keeps_shorter_one(spark):
    at_minimum = prose(1, 200)[:400]
    below_minimum = prose(2, 200)[:399]
    texts = [
        f"1{at_minimum}2{below_minimum}3",
        f"4{at_minimum}5{below_minimum}6",
        at_minimum[:200],
        at_minimum[200:],
    ]
    assert [spans for spans, _ in run_repeat_removal(spark, texts, 400)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
    ]


def test_byte_dedup_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    shared_passage = prose(1, 90)
    long_text = prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)} {shared_passage} {prose(-seed, 70)}"
            for seed in range(10, 30)
        ),
        *[prose(3, 100)] * 3,
        f"{prose(4, 80)} | {prose(4, 80)}",
        "a" * 400,
        "b" * 401,
        "xy" * 40_000,
        long_text,
        long_text[65_300:65_800],
    ]
    assert run_repeat_removal(spark, texts, 400) == brute_force(texts, 400)


@pytest.mark.parametrize(
    ("window", "max_group_bytes"), [(1, 2**20), (12, 2**20), (12, 60)]
)
def test_byte_dedup_matches_brute_force_on_random_texts_with_skewed_anchors(
    spark, window, max_group_bytes
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 90))) for _ in range(150)] + [
        "cb"
    ]
    expected = brute_force(texts, window)
    assert (
        run_repeat_removal(spark, texts, window, max_group_bytes=max_group_bytes)
        == expected
    )


def test_word_dedup_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    shared_passage = prose(1, 55, ["a", "é", "o"])
    long_text_words = prose(2, 70_000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)} {shared_passage} {prose(seed + 50, 70)}"
            for seed in range(10, 30)
        ),
        shared_passage.replace(" ", "\r\n"),
        f"x{shared_passage}x",
        *[f" {prose(3, 100)} "] * 3,
        "a " * 51,
        "b " * 52,
        "x y " * 3_000,
        " ".join(long_text_words),
        "\t".join(long_text_words[65_510:65_570]),
    ]
    expected = brute_force_with_words(texts, 400, 51)
    assert run_repeat_removal(spark, texts, 400, min_words=51) == expected


def test_word_dedup_matches_brute_force_on_random_texts_with_skewed_anchors(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaé  \n", k=rng.randint(0, 90))) for _ in range(150)]
    expected = brute_force_with_words(texts, 14, 6)
    assert expected != brute_force(texts, 14)
    assert (
        run_repeat_removal(spark, texts, 14, min_words=6, max_group_bytes=60)
        == expected
    )


def test_kept_text_excludes_partial_utf8_characters(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, ["xé12345é", "yĩ12345è"]), 7
    )
    assert collect_ordered(result_df, "kept_bytes") == [b"x\xc3\xa9", b"y\xc4\xa8"]
    assert collect_ordered(result_df, "kept_text") == ["x", "y"]


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = create_docs_df(
        spark, [(1, "twice over"), (1, "twice over"), (1, "only once"), (None, "alone")]
    )
    conflicting_columns = ["key", "_key", "_spans", "data", "start", "kept_text"]
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("x")))
    result_df = remove_duplicate_substrings(docs_df, 5)
    assert Counter(result_df.select(conflicting_columns).collect()) == {
        (*"xxxxx", ""): 2,
        (*"xxxxx", "only once"): 1,
        (*"xxxxx", "alone"): 1,
    }
    assert remove_duplicate_substrings(docs_df.limit(0), 5).collect() == []


def test_repeated_passages_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = collect_ordered(queries.read_table(spark, small_data, "documents"), "text")
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            (len(t.encode()) for t in texts), brute_force(texts, 400)
        )
    ]
    rows = sorted(queries.repeated_passages(spark, small_data).collect())
    assert [row[1:] for row in rows] == expected
    assert any(0 < row.n_removed < row.n_bytes for row in rows)


def test_unique_passages_write_no_intermediate_rows_and_leave_nothing_cached(
    spark, monkeypatch
):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    texts = [prose(seed, 300) for seed in range(5)]
    assert run_repeat_removal(spark, texts, 400) == [
        ([], text.encode()) for text in texts
    ]
    assert set(written_row_counts) == {0}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
