import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cartstrata.llm import queries
from cartstrata.llm.compression_quality import fit_compression_classifier
from cartstrata.llm.quality_rules import (
    QualityRule,
    fit_label_model,
    apply_quality_rules,
)
from cartstrata.llm.quality_signals import with_signals
from cartstrata.llm.sampling import held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
    split_words,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def junk(seed: int) -> str:
    """Generate synthetic prose, deliberately corrupted in one of three ways."""
    words = prose(seed, 150).split()
    return ("### ".join(words), "!! ".join(words).upper(), " | ".join(words))[seed % 3]


def collect_with_labels(spark, df, data_dir: str) -> list:
    return df.join(queries.read_table(spark, data_dir, "labels"), "doc_id").collect()


def test_base_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b c d e",
        "a b c d x a b c d",
        prose(1, 100_000) + "\n" + prose(1, 50),
    ]
    rows = sorted(
        with_signals(documents(spark, texts)).select("doc_id", *BASE_COUNTS).collect()
    )
    assert [row[1:] for row in rows] == list(map(base_counts, texts))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    rules = [QualityRule(name, f"-{name}", good=-1, bad=1) for name in "abcd"]
    votes_df = spark.createDataFrame(votes.tolist(), list("abcd"))
    model = fit_label_model(votes_df, rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)

    cases_df = spark.createDataFrame(
        [(1, 0, -1, -1), (-1, 0, 1, 1), (0, 0, 0, 0)], list("abcd")
    )
    p_best_rule_positive, p_best_rule_negative, p_all_abstain = (
        row[0] for row in cases_df.select(model.probability()).collect()
    )
    assert p_best_rule_positive > 0.5 > p_best_rule_negative
    assert p_all_abstain == pytest.approx(model.good_share)


@pytest.mark.parametrize(("clean", "bad"), [(300, 0), (300, 45), (60, 240)])
def test_rules_separate_clean_and_corrupted_texts_regardless_of_class_balance(
    spark, clean, bad
):
    texts = [prose(seed, 12 + seed) for seed in range(clean)] + list(
        map(junk, range(bad))
    )
    result_df = apply_quality_rules(with_signals(documents(spark, texts)))
    assert collect_ordered(result_df, "kept") == [True] * clean + [False] * bad


def test_base_filter_rejects_only_texts_beyond_thresholds(spark):
    repeated_prefix = "a b c d e x a b c d e "
    texts = [
        None,
        prose(1, 9),
        prose(1, 10),
        repeated_prefix + prose(1, 38),
        repeated_prefix + prose(1, 39),
    ]
    result_df = apply_quality_rules(with_signals(documents(spark, texts)))
    assert collect_ordered(result_df, "base_failed") == [True, True, False, True, False]
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_rules_handle_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = create_docs_df(
        spark, [(None, prose(1, 40)), (1, prose(1, 40)), (1, prose(1, 40))]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["n_words", "kept", "vote_0", "count"], lit("x"))
    )
    result_df = apply_quality_rules(with_signals(docs_df)).select(
        "n_words", "kept", "vote_0", "count"
    )
    assert result_df.collect() == [(40, True, "x", "x")] * 3
    assert apply_quality_rules(with_signals(docs_df.limit(0))).collect() == []


def test_rules_agree_with_sample_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    texts = collect_ordered(queries.read_table(spark, medium_data, "documents"), "text")
    assert [row[1:6] for row in sorted(verdicts_df.collect())] == list(
        map(base_counts, texts)
    )
    rows = collect_with_labels(
        spark, verdicts_df.filter("NOT base_failed"), medium_data
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05


def test_compression_scores_are_accurate_and_calibrated_on_held_out_rows(
    spark, large_data
):
    rows = collect_with_labels(
        spark, queries.quality_scores(spark, large_data), large_data
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 1]) > 0.99
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 0]) < 0.05
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    labels_df = queries.read_table(spark, small_data, "labels")
    flipped_quality = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    before_df, after_df = (
        queries.quality_scores(spark, str(path)) for path in (small_data, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_compression_classifier_handles_edge_cases_and_does_not_truncate_long_texts(
    spark,
):
    texts = (
        [prose(seed, 150) for seed in range(60)]
        + list(map(junk, range(100, 160)))
        + [None]
    )
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(121)] + [
        (None, 1),
        (3, None),
        (3, 1),
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, quality int"
    ).withColumn("text", lit(0))
    conflicting_columns = dict.fromkeys(["score", "quality", "label", "id"], lit("x"))
    model = fit_compression_classifier(
        documents(spark, texts).withColumns(conflicting_columns), labels_df
    )

    long_texts = [prose(200, 100_000), prose(200, 2000) + junk(201) * 800]
    scored_df = model.score(
        documents(spark, [*EDGE_CASE_TEXTS, *long_texts, *long_texts]).withColumns(
            conflicting_columns
        )
    )
    scores = collect_ordered(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-4] == scores[-2] > 0.5 > scores[-1] == scores[-3]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("marks", "least", "most"), [([], 0.5, 0.5), ([1] * 8, 0.8, 1)]
)
def test_compression_classifier_falls_back_to_prior_when_a_class_is_missing(
    spark, marks, least, most
):
    docs_df = documents(spark, [prose(seed, 30) for seed in range(8)])
    labels_df = spark.createDataFrame(
        list(enumerate(marks)), "doc_id long, quality int"
    )
    scores = collect_ordered(
        fit_compression_classifier(docs_df, labels_df).score(docs_df), "score"
    )
    assert all(least <= score <= most for score in scores)
