import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from cartstrata.llm import queries
from cartstrata.llm.language import NgramHasher, fit_language_model
from cartstrata.llm.sampling import held_out, sample_per_label
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
)

# Two synthetic languages.
SYLLABLES = {"xa": "ka lo mi ne su ta".split(), "xb": "ör üb sch zt äq wy".split()}
EXAMPLES = [
    (seed, prose(seed, 60, syllables), language)
    for language, syllables in SYLLABLES.items()
    for seed in range(10)
]


def create_training_df(spark, rows=EXAMPLES):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_score_matches_naive_bayes_posterior(spark):
    examples = [(1, "Abba, ab!", "xa"), (2, "ba ba", "xa"), (3, "cab 12 é", "xb")]
    hasher, smoothing = NgramHasher(bits=20), 0.5

    def count_ngrams(text: str) -> Counter:
        padded = re.sub(r"[^a-zé]+", " ", f" {text.lower()} ")
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def compute_joint_score(language: str) -> float:
        texts = [text for _, text, label in examples if label == language]
        counts = sum(map(count_ngrams, texts), Counter())
        total = counts.total() + smoothing * 2**hasher.bits
        likelihoods = [
            ((counts[ngram] + smoothing) / total) ** n
            for ngram, n in count_ngrams("ca É").items()
        ]
        return len(texts) * math.prod(likelihoods)

    model = fit_language_model(
        create_training_df(spark, examples), hasher=hasher, smoothing=smoothing
    )
    row = model.predict(documents(spark, ["ca É"])).first()
    assert row.lang_pred == "xb"
    assert 1 - row.score == pytest.approx(
        compute_joint_score("xa")
        / (compute_joint_score("xa") + compute_joint_score("xb")),
        rel=1e-4,
    )


def test_predicts_language_only_for_texts_with_letters(spark):
    mostly_xb_text = prose(1, 3000, SYLLABLES["xa"]) + prose(
        1, 100_000, SYLLABLES["xb"]
    )
    texts = [*EDGE_CASE_TEXTS, "123 !? 😀", mostly_xb_text]
    model = fit_language_model(create_training_df(spark))
    rows = sorted(model.predict(documents(spark, texts)).collect())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert rows[-1].lang_pred == "xb"


def test_handles_ties_null_labels_duplicates_and_column_conflicts(spark):
    rows = [(None, "same", "xb"), (1, "same", "xa"), (2, "same", None), (3, None, "xc")]
    conflicting_columns = dict.fromkeys(["lang_pred", "score", "label", "id"], lit("x"))
    model = fit_language_model(
        create_training_df(spark, rows).withColumns(conflicting_columns)
    )
    assert model.languages == ["xa", "xb"]
    docs_df = create_docs_df(spark, [(None, "same")] * 2).withColumns(
        conflicting_columns
    )
    assert (
        model.predict(docs_df).select(*conflicting_columns).collect()
        == [("xa", 0.5, "x", "x")] * 2
    )
    assert model.predict(docs_df.limit(0)).collect() == []


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(create_training_df(spark, []))
    assert collect_ordered(model.predict(documents(spark, ["words"])), "lang_pred") == [
        "und"
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(create_training_df(spark), hasher=NgramHasher(bits=24))


def test_sample_per_label_downsamples_only_common_labels(spark):
    df = spark.range(5020).withColumn("label", expr("if(id < 20, 'rare', 'usual')"))
    sample_df = sample_per_label(df, "label", {"rare": 20, "usual": 5000}, "id", 500)
    label_counts = dict(sample_df.groupBy("label").count().collect())
    assert label_counts == {"rare": 20, "usual": pytest.approx(500, rel=0.15)}


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = queries.read_table(spark, medium_data, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
