"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data folder. All but the
last preserve the input columns and pass extra columns through unchanged. Empty input produces
empty output. Unless noted otherwise, the underlying operator determines how a stage handles nulls,
long texts, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cartstrata.llm import queries
from cartstrata.llm.language import UNDETERMINED, fit_language_model
from cartstrata.llm.quality_rules import apply_quality_rules
from cartstrata.llm.quality_signals import with_signals
from cartstrata.llm.repeats import remove_duplicate_substrings
from cartstrata.llm.sampling import held_out
from cartstrata.llm.simhash import drop_near_duplicates
from cartstrata.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
# Duplicate passages of over 50 words are removed even if they are below the byte threshold.
MIN_REPEAT_WORDS = 51


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction.

    If the model learns no language from the input, all documents are dropped.
    """
    predictions = fit_language_model(docs.filter(~held_out())).predict(
        _pack_metadata(docs)
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_metadata(predictions.filter(is_identified), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or are rejected by the voting rules.

    Signals are computed twice, to fit the rules and to filter, to avoid materializing the corpus.
    """
    return _unpack_metadata(
        apply_quality_rules(with_signals(_pack_metadata(docs))).filter("kept"), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages meeting the byte or word threshold, and drop emptied documents."""
    deduped_df = remove_duplicate_substrings(
        _pack_metadata(docs), queries.MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS
    )
    remaining_df = deduped_df.filter(
        "NOT exists(removed_spans, it -> it.end - it.start = octet_length(text))"
    )
    cleaned_df = _unpack_metadata(
        remaining_df.withColumn("text", col("kept_text")), docs
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        _quote_columns(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "text", struct(_quote_columns(docs.drop("text"))).alias("others")
    )


def _unpack_metadata(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(_quote_columns(docs))


def _quote_columns(df: DataFrame) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packing plan, as Parquet")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data).write.parquet(
        arguments.output
    )
