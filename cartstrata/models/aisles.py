"""Predict a product's aisle from its name.

The model is a decision list (Yarowsky, 1994): each word predicts the most common aisle among the
products containing it, and a name is classified by its most reliable word. A product's own vote is
subtracted before scoring, which gives exact leave-one-out predictions from a single word count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    explode,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from cartstrata.functions.text import distinct_words
from cartstrata.models.evaluation import Evaluation, report
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.sources.scratch import materialize

# Fallback token added to every name, so names with only unseen words get the most common aisle.
_ANY_NAME = ""
# Smoothing pseudocount that prevents overconfidence in words seen only once or twice.
_DOUBT = 2


def suggest_aisles(
    products: DataFrame, aisles: DataFrame
) -> tuple[DataFrame, Evaluation]:
    """Return the known and suggested aisle per product id and name, plus the model's accuracy.

    The baseline always suggests the most common aisle.
    """
    known_aisles = aisles.select("aisle_id", col("aisle_id").alias("known_aisle_id"))
    product_names = join_on(
        filter_not_null(products, "product_id", "product_name"),
        known_aisles,
        ["aisle_id"],
        "left",
    )
    product_names = product_names.groupBy("product_id", "product_name")
    product_names = materialize(
        product_names.agg(F.min("known_aisle_id").alias("known_aisle_id"))
    )

    word = explode(array_append(distinct_words(col("product_name")), _ANY_NAME))
    name_key = xxhash64("product_name").alias("name_key")
    words = product_names.select(
        "product_id", name_key, "known_aisle_id", word.alias("word")
    )
    is_fallback = col("word") == _ANY_NAME
    most_reliable = min_by(
        "aisle_id", struct(is_fallback, -col("reliability"), "aisle_id")
    )
    best_aisles = _compute_word_votes(words).groupBy("product_id", "name_key")
    best_aisles = best_aisles.agg(most_reliable.alias("suggested_aisle_id"))
    predictions = join_on(
        product_names.select("*", name_key),
        best_aisles,
        ["product_id", "name_key"],
        "left",
    )
    predictions = materialize(predictions.drop("name_key"))
    return predictions, _evaluate(predictions)


def _compute_word_votes(words: DataFrame) -> DataFrame:
    """Compute the leave-one-out reliability of each word's top two aisles for each product.

    A product has one vote per word, so removing it always leaves one of the top two as the winner.
    """
    votes = filter_not_null(words, "known_aisle_id").groupBy("word", "product_id")
    votes = materialize(votes.agg(F.min("known_aisle_id").alias("own_vote")))
    vote_counts = votes.groupBy("word", col("own_vote").alias("aisle_id")).count()
    rank_window = Window.partitionBy("word").orderBy(desc("count"), "aisle_id")
    ranked_aisles = vote_counts.withColumn(
        "place", row_number().over(rank_window)
    ).withColumn("turnout", F.sum("count").over(Window.partitionBy("word")))

    candidates = join_on(words, votes, ["word", "product_id"], "left")
    candidates = join_on(candidates, ranked_aisles.filter(col("place") <= 2), ["word"])
    support = col("count") - col("own_vote").eqNullSafe(col("aisle_id")).cast("int")
    total_votes = col("turnout") - col("own_vote").isNotNull().cast("int")
    return candidates.filter(support > 0).withColumn(
        "reliability", support / (total_votes + _DOUBT)
    )


def _evaluate(predictions: DataFrame) -> Evaluation:
    correct_count = count_if(col("suggested_aisle_id") == col("known_aisle_id")).alias(
        "right"
    )
    aisle_counts = filter_not_null(predictions, "known_aisle_id").groupBy(
        "known_aisle_id"
    )
    aisle_counts = aisle_counts.agg(correct_count, count("*").alias("rows"))
    accuracies = aisle_counts.agg(
        F.sum("right") / F.sum("rows"), F.max("rows") / F.sum("rows")
    )
    return report("aisle suggestions", "share suggested correctly", *accuracies.first())
