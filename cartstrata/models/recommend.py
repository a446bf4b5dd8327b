"""Recommend products that a shopper has not purchased yet.

Shoppers are clustered by the products they buy, with the cluster ID in the ``taste`` column. A
product's score is the smoothed share of the cluster that has purchased it. Each cluster therefore
has one ranking of all products, and a shopper's recommendations are its top unpurchased entries.
These are derived from the gaps between purchased ranks, which is exact and avoids a cross join of
shoppers and products.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.models.evaluation import Evaluation, report
from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.operators.ordered import ordered_scan
from cartstrata.schemas import (
    DOUBLE,
    INT,
    LONG,
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
    TableSpec,
)
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize

RECOMMENDATIONS = TableSpec(
    "golden",
    "recommendations",
    {"user_id": LONG, "place": INT, "product_id": LONG, "score": DOUBLE},
)

# Products are hashed into this many features, which keeps the model size fixed.
_NUM_FEATURES = 2**15
# Prior weight, in shoppers, used to shrink a cluster's purchase rates towards the global rates.
_PRIOR_SHOPPERS = 50
_SEED = 1


def recommend(lake: Lake, places: int = 10, groups: int = 8) -> Evaluation:
    """Write the top ``places`` new products per shopper and count hits in their latest orders.

    The baseline recommends the products with the most distinct buyers.
    """
    orders = lake.read(ORDERS)
    purchases = materialize(_get_shopper_products(orders, lake.read(PRIOR_LINES)))
    popularity = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity = materialize(
        ordered_scan(popularity, [], [desc("buyers"), "product_id"], number="rank")
    )
    holdout = _get_shopper_products(orders, lake.read(TRAIN_LINES))

    def recommend_by_cluster() -> DataFrame:
        clustered = materialize(
            join_on(purchases, _cluster_shoppers(purchases, groups), ["user_id"])
        )
        top_products = get_top_unpurchased(
            clustered, _rank_products_by_cluster(clustered, popularity, groups), places
        )
        lake.table(RECOMMENDATIONS).replace(
            top_products.select(*RECOMMENDATIONS.columns)
        )
        return lake.read(RECOMMENDATIONS)

    def recommend_by_popularity() -> DataFrame:
        single_cluster = {"taste": lit(0)}
        return get_top_unpurchased(
            purchases.withColumns(single_cluster),
            popularity.withColumns(single_cluster),
            places,
        )

    hits = run_in_parallel(
        lake.spark,
        [recommend_by_cluster, recommend_by_popularity],
        lambda recommender: join_on(
            recommender(), holdout, ["user_id", "product_id"], "semi"
        ).count(),
    )
    return report("new products", "number of hits", *hits)


def get_top_unpurchased(
    purchases: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return each shopper's top ``places`` unpurchased products from their cluster's ranking.

    ``purchases`` has ``user_id``, ``taste`` and ``product_id``. ``rankings`` assigns each product a
    consecutive, 1-based ``rank`` within each cluster.
    """
    shopper_key = ["user_id", "taste"]
    purchased_ranks = join_on(purchases, rankings, ["taste", "product_id"]).select(
        *shopper_key, "rank"
    )
    # A shopper with n products needs only the first n + places ranks; the next is a sentinel.
    sentinels = purchases.groupBy(*shopper_key).agg(
        (count("*") + places + 1).alias("end")
    )
    purchased_ranks = (
        join_on(purchased_ranks, sentinels, shopper_key)
        .filter(col("rank") < col("end"))
        .drop("end")
    )
    boundaries = union_all(
        [purchased_ranks, sentinels.withColumnRenamed("end", "rank")]
    )
    boundaries = ordered_scan(
        boundaries, shopper_key, ["rank"], number="stop_no", previous={"after": "rank"}
    )

    num_purchased_before = col("stop_no") - 1
    first_position = coalesce("after", lit(0)) + 1 - num_purchased_before
    last_position = least(col("rank") - 1 - num_purchased_before, lit(places))
    unpurchased = boundaries.filter(first_position <= last_position).withColumn(
        "place",
        explode(sequence(first_position.cast("int"), last_position.cast("int"))),
    )
    unpurchased = unpurchased.select(
        *shopper_key, "place", (col("place") + num_purchased_before).alias("rank")
    )
    return join_on(unpurchased, rankings, ["taste", "rank"])


def _get_shopper_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    order_shoppers = (
        filter_not_null(orders, "user_id").select("order_id", "user_id").distinct()
    )
    purchases = join_on(
        filter_not_null(lines, "product_id"), order_shoppers, ["order_id"]
    )
    return purchases.select("user_id", "product_id").distinct()


def _cluster_shoppers(purchases: DataFrame, groups: int) -> DataFrame:
    if purchases.isEmpty():
        return purchases.select("user_id", lit(0).alias("taste"))
    # Hash before collect_set to bound the array size for shoppers with very many products.
    tokens = collect_set(pmod(xxhash64("product_id"), 16 * _NUM_FEATURES)).alias(
        "tokens"
    )
    shoppers = materialize(
        purchases.groupBy("user_id").agg(tokens).sortWithinPartitions("user_id")
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="bought", numFeatures=_NUM_FEATURES),
        IDF(inputCol="bought", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=groups, seed=_SEED, maxIter=15, predictionCol="taste"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(shoppers)
        .transform(shoppers)
        .select("user_id", "taste")
    )


def _rank_products_by_cluster(
    clustered: DataFrame, popularity: DataFrame, groups: int
) -> DataFrame:
    cluster_sizes = materialize(
        clustered.groupBy("taste").agg(count_distinct("user_id").alias("members"))
    )
    cluster_buyers = clustered.groupBy("taste", "product_id").agg(
        count("*").alias("group_buyers")
    )
    products = popularity.withColumn("taste", explode(lit(list(range(groups)))))
    products = join_on(products, cluster_sizes, ["taste"])
    products = join_on(products, cluster_buyers, ["taste", "product_id"], "left")

    global_share = col("buyers") / cluster_sizes.agg(F.sum("members")).scalar()
    smoothed_buyers = coalesce("group_buyers", lit(0)) + _PRIOR_SHOPPERS * global_share
    score = smoothed_buyers / (col("members") + _PRIOR_SHOPPERS)
    scored = products.select("taste", "product_id", score.alias("score"))
    return materialize(
        ordered_scan(scored, ["taste"], [desc("score"), "product_id"], "rank")
    )
