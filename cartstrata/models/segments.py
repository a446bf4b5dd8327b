"""Cluster shoppers by their share of order lines in each department."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.operators.joins import filter_not_null
from cartstrata.schemas import DOUBLE, INT, LONG, STRING, TableSpec
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize

SEGMENT_PROFILES = TableSpec(
    "golden",
    "segment_profiles",
    {"segment": INT, "shopper_count": LONG, "department": STRING, "mean_share": DOUBLE},
)


def segment(
    lake: Lake, enriched_lines: DataFrame, num_segments: int = 6, num_restarts: int = 3
) -> DataFrame:
    """Return each shopper's segment and squared distance to its centroid, and write the centroids.

    K-means can converge to a poor local optimum, so the best of ``num_restarts`` seeded runs is
    used.
    """
    counts = (
        filter_not_null(enriched_lines, "user_id", "department")
        .groupBy("user_id", "department")
        .count()
    )
    counts = materialize(counts)
    # Departments are the feature dimensions. The table is small and fixed, so collecting is safe.
    departments = counts.agg(sort_array(collect_set("department"))).first()[0]
    department_array = lit(departments).cast("array<string>")

    shoppers = counts.groupBy("user_id").agg(
        F.sum("count").alias("line_count"),
        map_from_entries(collect_list(struct("department", "count"))).alias("lines"),
    )
    department_counts = col("lines")
    line_count = col("line_count")
    shares = transform(
        department_array, lambda name: zeroifnull(department_counts[name]) / line_count
    )
    shoppers = shoppers.select("user_id", "line_count", shares.alias("profile"))
    shoppers = materialize(shoppers.sortWithinPartitions("user_id"))
    shoppers = shoppers.withColumn("features", array_to_vector(col("profile")))
    if departments:
        clustered = _cluster(shoppers, num_segments, num_restarts)
    else:
        clustered = shoppers.withColumn("segment", lit(0))

    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    centroids = materialize(
        clustered.groupBy("segment").agg(count("*").alias("shopper_count"), centroid)
    )
    department_shares = explode(map_from_arrays(department_array, "mean")).alias(
        "department", "mean_share"
    )
    lake.table(SEGMENT_PROFILES).replace(
        centroids.select("segment", "shopper_count", department_shares)
    )

    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return clustered.join(broadcast(centroids), "segment").select(
        "user_id", "line_count", "segment", squared_distance.alias("distance")
    )


def _cluster(shoppers: DataFrame, num_segments: int, num_restarts: int) -> DataFrame:
    models = run_in_parallel(
        shoppers.sparkSession,
        range(num_restarts),
        lambda seed: KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(
            shoppers
        ),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(shoppers)
