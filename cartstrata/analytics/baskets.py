"""Basket analytics: order timing, basket sizes, product volumes and reorder rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.operators.ordered import ordered_scan
from cartstrata.operators.skew import transform_by_group_size, skew_aware_aggregate
from cartstrata.operators.sums import roll_up_sums, grand_total
from cartstrata.plans.baskets import LINE_KEY, basket_contents, first_lines
from cartstrata.sources.scratch import materialize


def aggregate_by_weekday_hour(enriched_lines: DataFrame) -> DataFrame:
    """Compute line, order and shopper counts and the reorder rate per weekday and hour."""
    return enriched_lines.groupBy("order_dow", "order_hour_of_day").agg(
        count("product_id").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("user_id").alias("shopper_count"),
        avg("reordered").alias("reorder_rate"),
    )


def compute_basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Compute the count and share of baskets by number of distinct products."""
    basket_sizes = transform_by_group_size(
        filter_not_null(lines, *LINE_KEY).select(*LINE_KEY),
        ["order_id"],
        lambda regular: _compute_basket_sizes(basket_contents(regular)),
        lambda skewed: _compute_basket_sizes(
            skew_aware_aggregate(skewed, basket_contents, LINE_KEY)
        ),
    )
    histogram = basket_sizes.groupBy("basket_size").agg(
        count("*").alias("basket_count")
    )
    histogram = ordered_scan(
        histogram, [], ["basket_size"], totals={"so_far": "basket_count"}
    )
    total_baskets = grand_total(histogram, "basket_count")
    return histogram.select(
        "basket_size",
        "basket_count",
        (col("basket_count") / total_baskets).alias("basket_share"),
        (col("so_far") / total_baskets).alias("cumulative_share"),
    )


def get_top_products(product_aggregates: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most ordered products per department and aisle, with their share of its lines."""
    aisle_key = ["department", "aisle"]
    counts = filter_not_null(product_aggregates, "product_id").groupBy(
        *aisle_key, "product_id", "product_name"
    )
    counts = materialize(roll_up_sums(counts, ["times_ordered"]))
    rank_window = Window.partitionBy(*aisle_key).orderBy(
        desc("times_ordered"), "product_id", asc_nulls_last("product_name")
    )
    # Spark's window group limit optimization keeps only each aisle's top rows before the shuffle.
    top_products = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    aisle_totals = counts.groupBy(*aisle_key).agg(
        F.sum("times_ordered").alias("aisle_lines")
    )
    share = col("times_ordered") / col("aisle_lines")
    return join_on(top_products, aisle_totals, aisle_key, match_nulls=True).select(
        *aisle_key,
        "place",
        "product_id",
        "product_name",
        "times_ordered",
        share.alias("aisle_share")
    )


def compute_volume_concentration(lines: DataFrame) -> DataFrame:
    """Rank all products by basket count, with the cumulative share of volume at each rank."""
    product_counts = (
        basket_contents(lines)
        .groupBy("product_id")
        .agg(count("*").alias("basket_count"))
    )
    ranked = ordered_scan(
        product_counts,
        by=[],
        order=[desc("basket_count"), "product_id"],
        number="volume_rank",
        totals={"so_far": "basket_count"},
    )
    share = col("so_far") / grand_total(ranked, "basket_count")
    return ranked.select(
        *product_counts.columns, "volume_rank", share.alias("cumulative_share")
    )


def compute_reorder_rate_by_position(lines: DataFrame) -> DataFrame:
    """Compute the line count and reorder rate for each cart position."""
    by_position = first_lines(filter_not_null(lines, *LINE_KEY)).groupBy(
        "add_to_cart_order"
    )
    return by_position.agg(
        count("*").alias("line_count"), avg("reordered").alias("reorder_rate")
    )


def compare_prior_and_train(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Compare each product's line count and reorder rate in prior and train (latest) orders."""
    lines = union_all(
        first_lines(filter_not_null(df, *LINE_KEY)).withColumn("latest", lit(is_train))
        for df, is_train in ((prior, False), (train, True))
    )
    is_train = col("latest")
    reordered = col("reordered")
    return lines.groupBy("product_id").agg(
        count_if(~is_train).alias("prior_lines"),
        count_if(is_train).alias("train_lines"),
        avg(when(~is_train, reordered)).alias("prior_rate"),
        avg(when(is_train, reordered)).alias("train_rate"),
        avg(reordered).alias("overall_rate"),
    )


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("order_id").agg(count("*").alias("basket_size"))
