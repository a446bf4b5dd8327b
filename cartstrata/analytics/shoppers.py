"""Shopper history analytics. To avoid skew, no step shuffles all of a shopper's rows to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.operators.ordered import ordered_scan, values_at_positions
from cartstrata.operators.skew import repartition_unless_skewed, aggregate_and_join
from cartstrata.plans.baskets import LINE_KEY, basket_contents
from cartstrata.plans.kpis import aggregate_reorders
from cartstrata.sources.scratch import materialize

_VISIT_KEY = ["user_id", "order_number"]


def build_shopper_profiles(enriched_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize each shopper's volume, reorder rate, top department and order frequency."""
    lines = filter_not_null(enriched_lines, "user_id")
    lines = materialize(lines.select("user_id", *LINE_KEY, "department", "reordered"))
    product_key = ["user_id", "product_id"]
    department_key = ["user_id", "department"]
    product_stats = aggregate_reorders(
        repartition_unless_skewed(lines, product_key), product_key
    )
    product_line_count = when(
        col("product_id").isNotNull(), col("times_ordered")
    ).otherwise(0)
    volumes = product_stats.groupBy("user_id").agg(
        count("product_id").alias("product_count"),
        F.sum(product_line_count).alias("line_count"),
        try_divide(F.sum("flag_sum"), F.sum("flag_count")).alias("reorder_rate"),
    )
    orders_by_shopper = (
        lines.select("user_id", "order_id").distinct().groupBy("user_id")
    )
    department_counts = (
        repartition_unless_skewed(filter_not_null(lines, "department"), department_key)
        .groupBy(department_key)
        .count()
    )
    department_mode = min_by("department", struct(-col("count"), "department"))
    top_departments = department_counts.groupBy("user_id").agg(
        department_mode.alias("top_department")
    )
    avg_days_between = avg("days_since_prior_order").alias("avg_days_between")
    order_intervals = orders.groupBy("user_id").agg(avg_days_between)
    return (
        orders_by_shopper.agg(count("order_id").alias("order_count"))
        .join(volumes, "user_id")
        .join(top_departments, "user_id", "left")
        .join(order_intervals, "user_id", "left")
    )


def compute_loyalty_curve(enriched_lines: DataFrame) -> DataFrame:
    """Compute shopper count, basket size and reorder rate per order number bucket.

    Buckets double in width (1, 2-3, 4-7, ...), so the long tail of histories adds only a few rows.
    """
    order_number = col("order_number")
    bucket_start = (
        F.pow(2, length(F.bin(order_number)) - 1).cast("long").alias("from_order")
    )
    return (
        enriched_lines.filter(order_number >= 1)
        .groupBy(bucket_start)
        .agg(
            count_distinct("user_id").alias("shopper_count"),
            count_distinct("order_id").alias("order_count"),
            (count("product_id") / count_distinct("order_id")).alias("lines_per_order"),
            avg("reordered").alias("reorder_rate"),
        )
    )


def compute_visit_days(orders: DataFrame) -> DataFrame:
    """Compute each visit's ``day`` offset in the shopper's history, since orders have no date."""
    gap = coalesce(F.max("days_since_prior_order"), lit(0.0))
    visits = (
        filter_not_null(orders, "order_id", *_VISIT_KEY)
        .groupBy(*_VISIT_KEY)
        .agg(gap.alias("gap"))
    )
    return ordered_scan(
        visits, ["user_id"], ["order_number"], totals={"day": "gap"}
    ).drop("gap")


def compute_repurchase_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the ``days`` between consecutive visits in which a shopper bought the same product."""
    order_visits = orders.select("order_id", *_VISIT_KEY).distinct()
    dated_orders = materialize(
        join_on(order_visits, compute_visit_days(orders), _VISIT_KEY)
    )
    purchases = ordered_scan(
        aggregate_and_join(
            lines, basket_contents, dated_orders, ["order_id"], within=["product_id"]
        ).drop("order_id"),
        by=["user_id", "product_id"],
        order=["order_number"],
        previous={"previous_number": "order_number", "previous_day": "day"},
    )
    return purchases.filter(col("order_number") > col("previous_number")).select(
        "product_id", "user_id", (col("day") - col("previous_day")).alias("days")
    )


def summarize_repurchase_intervals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's exact mean and median days between purchases by the same shopper."""
    intervals = materialize(compute_repurchase_gaps(orders, lines))
    interval_stats = intervals.groupBy("product_id").agg(
        count("*").alias("interval_count"),
        count_distinct("user_id").alias("repeat_shoppers"),
        avg("days").alias("mean_days"),
    )
    median_positions = {"low": lambda n: n / 2, "high": lambda n: (n + 1) / 2}
    medians = values_at_positions(
        intervals, ["product_id"], "days", median_positions
    ).select("product_id", ((col("low") + col("high")) / 2).alias("median_days"))
    return interval_stats.join(medians, "product_id")
