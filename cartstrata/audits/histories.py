"""Consistency checks for each shopper's order sequence and reorder flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest

from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.sources.scratch import materialize


def find_inconsistent_reorder_flags(enriched_lines: DataFrame) -> DataFrame:
    """Find lines whose ``reordered`` flag contradicts the shopper's earlier orders.

    The input must include order header columns; catalog names are not required.
    """
    join_key = ["user_id", "product_id"]
    lines = enriched_lines.select(
        "user_id", "order_id", "order_number", "product_id", "reordered"
    )
    lines = materialize(filter_not_null(lines, *join_key, "order_number"))
    first_purchases = lines.groupBy(*join_key).agg(
        F.min("order_number").alias("first_number")
    )
    expected_flag = (col("order_number") > col("first_number")).cast("int")
    return (
        join_on(lines, first_purchases, join_key)
        .select(*lines.columns, expected_flag.alias("expected_flag"))
        .filter(col("reordered") != col("expected_flag"))
        .distinct()
    )


def find_invalid_order_sequences(orders: DataFrame) -> DataFrame:
    """Find shoppers with skipped or duplicate order numbers, or unexpected or missing day gaps."""
    order_number = col("order_number")
    numbered_orders = filter_not_null(orders, "order_id", "user_id").filter(
        order_number >= 1
    )
    has_invalid_gap = (order_number == 1) == col("days_since_prior_order").isNotNull()

    per_order = numbered_orders.groupBy("user_id", "order_id").agg(
        bool_or(has_invalid_gap).alias("bad_gap")
    )
    order_stats = per_order.groupBy("user_id").agg(
        count("*").alias("order_count"), count_if("bad_gap").alias("bad_gap_orders")
    )
    is_duplicate_number = (F.min("order_id") < F.max("order_id")).alias("clashes")
    per_number = numbered_orders.groupBy("user_id", order_number).agg(
        is_duplicate_number
    )
    sequence_stats = per_number.groupBy("user_id").agg(
        F.max(order_number).alias("last_number"),
        (F.max(order_number) - count("*")).alias("missing_numbers"),
        count_if("clashes").alias("clashing_numbers"),
    )
    violation_cols = ["missing_numbers", "clashing_numbers", "bad_gap_orders"]
    shoppers = order_stats.join(sequence_stats, "user_id").filter(
        greatest(*violation_cols) > 0
    )
    return shoppers.select("user_id", "order_count", "last_number", *violation_cols)
