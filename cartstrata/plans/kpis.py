"""Aggregate silver tables into golden KPI tables.

Means and rates are computed in two steps: *partial aggregates*, which are additive across loads
and grouping levels, followed by the rounded *measures*. Batch, incremental and streaming jobs
share both steps, so their results match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, shiftright

from cartstrata.functions.exact import ExactSum, rounded_ratio, aggregate_exact_sums
from cartstrata.operators.joins import fits_broadcast, union_all
from cartstrata.operators.skew import skew_aware_left_join
from cartstrata.operators.sums import roll_up_sums
from cartstrata.plans.baskets import (
    NAME_COLUMNS,
    RUN_BITS,
    join_order_headers,
    load_enriched_catalog,
)
from cartstrata.schemas import (
    AISLE_KPI,
    ENRICHED_ORDERS,
    LONG,
    ORDERS,
    PRIOR_LINES,
    REORDER_KPI,
    SALES_KPI,
)
from cartstrata.sources.lake import Source, is_materialized
from cartstrata.sources.scratch import materialize

# A reorder rate is published for products with at least this many lines.
MIN_TIMES_ORDERED = 10

REVENUE = ExactSum("revenue")
PRICE = ExactSum("price")
SALES_AGGREGATE_COLUMNS = {
    "sale_count": LONG,
    "total_units": LONG,
    **REVENUE.columns,
    **PRICE.columns,
}
REORDER_AGGREGATE_COLUMNS = {
    "times_ordered": LONG,
    "flag_count": LONG,
    "flag_sum": LONG,
}


def aggregate_sales(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the partial aggregates for each group of silver sales."""
    counts = [count("*").alias("sale_count"), F.sum("units_sold").alias("total_units")]
    return aggregate_exact_sums(sales, by, [REVENUE, PRICE], *counts)


def compute_sales_measures(aggregates_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute sale count, revenue, units and mean price. The mean is per row, not unit-weighted."""
    return aggregates_df.select(
        *by,
        "sale_count",
        REVENUE.total().alias("total_revenue"),
        "total_units",
        PRICE.mean(col("sale_count")).alias("avg_price"),
    )


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Build the golden sales table: revenue, units and mean price per category."""
    by = SALES_KPI.key
    return compute_sales_measures(aggregate_sales(sales, by), by).select(
        *SALES_KPI.columns
    )


def compute_aisle_partial_aggregates(enriched_df: DataFrame) -> DataFrame:
    """Return per-aisle line counts by product, plus partial order counts with a null product id.

    Each order sets one bit in the bitmap for its id range. The distinct count is exact for any ids,
    and ids in the same range are shuffled as a single row.
    """
    aisle_key = AISLE_KPI.key
    bit_offset = f"int(order_id & {2**RUN_BITS - 1})"
    bitmap_words = [
        expr(
            f"bit_or(if({bit_offset} div 64 = {word_index}, shiftleft(1L, {bit_offset} % 64), 0L))"
        )
        for word_index in range(2**RUN_BITS // 64)
    ]
    grouped_by_range = enriched_df.groupBy(
        *aisle_key, shiftright("order_id", RUN_BITS).alias("run")
    )
    order_counts_df = grouped_by_range.agg(
        sum(map(bit_count, bitmap_words)).cast("long").alias("order_count")
    ).drop("run")
    line_counts_df = enriched_df.groupBy(*aisle_key, "product_id").agg(
        count("product_id").alias("line_count")
    )
    return union_all([line_counts_df, order_counts_df]).fillna(
        0, ["line_count", "order_count"]
    )


def orders_by_aisle(enriched_df: DataFrame) -> DataFrame:
    """Build the golden aisle table, counting each order once per aisle it includes."""
    grouped_by_aisle = compute_aisle_partial_aggregates(enriched_df).groupBy(
        *AISLE_KPI.key
    )
    product_count = count("product_id").alias("product_count")
    return roll_up_sums(grouped_by_aisle, ["line_count", "order_count"], product_count)


def aggregate_reorders(
    enriched_df: DataFrame, by: Sequence[str] = REORDER_KPI.key
) -> DataFrame:
    """Compute partial aggregates for the reorder rate, per product id and name by default."""
    return enriched_df.groupBy(*by).agg(
        count("*").alias("times_ordered"),
        count("reordered").alias("flag_count"),
        F.sum("reordered").alias("flag_sum"),
    )


def aggregate_product_reorders(source: Source) -> DataFrame:
    """Compute ``aggregate_reorders`` for each catalog row, with names, without building silver.

    Lines are aggregated before the catalog join, so they are never shuffled by product. If silver
    is already materialized it is read instead, and duplicate catalog rows collapse into one row.
    """
    if is_materialized(source, ENRICHED_ORDERS):
        return aggregate_reorders(
            source.read(ENRICHED_ORDERS), ["product_id", *NAME_COLUMNS]
        )
    lines = join_order_headers(source.read(PRIOR_LINES), source.read(ORDERS))
    aggregates_df = aggregate_reorders(lines, ["product_id"])
    catalog = load_enriched_catalog(source)
    if fits_broadcast(catalog):
        # The aggregates are already partitioned by product, so a task needs only its catalog partition.
        return aggregates_df.join(catalog, "product_id", "left")
    # Materialize the aggregates so the join's size estimation does not recompute them.
    return skew_aware_left_join(materialize(aggregates_df), catalog, ["product_id"])


def compute_reorder_measures(aggregates_df: DataFrame) -> DataFrame:
    """Compute each product's order volume and reorder rate, rounded to three decimals."""
    rate = rounded_ratio(col("flag_sum"), col("flag_count"), 3)
    return aggregates_df.withColumn("reorder_rate", rate).select(*REORDER_KPI.columns)


def compute_reorder_rates(
    aggregates_df: DataFrame, min_times_ordered: int = MIN_TIMES_ORDERED
) -> DataFrame:
    """Build the golden reorder table, excluding products ordered too rarely for a reliable rate."""
    measures_df = compute_reorder_measures(
        roll_up_sums(aggregates_df.groupBy(*REORDER_KPI.key), REORDER_AGGREGATE_COLUMNS)
    )
    return measures_df.filter(col("times_ordered") >= min_times_ordered)
