"""Reconcile basket line counts across the bronze, silver and golden layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cartstrata.operators.joins import join_on, union_all
from cartstrata.plans.baskets import LINE_KEY
from cartstrata.schemas import (
    AISLE_KPI,
    ENRICHED_ORDERS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    REORDER_KPI,
)
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize


class ReconciliationError(RuntimeError):
    """Raised when the stored silver or golden tables are inconsistent with bronze."""


def reconcile(lake: Lake) -> DataFrame:
    """Return one row of counts reconciling bronze with the stored silver and golden tables.

    Added and dropped rows are derived from bronze key counts without running the enrichment,
    so a stale or corrupt table raises ``ReconciliationError``.
    """
    layer_counts = union_all(
        [
            _compute_expected_changes(
                lake.read(PRIOR_LINES), lake.read(ORDERS), lake.read(PRODUCTS)
            ),
            lake.read(ENRICHED_ORDERS).agg(count("*").alias("silver_rows")),
            lake.read(AISLE_KPI).agg(F.sum("line_count").alias("aisle_kpi_lines")),
            lake.read(REORDER_KPI).agg(
                F.sum("times_ordered").alias("reorder_kpi_lines")
            ),
        ]
    )
    summary = materialize(
        layer_counts.agg(
            *(F.sum(name).alias(name) for name in layer_counts.columns)
        ).fillna(0)
    )
    counts = summary.first()
    dropped = counts.dropped_repeats + counts.dropped_orphans
    added = counts.added_by_orders + counts.added_by_products
    golden_lines = max(counts.aisle_kpi_lines, counts.reorder_kpi_lines)
    if not counts.bronze_lines - dropped + added == counts.silver_rows >= golden_lines:
        raise ReconciliationError(
            f"the basket layers do not balance: {counts.asDict()}"
        )
    return summary


def _compute_expected_changes(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    key_counts = lines.groupBy(*LINE_KEY).agg(count("*").alias("copies"))
    for df, join_key, count_col in (
        (orders, "order_id", "headers"),
        (products, "product_id", "listings"),
    ):
        key_counts = join_on(
            key_counts,
            df.groupBy(join_key).agg(count("*").alias(count_col)),
            [join_key],
            "left",
        )
    header_count = col("headers")
    return key_counts.agg(
        F.sum("copies").alias("bronze_lines"),
        F.sum(col("copies") - 1).alias("dropped_repeats"),
        count_if(header_count.isNull()).alias("dropped_orphans"),
        F.sum(header_count - 1).alias("added_by_orders"),
        F.sum(header_count * (col("listings") - 1)).alias("added_by_products"),
    )
