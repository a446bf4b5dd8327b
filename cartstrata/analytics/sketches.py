"""Sketch-based approximations for queries whose exact result requires a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)
from pyspark.sql.types import BinaryType

from cartstrata.operators.joins import filter_not_null
from cartstrata.operators.sums import grand_total
from cartstrata.reports.departments import rollup_depth
from cartstrata.schemas import AISLE_KPI, LONG, STRING, TableSpec
from cartstrata.sources.scratch import materialize

REACH_SKETCHES = TableSpec(
    "golden",
    "aisle_reach_sketches",
    {
        "department": STRING,
        "aisle": STRING,
        "row_count": LONG,
        "orders": BinaryType(),
        "shoppers": BinaryType(),
    },
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14


def build_reach_sketches(enriched_lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the orders and shoppers in each department and aisle."""
    return enriched_lines.groupBy(*AISLE_KPI.key).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("shoppers"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and shoppers by aisle, department and overall."""
    estimates = sketches.rollup(*AISLE_KPI.key).agg(
        rollup_depth(len(AISLE_KPI.key)),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("shoppers")).alias("approx_shoppers"),
    )
    return estimates.select("depth", *estimates.drop("depth").columns)


def find_heavy_hitter_products(
    lines: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find products that account for at least 1/``inverse_support`` of all lines.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates with no false negatives.
    A second scan counts only those candidates, so the shuffle does not grow with the catalog.
    """
    products = filter_not_null(lines, "product_id").select("product_id")
    # A single task merges the summaries, so build one per core rather than one per file.
    coalesced = products.coalesce(lines.sparkSession.sparkContext.defaultParallelism)
    candidates = coalesced.freqItems(
        ["product_id"], support=0.5 / inverse_support
    ).first()[0]
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = products.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("approx_lines")
    )
    counts = materialize(counts)
    counts = counts.withColumn("total_lines", grand_total(counts, "approx_lines"))
    is_heavy_hitter = col("approx_lines") * inverse_support >= col("total_lines")
    return filter_not_null(counts, "product_id").filter(is_heavy_hitter)
