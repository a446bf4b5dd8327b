"""Order line reports across the catalog hierarchy: departments, aisles and products."""

from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    grouping_id,
    rank,
)

from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.operators.ordered import ordered_scan
from cartstrata.operators.sums import roll_up_sums, grand_total
from cartstrata.schemas import DEPARTMENTS
from cartstrata.sources.scratch import materialize

LEVELS = ("department", "aisle", "product_name")


def orders_by_department(enriched: DataFrame) -> DataFrame:
    """Count lines, distinct orders and distinct products per department.

    ``sum_of_aisle_orders`` counts an order once per aisle, so it can exceed ``distinct_orders``.
    Orders and products are aggregated separately to avoid reshuffling input that is already
    partitioned by order.
    """
    order_aisles = enriched.select("order_id", "department", "aisle").distinct()
    orders = order_aisles.groupBy("order_id", "department").agg(
        F.count("*").alias("aisles")
    )
    line_count = F.count("product_id").alias("lines")
    products = enriched.groupBy("product_id", "department").agg(line_count)
    by_department = union_all([orders, products]).groupBy("department")
    return by_department.agg(
        F.sum("lines").alias("line_count"),
        F.count("order_id").alias("distinct_orders"),
        F.count("product_id").alias("distinct_products"),
        F.sum("aisles").alias("sum_of_aisle_orders"),
    )


def aisle_treemap(product_reorders: DataFrame) -> DataFrame:
    """Return each aisle's line count, department and overall shares, and rank in its department."""
    by_aisle = filter_not_null(product_reorders, "product_id").groupBy(
        "department", "aisle"
    )
    return aisle_shares(
        materialize(by_aisle.agg(F.sum("times_ordered").alias("line_count")))
    )


def aisle_shares(aisles: DataFrame) -> DataFrame:
    """Compute shares and ranks from a per-aisle ``line_count``, as in the golden aisle table."""
    aisles = aisles.select("department", "aisle", "line_count").filter("line_count > 0")
    department_window = Window.partitionBy("department")
    line_count = col("line_count")
    return aisles.withColumns(
        {
            "department_share": line_count / F.sum(line_count).over(department_window),
            "total_share": line_count / grand_total(aisles, "line_count"),
            "aisle_rank": rank().over(department_window.orderBy(line_count.desc())),
        }
    )


def rollup_depth(num_levels: int) -> Column:
    """Return a rollup row's number of grouping columns, to tell subtotals from null keys."""
    return (num_levels - bit_count(grouping_id())).alias("depth")


def catalog_rollup(enriched: DataFrame) -> DataFrame:
    """Count lines, distinct orders and distinct products overall and for each catalog node.

    When an order's lines are sorted by the hierarchy columns, exactly one line comes first in each
    node. Counting those lines makes distinct orders additive, so they roll up from product level.
    """
    lines = ordered_scan(
        enriched.select("order_id", "product_id", *LEVELS),
        by=["order_id"],
        order=LEVELS,
        number="line_no",
        previous={f"previous_{level}": level for level in LEVELS},
    )
    level_changed = [
        ~col(level).eqNullSafe(col(f"previous_{level}")) for level in LEVELS
    ]
    first_in_node = accumulate([col("line_no") == 1, *level_changed], or_)
    order_counts = {
        f"orders_{depth}": count_if(flag) for depth, flag in enumerate(first_in_node)
    }
    products = lines.groupBy(*LEVELS, "product_id").agg(
        F.count("product_id").alias("line_count"),
        *(count.alias(name) for name, count in order_counts.items()),
    )
    nodes = roll_up_sums(
        products.rollup(*LEVELS),
        ["line_count", *order_counts],
        rollup_depth(len(LEVELS)),
        count_distinct("product_id").alias("product_count"),
    )
    order_count = array(*order_counts)[col("depth")].alias("order_count")
    return nodes.select("depth", *LEVELS, "line_count", order_count, "product_count")


def catalog_counts(
    products: DataFrame, departments: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count aisles and listed, ordered and never-ordered products per department."""
    ordered = (
        lines.select("product_id")
        .distinct()
        .withColumn("ordered_id", col("product_id"))
    )
    catalog = join_on(
        filter_not_null(products, "product_id"), ordered, ["product_id"], "left"
    )
    catalog = join_on(
        catalog, departments.select(*DEPARTMENTS.fields), ["department_id"], "left"
    )
    counts = catalog.groupBy("department").agg(
        count_distinct("aisle_id").alias("aisle_count"),
        count_distinct("product_id").alias("listed_products"),
        count_distinct("ordered_id").alias("ordered_products"),
    )
    unordered_count = col("listed_products") - col("ordered_products")
    return counts.withColumn("unordered_products", unordered_count)
