"""Executive summary reports: headline KPIs and revenue breakdown."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    row_number,
    try_divide,
    zeroifnull,
)

from cartstrata.functions.exact import aggregate_exact_sums
from cartstrata.operators.joins import union_all
from cartstrata.operators.sums import roll_up_sums
from cartstrata.plans import kpis
from cartstrata.schemas import AISLE_KPI, SALES_KPI


def sales_totals(sales: DataFrame) -> DataFrame:
    """Return one row with revenue, units and price averaged over sales rather than categories."""
    return kpis.compute_sales_measures(kpis.aggregate_sales(sales, []), []).drop(
        "sale_count"
    )


def executive_totals(sales: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return one row of headline KPIs for sales and baskets.

    ``sum_of_aisle_orders`` equals the sum of the aisle KPI's order counts. It counts an order once
    per aisle and is reported alongside ``distinct_orders`` so that the two are not confused.
    """
    order_aisles = enriched.select("order_id", *AISLE_KPI.key).distinct()
    orders = order_aisles.groupBy("order_id").agg(count("*").alias("aisles"))
    basket_totals = union_all([orders, enriched.select("product_id").distinct()]).agg(
        count("order_id").alias("distinct_orders"),
        count("product_id").alias("distinct_products"),
        zeroifnull(F.sum("aisles")).alias("sum_of_aisle_orders"),
    )
    totals = union_all([sales_totals(sales), basket_totals])
    return totals.agg(*(F.max(column).alias(column) for column in totals.columns))


def revenue_share(sales: DataFrame) -> DataFrame:
    """Return each category's revenue and percentage of the total (null if the total is zero)."""
    category_sums = aggregate_exact_sums(sales, SALES_KPI.key, [kpis.REVENUE])
    revenue = kpis.REVENUE.total()
    total = (
        roll_up_sums(category_sums.groupBy(), kpis.REVENUE.columns)
        .select(revenue)
        .scalar()
    )
    return category_sums.select(
        *SALES_KPI.key,
        revenue.alias("total_revenue"),
        try_divide(100 * revenue, total).alias("share_pct"),
    )


def top_categories(sales_kpi: DataFrame) -> DataFrame:
    """Return the top category by revenue and the top category by average price."""
    amounts = sales_kpi.unpivot(
        SALES_KPI.key, ["total_revenue", "avg_price"], "measure", "amount"
    )
    rank_window = Window.partitionBy("measure").orderBy(
        desc("amount"), asc_nulls_last("product_category")
    )
    return (
        amounts.filter(col("amount").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select("measure", "product_category", "amount")
    )
