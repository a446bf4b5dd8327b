"""Analytics on silver sales. Windows run over aggregated rows, never over individual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    grouping_id,
    inline,
    lit,
    log,
    log1p,
    map_from_arrays,
    month,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from cartstrata.functions.dates import truncate_to_month
from cartstrata.functions.exact import ExactSum, is_finite, aggregate_exact_sums
from cartstrata.operators.joins import filter_not_null
from cartstrata.operators.regression import fit_least_squares
from cartstrata.operators.sums import roll_up_sums
from cartstrata.plans import kpis
from cartstrata.plans.kpis import REVENUE

PERCENTILES = (5, 25, 50, 75, 95, 99)


def cube(sales: DataFrame) -> DataFrame:
    """Compute sales measures for all eight grouping sets of category, segment and month.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (category = 4,
    segment = 2, month = 1). Sales are pre-aggregated at the finest grain before cubing.
    """
    dimensions = ["product_category", "customer_segment", "order_month"]
    base_aggregates = kpis.aggregate_sales(_with_month(sales), dimensions)
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cubed = roll_up_sums(
        base_aggregates.cube(*dimensions), kpis.SALES_AGGREGATE_COLUMNS, rolled_up
    )
    return kpis.compute_sales_measures(cubed, ["rolled_up", *dimensions])


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with a 7-day rolling sum, running total and 7-day lag."""
    daily = filter_not_null(sales, "order_date").withColumn(
        "revenue", coalesce("revenue", lit(0.0))
    )
    daily = aggregate_exact_sums(daily, ["product_category", "order_date"], [REVENUE])
    date_window = Window.partitionBy("product_category").orderBy(
        unix_date("order_date")
    )
    return daily.select(
        "product_category",
        "order_date",
        REVENUE.total().alias("day_revenue"),
        REVENUE.total(date_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        REVENUE.total(date_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "running_revenue"
        ),
        REVENUE.total(date_window.rangeBetween(-7, -7)).alias("week_before_revenue"),
    )


def aggregate_by_discount_band(sales: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute revenue and unit lift over undiscounted sales per category and discount band."""
    discount = col("discount")
    units = col("units_sold")
    list_revenue = ExactSum("price", times="units_sold")
    band_start = (
        (floor(floor(discount) / band_width) * band_width)
        .cast("int")
        .alias("band_start")
    )
    bands = aggregate_exact_sums(
        sales.filter(discount.between(0, 100)),
        ["product_category", band_start],
        [list_revenue, REVENUE],
        count("*").alias("sale_count"),
        avg(units).alias("avg_units"),
        avg(when(discount == 0, units)).alias("undiscounted_units"),
    )
    baseline = F.max("undiscounted_units").over(Window.partitionBy("product_category"))
    return bands.select(
        "product_category",
        "band_start",
        "sale_count",
        list_revenue.total().alias("list_revenue"),
        REVENUE.total().alias("net_revenue"),
        "avg_units",
        try_divide("avg_units", baseline).alias("unit_lift"),
    )


def compute_marketing_return(sales: DataFrame) -> DataFrame:
    """Compute revenue per unit of marketing spend by segment, for each month and the one before."""
    spend = ExactSum("marketing_spend")
    monthly = _with_month(
        filter_not_null(sales, "order_date", "discount", "marketing_spend")
    )
    group_cols = ["customer_segment", "order_month"]
    monthly = aggregate_exact_sums(
        monthly, group_cols, [spend, REVENUE], count("*").alias("sale_count")
    ).select(
        *group_cols,
        "sale_count",
        spend.total().alias("total_spend"),
        REVENUE.total().alias("total_revenue"),
    )
    ratio = try_divide("total_revenue", "total_spend")
    return monthly.select(
        "*",
        ratio.alias("revenue_per_spend"),
        F.max(ratio)
        .over(_previous_month_window("customer_segment"))
        .alias("previous_revenue_per_spend"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into three additive effects.

    ``volume_effect`` is the change in units valued at the previous month's list price per unit, and
    ``price_effect`` is the remaining change in list revenue; both are null if the previous month
    had zero units. ``discount_effect`` is the decrease in the total discount amount.
    """
    list_revenue_sum = ExactSum("price", times="units_sold")
    monthly = _with_month(filter_not_null(sales, "order_date", "discount"))
    group_cols = ["product_category", "order_month"]
    monthly = aggregate_exact_sums(
        monthly,
        group_cols,
        [list_revenue_sum, REVENUE],
        F.sum("units_sold").alias("units"),
    )
    monthly = monthly.withColumns(
        {"list_revenue": list_revenue_sum.total(), "revenue": REVENUE.total()}
    )

    def lag_one_month(measure: Column) -> Column:
        return F.max(measure).over(_previous_month_window("product_category"))

    units = col("units")
    list_revenue = col("list_revenue")
    revenue = col("revenue")
    previous_price = lag_one_month(try_divide(list_revenue, units))
    discount_amount = list_revenue - revenue
    bridge = monthly.select(
        "product_category",
        "order_month",
        lag_one_month(revenue).alias("previous_revenue"),
        ((units - lag_one_month(units)) * previous_price).alias("volume_effect"),
        (list_revenue - units * previous_price).alias("price_effect"),
        (lag_one_month(discount_amount) - discount_amount).alias("discount_effect"),
        revenue,
    )
    return filter_not_null(bridge, "previous_revenue")


def estimate_elasticities(sales: DataFrame, min_sales: int = 100) -> DataFrame:
    """Regress log units on log price, discount and log spend per category, using least squares."""
    price = col("price")
    discount = col("discount")
    spend = col("marketing_spend")
    valid_sales = sales.filter((price > 0) & (col("units_sold") > 0) & (spend >= 0))
    valid_sales = valid_sales.filter(
        is_finite(price) & is_finite(discount) & is_finite(spend)
    )
    features = {
        "price_effect": log(price),
        "discount_effect": discount,
        "spend_effect": log1p(spend),
    }
    fits = fit_least_squares(
        valid_sales, ["product_category"], features, log("units_sold")
    )
    return fits.filter(col("row_count") >= min_sales).withColumnRenamed(
        "row_count", "sale_count"
    )


def compute_approx_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate price and revenue percentiles per category, with rank error <= 1/``accuracy``."""
    fractions = [pct / 100 for pct in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(measure, fractions, accuracy).alias("estimates"),
        )
        for measure in ("price", "revenue")
    ]
    estimates_by_pct = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        sales.groupBy("product_category")
        .agg(array(*summaries).alias("summaries"))
        .select("product_category", inline("summaries"))
        .select("*", explode(estimates_by_pct).alias("pct", "estimate"))
        .select("product_category", "measure", "pct", "value_count", "estimate")
    )


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("order_month", truncate_to_month(col("order_date")))


def _previous_month_window(partition_col: str) -> WindowSpec:
    month_index = 12 * year("order_month") + month("order_month")
    return Window.partitionBy(partition_col).orderBy(month_index).rangeBetween(-1, -1)
