"""Query entry points that run the analytics on input tables or lake layers."""

from pyspark.sql import DataFrame, SparkSession

from cartstrata.analytics import baskets, sales, shoppers, sketches
from cartstrata.plans.baskets import load_enriched_lines
from cartstrata.plans.kpis import aggregate_product_reorders
from cartstrata.plans.sales import load_clean_sales
from cartstrata.schemas import ORDERS, PRIOR_LINES, TRAIN_LINES
from cartstrata.sources.lake import DataLocation, Lake, resolve_source


def sales_cube(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute sales measures for every combination of category, segment and month."""
    return sales.cube(load_clean_sales(resolve_source(spark, location)))


def sales_daily_trend(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute daily revenue per category, with a 7-day rolling sum, running total and 7-day lag."""
    return sales.compute_daily_trend(load_clean_sales(resolve_source(spark, location)))


def discount_band_effect(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute units sold and list versus net revenue per category and discount band."""
    return sales.aggregate_by_discount_band(
        load_clean_sales(resolve_source(spark, location))
    )


def marketing_return_by_month(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute revenue per unit of marketing spend for each customer segment and month."""
    return sales.compute_marketing_return(
        load_clean_sales(resolve_source(spark, location))
    )


def revenue_bridge_by_month(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price and discount effects."""
    return sales.compute_revenue_bridge(
        load_clean_sales(resolve_source(spark, location))
    )


def price_elasticity(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Estimate the effect of price, discount and marketing spend on units sold per category."""
    return sales.estimate_elasticities(
        load_clean_sales(resolve_source(spark, location))
    )


def approx_sales_quantiles(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Estimate price and revenue percentiles per category, which are robust to outliers."""
    return sales.compute_approx_percentiles(
        load_clean_sales(resolve_source(spark, location))
    )


def orders_by_weekday_hour(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute line, order and shopper counts and the reorder rate per weekday and hour."""
    return baskets.aggregate_by_weekday_hour(
        load_enriched_lines(resolve_source(spark, location))
    )


def basket_size_distribution(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute the distribution of distinct products per order."""
    return baskets.compute_basket_size_distribution(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def top_products_per_aisle(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return the five most ordered products per department and aisle."""
    return baskets.get_top_products(
        aggregate_product_reorders(resolve_source(spark, location))
    )


def product_volume_concentration(
    spark: SparkSession, location: DataLocation
) -> DataFrame:
    """Rank all products by volume, with the cumulative share at each rank (Pareto analysis)."""
    return baskets.compute_volume_concentration(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def reorder_by_cart_position(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute the reorder rate for each add-to-cart position."""
    return baskets.compute_reorder_rate_by_position(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def reorder_prior_vs_train(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compare each product's volume and reorder rate in prior and train (latest) orders."""
    source = resolve_source(spark, location)
    return baskets.compare_prior_and_train(
        source.read(PRIOR_LINES), source.read(TRAIN_LINES)
    )


def shopper_profiles(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Summarize each shopper's volume, reorder rate, top department and order frequency."""
    source = resolve_source(spark, location)
    return shoppers.build_shopper_profiles(
        load_enriched_lines(source), source.read(ORDERS)
    )


def loyalty_by_order_number(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Compute shopper retention and reorder rate by order number bucket."""
    return shoppers.compute_loyalty_curve(
        load_enriched_lines(resolve_source(spark, location))
    )


def product_repurchase_interval(
    spark: SparkSession, location: DataLocation
) -> DataFrame:
    """Summarize the days between a shopper's consecutive purchases of the same product."""
    source = resolve_source(spark, location)
    return shoppers.summarize_repurchase_intervals(
        source.read(ORDERS), source.read(PRIOR_LINES)
    )


def approx_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and shoppers per catalog level from stored per-aisle sketches."""
    lake = Lake.scratch(spark, data_dir)
    lake.table(sketches.REACH_SKETCHES).replace(
        sketches.build_reach_sketches(load_enriched_lines(lake))
    )
    return sketches.estimate_reach(lake.read(sketches.REACH_SKETCHES))


def approx_heavy_products(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Find products that account for at least 0.2% of all basket lines."""
    return sketches.find_heavy_hitter_products(
        resolve_source(spark, location).read(PRIOR_LINES)
    )
