"""Report queries that run on input tables or a lake snapshot."""

from pyspark.sql import DataFrame, SparkSession

from cartstrata import schemas
from cartstrata.operators import profiling
from cartstrata.plans import kpis
from cartstrata.plans.baskets import load_enriched_lines
from cartstrata.plans.sales import load_clean_sales
from cartstrata.reports import departments, reorders, summary
from cartstrata.reports.browse import browse
from cartstrata.reports.dashboards import build_dashboard_rows
from cartstrata.sources.lake import (
    DataLocation,
    Extract,
    Lake,
    resolve_source,
    is_materialized,
)
from cartstrata.sources.landing import restore_to_scratch
from cartstrata.sources.scratch import materialize

SEARCH_TERMS = ("smoked", "CRÈME", "100%")
ORDER_FILTERS = {"eval_set": "train", "order_dow": 0}


def report_executive_totals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the headline KPIs: revenue, units, average price, orders and products."""
    source = resolve_source(spark, data)
    return summary.executive_totals(
        load_clean_sales(source), load_enriched_lines(source, by_order=True)
    )


def report_sales_totals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return shop revenue, units and average price without reading the basket tables."""
    return summary.sales_totals(load_clean_sales(resolve_source(spark, data)))


def report_revenue_share(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each product category's share of revenue."""
    return summary.revenue_share(load_clean_sales(resolve_source(spark, data)))


def report_top_category(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top category by revenue and the top category by average price."""
    return summary.top_categories(
        kpis.sales_by_category(load_clean_sales(resolve_source(spark, data)))
    )


def report_orders_by_department(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return line, product, distinct order and summed per-aisle order counts by department."""
    return departments.orders_by_department(
        load_enriched_lines(resolve_source(spark, data), by_order=True)
    )


def report_aisle_treemap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each aisle's share of order lines within its department and overall."""
    return departments.aisle_treemap(
        kpis.aggregate_product_reorders(resolve_source(spark, data))
    )


def report_catalog_tree(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the department, aisle and product hierarchy with exact counts at every level."""
    return departments.catalog_rollup(load_enriched_lines(resolve_source(spark, data)))


def report_catalog_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count aisles and listed, ordered and never-ordered products per department."""
    source = resolve_source(spark, data)
    return departments.catalog_counts(
        *map(source.read, (schemas.PRODUCTS, schemas.DEPARTMENTS, schemas.PRIOR_LINES))
    )


def report_top_reorder(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the 25 products with the highest reorder rate."""
    return reorders.top_reordered(_compute_reorder_kpi(spark, data))


def report_volume_vs_reorder(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return scatter plot data for order volume versus reorder rate, with their correlation."""
    return reorders.volume_reorder_correlation(
        materialize(_compute_reorder_kpi(spark, data))
    )


def report_product_search(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return reorder metrics for products whose names contain one of the search terms."""
    return reorders.search_products(_compute_reorder_kpi(spark, data), SEARCH_TERMS)


def profile_columns(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the editable tables with exact counts and flag the columns usable as filters."""
    tables = resolve_source(spark, data).as_stored(schemas.EDITABLE_TABLES)
    profiles = profiling.profile_tables(tables, profiling.column_profile)
    return profiles.withColumn("is_filter", profiling.is_filter())


def profile_categoricals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the low-cardinality columns usable as filters in all seven source tables."""
    tables = resolve_source(spark, data).as_stored(schemas.BRONZE_TABLES)
    return profiling.profile_tables(tables, profiling.filter_profile)


def profile_filter_values(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the values and row counts for each drop-down filter on the editable tables."""
    tables = resolve_source(spark, data).as_stored(schemas.EDITABLE_TABLES)
    return profiling.profile_tables(tables, profiling.filter_choices)


def approx_column_cardinality(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile all seven source tables cheaply, using approximate distinct counts."""
    tables = resolve_source(spark, data).as_stored(schemas.BRONZE_TABLES)
    return profiling.profile_tables(tables, profiling.estimated_profile)


def browse_filtered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of orders matching the filters, using partition pruning."""
    orders = Lake.scratch(spark, data_dir).table(schemas.ORDERS).create()
    return browse(orders.read().drop(schemas.LOADED_AT), ORDER_FILTERS)


def browse_uncategorised_sales(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all pages of sales with a null category, for manual classification."""
    sales = resolve_source(spark, data).read(schemas.SHOP_SALES)
    return browse(sales, {"product_category": None})


def _compute_reorder_kpi(spark: SparkSession, data: DataLocation) -> DataFrame:
    source = resolve_source(spark, data)
    if is_materialized(source, schemas.REORDER_KPI):
        return source.read(schemas.REORDER_KPI)
    return kpis.compute_reorder_rates(kpis.aggregate_product_reorders(source))
