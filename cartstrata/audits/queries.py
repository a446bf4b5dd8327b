"""Query entry points that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cartstrata import schemas
from cartstrata.audits import catalog, delays, duplicates, histories, keys, sales
from cartstrata.audits.quarantine import QUARANTINE, rebuild_quarantine
from cartstrata.audits.reconcile import reconcile
from cartstrata.jobs.build import build_tables
from cartstrata.plans.baskets import join_order_headers
from cartstrata.plans.sales import load_clean_sales
from cartstrata.sources.lake import Extract, Lake


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines with the wrong field count or an invalid number, with the reason."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_quarantine(lake)
    return lake.read(QUARANTINE)


def consolidate_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate products to a master ID and count the orders split across them."""
    return duplicates.consolidate(Lake.scratch(spark, data_dir))


def audit_sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze sales by load month, with drop reasons and missing values in kept rows."""
    return sales.summarize_cleaning(Extract(spark, data_dir).read(schemas.SHOP_SALES))


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category as candidates for manual correction."""
    return sales.find_price_outliers(load_clean_sales(Extract(spark, data_dir)))


def audit_split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category spelling variants that the sales KPI counts separately, with their revenue."""
    return sales.find_category_variants(load_clean_sales(Extract(spark, data_dir)))


def audit_catalog_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products outside their aisle's most common department, which splits the aisle."""
    return catalog.find_misclassified_products(
        Extract(spark, data_dir).read(schemas.PRODUCTS)
    )


def audit_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sale and order header delays in days to decide how long to wait for late data."""
    source = Extract(spark, data_dir)
    return delays.compute_arrival_delays(
        load_clean_sales(source),
        source.read(schemas.PRIOR_LINES),
        source.read(schemas.ORDERS),
    )


def audit_basket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys (exact or conflicting) that fan out or drop enriched rows."""
    return keys.find_all_duplicate_keys(Extract(spark, data_dir))


def audit_basket_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and products that reference unknown orders, products, aisles or departments."""
    return keys.count_all_foreign_key_violations(Extract(spark, data_dir))


def reconcile_basket_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basket tables and reconcile their line counts, raising an error on a mismatch."""
    lake = Lake.scratch(spark, data_dir)
    build_tables(
        lake, [schemas.ENRICHED_ORDERS, schemas.AISLE_KPI, schemas.REORDER_KPI]
    )
    return reconcile(lake)


def audit_reorder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose reordered flag, which the reorder KPI relies on, contradicts past orders."""
    source = Extract(spark, data_dir)
    lines = join_order_headers(
        source.read(schemas.PRIOR_LINES), source.read(schemas.ORDERS)
    )
    return histories.find_inconsistent_reorder_flags(lines)


def audit_order_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shoppers with skipped or duplicate order numbers, or unexpected or missing day gaps."""
    return histories.find_invalid_order_sequences(
        Extract(spark, data_dir).read(schemas.ORDERS)
    )
