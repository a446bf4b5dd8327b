"""Queries that read feeds and tables from a folder of input tables.

The feed queries preview the rows a load would ingest, without overwriting a bronze table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartstrata.operators.joins import union_all
from cartstrata.schemas import (
    BRONZE_TABLES,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SHOP_SALES,
    TableSpec,
)
from cartstrata.sources.lake import Extract, Lake
from cartstrata.sources.landing import restore_to_scratch


def preview_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the comma-delimited sales feed, whose quoted labels can contain commas."""
    return _preview(spark, data_dir, SHOP_SALES)


def preview_lines_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the semicolon-delimited feed of prior order lines."""
    return _preview(spark, data_dir, PRIOR_LINES)


def preview_products_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the products feed, dropping the empty field after each trailing delimiter."""
    return _preview(spark, data_dir, PRODUCTS)


def preview_orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the orders feed. A first order's empty ``days_since_prior_order`` becomes null."""
    return _preview(spark, data_dir, ORDERS)


def unparseable_feed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric field values from all feeds that cannot be parsed as the declared type."""
    raw_folder = restore_to_scratch(Extract(spark, data_dir))
    return union_all(raw_folder.unreadable_numbers(table) for table in BRONZE_TABLES)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze sales table with its declared schema."""
    return Extract(spark, data_dir).read(SHOP_SALES)


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders to a scratch table partitioned by ``eval_set`` and read them back."""
    return Lake.scratch(spark, data_dir).table(ORDERS).create().read()


def stored_prior_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored 'prior' orders, pruning all other ``eval_set`` partitions."""
    return stored_orders(spark, data_dir).filter(col("eval_set") == "prior")


def _preview(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return restore_to_scratch(Extract(spark, data_dir), table.name).read(table)
