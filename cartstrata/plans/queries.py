"""Queries that run individual silver build steps against a directory of input tables.

Use them to debug dropped rows or unexpected values without persisting any output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from cartstrata.functions.dates import parse_sale_date
from cartstrata.operators.joins import filter_not_null
from cartstrata.plans import baskets, sales
from cartstrata.schemas import ORDERS, PRIOR_LINES
from cartstrata.sources.lake import Extract
from cartstrata.sources.queries import bronze_sales


def sales_without_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze sales with at least one non-null business field."""
    return bronze_sales(spark, data_dir).filter(~sales.is_blank())


def sales_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze sales with non-null price and units, as required for silver."""
    return bronze_sales(spark, data_dir).filter(sales.has_measures())


def sales_with_trimmed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze sales with leading and trailing spaces trimmed from the label columns."""
    return sales.trim_labels(bronze_sales(spark, data_dir))


def deduplicated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze sales on their raw values, keeping the earliest load timestamp."""
    return sales.deduplicate_sales(bronze_sales(spark, data_dir))


def sales_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze sales with the parsed date and discounted revenue."""
    return sales.add_date_and_revenue(bronze_sales(spark, data_dir))


def preview_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the silver sales build and return the rows it would write."""
    return sales.clean(bronze_sales(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category value with its row count and trimmed value."""
    category_counts_df = _value_counts(
        bronze_sales(spark, data_dir), "product_category"
    )
    return category_counts_df.withColumn("filed_under", trim("product_category"))


def parsed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its row count and parsed date (null if unparseable)."""
    date_counts_df = _value_counts(bronze_sales(spark, data_dir), "sale_date")
    return date_counts_df.withColumn("order_date", parse_sale_date(col("sale_date")))


def revenue_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced sale's revenue before and after rounding to cents, and the difference."""
    priced_df = filter_not_null(
        sales_with_revenue(spark, data_dir), "price", "discount", "units_sold"
    )
    unrounded = col("price") * col("units_sold") * (100 - col("discount")) / 100
    return priced_df.select(
        "price",
        "discount",
        "units_sold",
        unrounded.alias("unrounded_revenue"),
        "revenue",
        F.round(col("revenue") - unrounded, 8).alias("rounding"),
    )


def orders_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with a non-null ``order_id``, the join key for order lines."""
    return filter_not_null(Extract(spark, data_dir).read(ORDERS), "order_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines deduplicated by order and product."""
    return baskets.first_lines(Extract(spark, data_dir).read(PRIOR_LINES))


def deduplicated_lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated lines to their order headers, dropping unmatched lines."""
    extract = Extract(spark, data_dir)
    return baskets.join_order_headers(extract.read(PRIOR_LINES), extract.read(ORDERS))


def catalog_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with aisle and department names, null where unmatched."""
    return baskets.load_enriched_catalog(Extract(spark, data_dir))


def deduplicated_lines_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated lines to their catalog names, keeping unmatched lines."""
    return baskets.join_catalog(
        deduplicated_lines(spark, data_dir), catalog_with_names(spark, data_dir)
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))
