"""Batch jobs exposed as predefined queries over a folder of input tables.

Each query runs its job in a temporary lake and reads back the persisted result.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartstrata import schemas
from cartstrata.jobs import publish
from cartstrata.jobs.build import build_tables
from cartstrata.jobs.ingest import ingest_tables
from cartstrata.operators.joins import union_all
from cartstrata.plans.kpis import aggregate_product_reorders, compute_reorder_rates
from cartstrata.sources.lake import Extract, Lake
from cartstrata.sources.landing import restore_to_scratch
from cartstrata.sources.scratch import create_scratch_folder
from cartstrata.sources.share import Share

LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 10, 1))


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the comma-delimited sales files into bronze, including malformed records."""
    lake = _ingest_into_lake(spark, data_dir, schemas.SHOP_SALES)
    return lake.read(schemas.SHOP_SALES).drop(schemas.LOADED_AT)


def ingest_basket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six semicolon-delimited basket feeds into bronze and return their union."""
    tables = schemas.BASKET_TABLES
    lake = _ingest_into_lake(spark, data_dir, *tables)
    combined_df = union_all(
        lake.read(t).withColumn("table_name", lit(t.name)) for t in tables
    )
    fact_fields = schemas.ORDERS.fields | schemas.PRIOR_LINES.fields
    return combined_df.select(
        "table_name",
        *fact_fields,
        "product_name",
        *schemas.AISLES.fields,
        *schemas.DEPARTMENTS.fields,
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sales: valid, deduplicated rows with trimmed labels, dates and revenue."""
    return _build_and_read(spark, data_dir, schemas.CLEAN_SALES)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver basket table: deduplicated lines joined to orders and catalog names."""
    return _build_and_read(spark, data_dir, schemas.ENRICHED_ORDERS)


def kpi_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the golden table of revenue, units and mean price per category."""
    return _build_and_read(spark, data_dir, schemas.CLEAN_SALES, schemas.SALES_KPI)


def kpi_orders_by_dept_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the golden table of line, order and product counts per department and aisle."""
    return _build_and_read(spark, data_dir, schemas.ENRICHED_ORDERS, schemas.AISLE_KPI)


def kpi_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the golden table of volume and reorder rate for products with ten lines or more."""
    return _build_and_read(
        spark, data_dir, schemas.ENRICHED_ORDERS, schemas.REORDER_KPI
    )


def publish_golden_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the golden tables twice and report each table's status and row count per attempt."""
    lake = Lake.scratch(spark, data_dir)
    share = _create_temp_share(spark)
    build_tables(lake, [*schemas.SILVER_TABLES, *schemas.GOLDEN_TABLES])
    result_dfs = []
    for attempt in (1, 2):
        statuses = publish.publish(lake, share)
        share.create_views()
        result_dfs += [
            spark.sql(f"SELECT * FROM {name}").agg(
                lit(attempt).alias("attempt"),
                lit(name).alias("table_name"),
                lit(status).alias("status"),
                count("*").alias("row_count"),
            )
            for name, status in statuses.items()
        ]
    return union_all(result_dfs)


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and golden tables and report the number of rows written to each."""
    lake = Lake.scratch(spark, data_dir)
    rows_written = build_tables(lake, [*schemas.SILVER_TABLES, *schemas.GOLDEN_TABLES])
    return spark.createDataFrame(
        list(rows_written.items()), "table_name string, rows_written bigint"
    )


def shared_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the golden sales table and query it by name in SQL, as an external consumer would."""
    lake = Lake.scratch(spark, data_dir)
    share = _create_temp_share(spark)
    build_tables(lake, [schemas.CLEAN_SALES, schemas.SALES_KPI])
    publish.publish(lake, share, [schemas.SALES_KPI])
    share.create_views()
    return spark.sql("SELECT * FROM kpi_sales_by_category")


def kpi_sales_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return sales KPI snapshots as of the end of each load quarter."""
    share = _create_temp_share(spark)
    publish.publish_sales_history(Lake.scratch(spark, data_dir), share)
    return share.open()[publish.SALES_KPI_HISTORY.name]


def _ingest_into_lake(
    spark: SparkSession, data_dir: str, *tables: schemas.TableSpec
) -> Lake:
    lake = Lake.scratch(spark)
    raw_folder = restore_to_scratch(
        Extract(spark, data_dir), *(table.name for table in tables)
    )
    ingest_tables(lake, raw_folder, tables)
    return lake


def _build_and_read(
    spark: SparkSession, data_dir: str, *tables: schemas.TableSpec
) -> DataFrame:
    lake = Lake.scratch(spark, data_dir)
    build_tables(lake, tables)
    return lake.read(tables[-1])


def _create_temp_share(spark: SparkSession) -> Share:
    return Share(spark, create_scratch_folder(spark, "share"))
