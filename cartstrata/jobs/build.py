"""Build the silver and golden tables from the stored tables in their upstream layer."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.plans import kpis
from cartstrata.plans.baskets import lines_to_store
from cartstrata.plans.sales import sales_to_store
from cartstrata.schemas import (
    AISLE_KPI,
    CATALOG_TABLES,
    CLEAN_SALES,
    ENRICHED_ORDERS,
    ORDERS,
    PRIOR_LINES,
    REORDER_KPI,
    SALES_KPI,
    SHOP_SALES,
    TableSpec,
)
from cartstrata.sources.lake import Lake, Snapshot

TABLE_DEPENDENCIES = {
    CLEAN_SALES: (SHOP_SALES,),
    ENRICHED_ORDERS: (PRIOR_LINES, ORDERS, *CATALOG_TABLES),
    SALES_KPI: (CLEAN_SALES,),
    AISLE_KPI: (ENRICHED_ORDERS,),
    REORDER_KPI: (ENRICHED_ORDERS,),
}


def _build_sales_kpi(inputs: Snapshot) -> DataFrame:
    kpi_df = kpis.sales_by_category(inputs.read(CLEAN_SALES))
    return kpi_df.orderBy(desc("total_revenue"), *SALES_KPI.key)


def _build_aisle_kpi(inputs: Snapshot) -> DataFrame:
    kpi_df = kpis.orders_by_aisle(inputs.read(ENRICHED_ORDERS))
    return kpi_df.orderBy(desc("line_count"), *AISLE_KPI.key)


def _build_reorder_kpi(inputs: Snapshot) -> DataFrame:
    kpi_df = kpis.compute_reorder_rates(
        kpis.aggregate_reorders(inputs.read(ENRICHED_ORDERS))
    )
    return kpi_df.orderBy(desc("reorder_rate"), *REORDER_KPI.key)


_TABLE_BUILDERS: dict[TableSpec, Callable[[Snapshot], DataFrame]] = {
    CLEAN_SALES: sales_to_store,
    ENRICHED_ORDERS: lines_to_store,
    SALES_KPI: _build_sales_kpi,
    AISLE_KPI: _build_aisle_kpi,
    REORDER_KPI: _build_reorder_kpi,
}


def build_table(lake: Lake, table: TableSpec) -> int:
    """Overwrite a silver or golden table and return the number of rows written.

    The commit records the version of each input so that later merges can resume from it.
    """
    inputs = lake.snapshot(TABLE_DEPENDENCIES[table])
    return (
        lake.table(table)
        .replace(_TABLE_BUILDERS[table](inputs), inputs.versions)
        .rows_written
    )


def build_tables(lake: Lake, tables: Sequence[TableSpec]) -> dict[str, int]:
    """Build ``tables``, silver before golden, and return the rows written by table name."""
    rows_written = {}
    for layer in ("silver", "golden"):
        layer_tables = [table for table in tables if table.layer == layer]
        counts = run_in_parallel(
            lake.spark, layer_tables, lambda table: build_table(lake, table)
        )
        rows_written |= {
            table.name: count for table, count in zip(layer_tables, counts, strict=True)
        }
    return rows_written
