"""Publish golden tables to a separate share folder, so external consumers need no lake access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode

from cartstrata.functions.dates import truncate_to_quarter
from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.operators.edits import change_feed
from cartstrata.operators.sums import roll_up_sums
from cartstrata.plans import kpis
from cartstrata.plans.sales import clean
from cartstrata.schemas import (
    DATE,
    DOUBLE,
    GOLDEN_TABLES,
    LOADED_AT,
    LONG,
    REORDER_KPI,
    SALES_KPI,
    SHOP_SALES,
    STRING,
    TableSpec,
)
from cartstrata.sources.lake import Lake
from cartstrata.sources.share import Entry, Share

REORDER_CHANGES = TableSpec(
    "golden",
    "kpi_reorder_changes",
    {
        "product_id": LONG,
        "product_name": STRING,
        "change_kind": STRING,
        "old_times_ordered": LONG,
        "old_reorder_rate": DOUBLE,
        "new_times_ordered": LONG,
        "new_reorder_rate": DOUBLE,
    },
)
SALES_KPI_HISTORY = TableSpec(
    "golden",
    "kpi_sales_history",
    {"load_quarter": DATE, **SALES_KPI.columns},
    partition_by="load_quarter",
)


def publish(
    lake: Lake, share: Share, tables: Sequence[TableSpec] = GOLDEN_TABLES
) -> dict[str, str]:
    """Publish the golden tables in one release and return 'added' or 'skipped' by table name.

    A table is skipped if the current release already contains its latest lake version. If all
    tables are skipped, no release is created.
    """
    if staged := stage_changed_tables(lake, share, tables):
        share.release(staged)
    return {spec.name: "added" if spec.name in staged else "skipped" for spec in tables}


def stage_changed_tables(
    lake: Lake, share: Share, tables: Sequence[TableSpec]
) -> dict[str, Entry]:
    """Stage changed tables for ``publish`` without making them visible to consumers."""
    lake.require_no_refresh()
    published = {name: entry["source"] for name, entry in share.entries().items()}
    commits = {spec: lake.table(spec).commit() for spec in tables}

    def stage_table(spec: TableSpec) -> tuple[str, Entry]:
        df = lake.table(spec).read(commits[spec].version)
        return spec.name, share.stage(spec, df, commits[spec].fingerprint)

    changed_tables = [
        spec for spec in tables if published.get(spec.name) != commits[spec].fingerprint
    ]
    return dict(run_in_parallel(lake.spark, changed_tables, stage_table))


def publish_rows(share: Share, spec: TableSpec, df: DataFrame) -> int:
    """Publish ``df`` as a table in a new release and return the release number."""
    return share.release({spec.name: share.stage(spec, df)})


def publish_reorder_changes(share: Share, old_release: int, new_release: int) -> int:
    """Publish the reorder KPI change feed between two existing releases."""
    old_df, new_df = (
        share.open(release)[REORDER_KPI.name] for release in (old_release, new_release)
    )
    return publish_rows(
        share, REORDER_CHANGES, change_feed(old_df, new_df, REORDER_KPI.key)
    )


def publish_sales_history(lake: Lake, share: Share) -> int:
    """Write sales KPI snapshots partitioned by load quarter, then publish them."""
    history_table = lake.table(SALES_KPI_HISTORY)
    history_table.replace(compute_sales_kpi_by_load_quarter(lake.read(SHOP_SALES)))
    return publish_rows(share, SALES_KPI_HISTORY, history_table.read())


def compute_sales_kpi_by_load_quarter(bronze_df: DataFrame) -> DataFrame:
    """Compute the cumulative sales KPI as of the end of each quarter in which data was loaded.

    Sales are aggregated once, by the quarter they were first loaded in. Only these partial
    aggregates are exploded across later quarters, and the number of quarters is small.
    """
    load_quarter = truncate_to_quarter(col(LOADED_AT))
    quarters_df = (
        bronze_df.select(load_quarter.alias("quarter"))
        .distinct()
        .agg(collect_list("quarter"))
    )
    aggregates_df = kpis.aggregate_sales(
        clean(bronze_df).withColumn("first_quarter", load_quarter),
        ["first_quarter", *SALES_KPI.key],
    )
    group_cols = ["load_quarter", *SALES_KPI.key]
    exploded_df = (
        aggregates_df.withColumn("quarters", quarters_df.scalar())
        .withColumn("load_quarter", explode("quarters"))
        .filter(col("load_quarter") >= col("first_quarter"))
    )
    cumulative_df = roll_up_sums(
        exploded_df.groupBy(*group_cols), kpis.SALES_AGGREGATE_COLUMNS
    )
    return kpis.compute_sales_measures(cumulative_df, group_cols).select(
        *SALES_KPI_HISTORY.columns
    )
