"""Data for the summary, departments and reorder dashboards, built only from materialized layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartstrata.operators.joins import union_all
from cartstrata.reports import departments, reorders, summary
from cartstrata.schemas import AISLE_KPI, CLEAN_SALES, ENRICHED_ORDERS, REORDER_KPI
from cartstrata.sources.lake import Lake

_COLUMNS = (
    """report product_category department aisle product_id product_name total_revenue
    total_units avg_price share_pct line_count distinct_orders distinct_products
    sum_of_aisle_orders department_share total_share aisle_rank place times_ordered reorder_rate
    correlation""".split()
)


def build_dashboard_rows(lake: Lake) -> DataFrame:
    """Union the six dashboard reports, labeled by ``report``, filling missing columns with null.

    All reports use the snapshot of the last completed run, even while another run is in progress.
    Only silver and golden tables are read, and nothing is written.
    """
    snapshot = lake.last_finished()
    sales, lines, reorder_rates = map(
        snapshot.read, (CLEAN_SALES, ENRICHED_ORDERS, REORDER_KPI)
    )
    reports = {
        "report_executive_totals": summary.executive_totals(sales, lines),
        "report_revenue_share": summary.revenue_share(sales),
        "report_orders_by_department": departments.orders_by_department(lines),
        "report_aisle_treemap": departments.aisle_shares(snapshot.read(AISLE_KPI)),
        "report_top_reorder": reorders.top_reordered(reorder_rates),
        "report_volume_vs_reorder": reorders.volume_reorder_correlation(reorder_rates),
    }
    labeled_dfs = (df.withColumn("report", lit(name)) for name, df in reports.items())
    return union_all(labeled_dfs).select(_COLUMNS)
