"""Sliding-window counts of incoming basket lines per department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from cartstrata.operators.joins import join_on
from cartstrata.operators.sums import roll_up_sums, apply_deltas
from cartstrata.schemas import DATE, LOADED_AT, LONG, PRODUCTS, TableSpec
from cartstrata.sources.lake import Lake
from cartstrata.sources.table import CommitMetadata
from cartstrata.streaming import runner

_COUNT_COLUMNS = {"line_count": LONG, "reordered_lines": LONG}

DEPARTMENT_WINDOWS = TableSpec(
    "golden",
    "department_windows",
    {"window_start": DATE, "department_id": LONG, **_COUNT_COLUMNS},
    key=("window_start", "department_id"),
)


def start_department_windows(
    lake: Lake, lines: DataFrame, days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the stored window counts exactly once.

    Incomplete windows are also stored and are updated as data arrives. The table is the only
    state, so windows never close and late data is always counted.
    """
    table = lake.table(DEPARTMENT_WINDOWS)

    def upsert_counts(batch_df: DataFrame, notes: CommitMetadata) -> None:
        deltas = window_counts(batch_df, lake.read(PRODUCTS), days)
        table.upsert(apply_deltas(table.read(), deltas, DEPARTMENT_WINDOWS.key), notes)

    return runner.start(
        lines, lake, "department-windows", runner.once(table, upsert_counts), every
    )


def window_counts(lines: DataFrame, products: DataFrame, days: int) -> DataFrame:
    """Count lines per department in sliding windows of ``days`` days, starting each midnight.

    Lines are pre-aggregated by day and product to avoid skew in the product join. Only the daily
    department totals are exploded into overlapping windows.
    """
    daily_counts = lines.groupBy(
        col(LOADED_AT).cast("date").alias("day"), "product_id"
    ).agg(
        count("*").alias("line_count"),
        count_if(col("reordered") == 1).alias("reordered_lines"),
    )
    departments = products.groupBy("product_id").agg(
        F.min("department_id").alias("department_id")
    )
    enriched_df = join_on(daily_counts, departments, ["product_id"], "left")
    window_starts = array(*(date_sub("day", offset) for offset in range(days)))
    exploded_df = roll_up_sums(
        enriched_df.groupBy("day", "department_id"), _COUNT_COLUMNS
    ).withColumn("window_start", explode(window_starts))
    return roll_up_sums(exploded_df.groupBy(*DEPARTMENT_WINDOWS.key), _COUNT_COLUMNS)
