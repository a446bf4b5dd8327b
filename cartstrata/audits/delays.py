"""Measure late-arriving data to decide how long to keep months open and wait for order headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from cartstrata.operators.joins import filter_not_null, union_all
from cartstrata.schemas import LOADED_AT


def compute_arrival_delays(
    sales: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the count and cumulative share of arrivals by ``subject`` and calendar-day delay.

    A 'sale' delay runs from the silver sale's date to its first load. An 'order_header' delay runs
    from the load of the order's first line to the load of its header. Early arrivals are negative.
    """
    load_date = col(LOADED_AT).cast("date")
    sale_delays = sales.select(
        lit("sale").alias("subject"),
        datediff(load_date, "order_date").alias("delay_days"),
    )
    arrivals = union_all(
        filter_not_null(df, "order_id").select("order_id", load_date.alias(date_col))
        for df, date_col in ((lines, "line_day"), (orders, "header_day"))
    )
    header_delays = (
        arrivals.groupBy("order_id")
        .agg(datediff(F.min("header_day"), F.min("line_day")).alias("delay_days"))
        .select(lit("order_header").alias("subject"), "delay_days")
    )
    delays = filter_not_null(sale_delays.unionByName(header_delays), "delay_days")
    counts = delays.groupBy("subject", "delay_days").agg(count("*").alias("case_count"))

    # Window partitions stay small: one row per distinct delay.
    subject_window = Window.partitionBy("subject")
    cumulative_count = F.sum("case_count").over(subject_window.orderBy("delay_days"))
    return counts.withColumn(
        "arrived_share", cumulative_count / F.sum("case_count").over(subject_window)
    )
