"""Helpers for merging partial sums across groups, batches and whole tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartstrata.operators.joins import union_all


def roll_up_sums(
    grouped: GroupedData, sum_columns: Iterable[str], *extra_aggregates: Column
) -> DataFrame:
    """Roll up ``sum_columns`` to a coarser grain, along with any ``extra_aggregates``."""
    return grouped.agg(
        *(F.sum(name).alias(name) for name in sum_columns), *extra_aggregates
    )


def apply_deltas(
    totals_df: DataFrame, deltas_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``deltas_df``. All non-key columns are summed."""
    sum_columns = [column for column in totals_df.columns if column not in key]
    combined_df = union_all([deltas_df.withColumn("_changed", lit(True)), totals_df])
    updated_df = roll_up_sums(
        combined_df.groupBy(*key), sum_columns, F.max("_changed").alias("_changed")
    )
    return updated_df.filter("_changed").select(*totals_df.columns)


def grand_total(df: DataFrame, column: str) -> Column:
    """Sum a column in a scalar subquery, since an unpartitioned window would run in one task."""
    return df.agg(F.sum(column)).scalar()
