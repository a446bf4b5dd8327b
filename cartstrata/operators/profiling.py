"""Schema-driven column profiling for arbitrary tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from cartstrata.operators.joins import join_on, union_all

# Allowed data types and maximum cardinality for drop-down filter columns.
FILTER_TYPES = ("string", "int")
MAX_FILTER_VALUES = 500

# 2^12 HyperLogLog registers give a 1.6% standard error with a sketch of a few kilobytes.
_SKETCH_BITS = 12


def estimate_distinct(column: Column) -> Column:
    """Build a constant-memory aggregate that estimates the non-null distinct count for any type."""
    hashed = when(column.isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))


def column_profile(
    table: DataFrame, count_distinct: Callable[[Column], Column] = F.count_distinct
) -> DataFrame:
    """Return one row per column with its type and row, null and distinct counts, in one pass."""
    profile_structs = [
        struct(
            lit(column_name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(quoted(column_name))).alias("null_count"),
            count_distinct(quoted(column_name)).alias("distinct_count"),
        )
        for column_name, data_type in table.dtypes
    ]
    return table.agg(array(*profile_structs).alias("columns")).select(inline("columns"))


def estimated_profile(table: DataFrame) -> DataFrame:
    """Approximate ``column_profile`` with HyperLogLog sketches to avoid shuffling raw values."""
    profile_df = column_profile(table, estimate_distinct)
    return profile_df.drop("data_type").withColumnRenamed(
        "distinct_count", "approx_distinct"
    )


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        profile_fn(table).select(lit(table_name).alias("table_name"), "*")
        for table_name, table in tables.items()
    )


def is_filter(max_values: int = MAX_FILTER_VALUES) -> Column:
    """Build a predicate on ``column_profile`` rows that matches drop-down filter columns."""
    return col("data_type").isin(*FILTER_TYPES) & col("distinct_count").between(
        1, max_values
    )


def filter_profile(table: DataFrame) -> DataFrame:
    """Return ``column_profile`` for filterable columns, without reading columns of other types."""
    candidate_columns = [
        quoted(name) for name, dtype in table.dtypes if dtype in FILTER_TYPES
    ]
    return column_profile(table.select(candidate_columns or lit(0.0))).filter(
        is_filter()
    )


def filter_choices(table: DataFrame, max_values: int = MAX_FILTER_VALUES) -> DataFrame:
    """Return the row count for each distinct value, including null, of each filterable column."""
    key_value_exprs = [
        expr
        for column_name, data_type in table.dtypes
        if data_type in FILTER_TYPES
        for expr in (lit(column_name), quoted(column_name).cast("string"))
    ]
    values_by_column = create_map(*key_value_exprs).cast("map<string,string>")
    counts_df = (
        table.select(explode(values_by_column).alias("column_name", "filter_value"))
        .groupBy("column_name", "filter_value")
        .agg(count("*").alias("row_count"))
    )
    cardinality_df = counts_df.groupBy("column_name").agg(
        count("filter_value").alias("values")
    )
    filterable_columns_df = cardinality_df.filter(col("values").between(1, max_values))
    return join_on(counts_df, filterable_columns_df, ["column_name"], "semi")


def quoted(column_name: str) -> Column:
    """Reference a column by its literal name, quoting it to handle dots and backticks."""
    return col("`" + column_name.replace("`", "``") + "`")
