"""Equi-joins that handle skewed join keys.

A side is broadcast only after a size check, either Spark's own or ``fits_broadcast``.
Otherwise, both sides are shuffled.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

MAX_BROADCAST_BYTES = 128 * 2**20

# Estimated size of a field in a hash table, excluding string data.
_FIELD_BYTES = 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, keeping one copy of each.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join does not share its
    shuffles. A plain join shares them with any adjacent aggregation on the same key, which sends
    the hot key to a single task. Null-safe equality prevents that reuse, so it is used even when
    nulls must not match; in that case they are filtered out first.
    """
    if not match_nulls:
        right = filter_not_null(right, *keys)
        if how in ("inner", "semi"):
            left = filter_not_null(left, *keys)
    right_aliases = {key: get_unique_column_name(left, f"right_{key}") for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def split_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join via inner and anti joins, as Spark splits right-side skew only in inner joins."""
    unmatched = join_on(left, right.select(*keys).distinct(), keys, "anti")
    return union_all([join_on(left, right, keys), unmatched])


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a flat DataFrame of numeric and string columns to check if it can be broadcast.

    Spark's default threshold is far too low when the alternative is shuffling the largest table.
    """
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
