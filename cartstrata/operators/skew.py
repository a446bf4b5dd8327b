"""Size-based repartitioning and data skew handling to keep tasks small.

Sizes are estimated from a sample of the key columns. Estimates only select between equivalent
plans, so estimation error can affect run time but never results.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartstrata.operators.joins import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    join_on,
    filter_not_null,
    split_left_join,
)
from cartstrata.sources.scratch import materialize

LARGE_GROUP_ROWS = 50_000
# Spark sizes tasks by compressed bytes, but the data is many times larger in a hash table or sort.
ROWS_PER_TASK = 1_000_000

# Expected number of sampled rows for a group at the large-group threshold.
_SAMPLES_PER_LARGE_GROUP = 32

Transform = Callable[[DataFrame], DataFrame]


class SizeEstimate(NamedTuple):
    """Estimated row counts of a table and of its largest group."""

    rows: int
    largest_group: int


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Choose a partition count for ``row_count``; large inputs get a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if row_count <= ROWS_PER_TASK:
        return min(cores, 2 + row_count // LARGE_GROUP_ROWS)
    return cores * math.ceil(row_count / (cores * ROWS_PER_TASK))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``."""
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(estimate_num_partitions(rows, row_count), *keys)


def sample_group_sizes(
    rows: DataFrame, by: Sequence[str], large_from: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return ``estimated_rows`` per group in a sample sized to detect ``large_from``-row groups."""
    scale_factor = max(large_from // _SAMPLES_PER_LARGE_GROUP, 1)
    sample_df = rows.select(*by).sample(1 / scale_factor, seed=0)
    return sample_df.groupBy(*by).agg(
        (F.count("*") * scale_factor).alias("estimated_rows")
    )


def find_large_groups(
    rows: DataFrame, by: Sequence[str], large_from: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return the groups whose ``estimated_rows`` is at least ``large_from``."""
    return sample_group_sizes(rows, by, large_from).filter(
        col("estimated_rows") >= large_from
    )


def estimate_sizes(
    rows: DataFrame, by: Sequence[str], large_from: int = LARGE_GROUP_ROWS
) -> SizeEstimate:
    """Estimate the total row count and largest group size in one pass over the ``by`` columns."""
    stats_df = sample_group_sizes(rows, by, large_from).agg(
        F.sum("estimated_rows"), F.max("estimated_rows")
    )
    return SizeEstimate(*(count or 0 for count in stats_df.first()))


def repartition_unless_skewed(
    rows: DataFrame,
    key: str | Sequence[str],
    large_from: int = LARGE_GROUP_ROWS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``key`` unless skewed, so later groupings that include it share one shuffle.

    A key is skewed if its row count reaches both ``large_from`` and the average shuffle partition
    size. The input is then returned unchanged, and each grouping partially aggregates before its
    own shuffle. If ``rows`` is expensive to compute, pass a table with a similar key distribution
    as ``like`` for size estimation.
    """
    keys = [key] if isinstance(key, str) else key
    sizes = estimate_sizes(rows if like is None else like, keys, large_from)
    is_skewed = sizes.largest_group >= max(
        large_from, sizes.rows / get_shuffle_partitions(rows)
    )
    return rows if is_skewed else repartition_by_size(rows, keys, sizes.rows)


def transform_by_group_size(
    materialized_df: DataFrame,
    by: Sequence[str],
    regular_transform: Transform,
    skewed_transform: Transform,
    large_from: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Transform regular and skewed groups separately, repartitioning the regular ones by key."""
    sizes = estimate_sizes(materialized_df, by, large_from)
    if sizes.largest_group < large_from:
        return regular_transform(repartition_by_size(materialized_df, by, sizes.rows))
    skewed_keys_df = materialize(find_large_groups(materialized_df, by, large_from))
    regular_df = join_on(materialized_df, skewed_keys_df, by, "anti", match_nulls=True)
    skewed_df = join_on(materialized_df, skewed_keys_df, by, "semi", match_nulls=True)
    return regular_transform(
        repartition_by_size(regular_df, by, sizes.rows)
    ).unionByName(skewed_transform(skewed_df))


def skew_aware_aggregate(
    rows: DataFrame,
    aggregate_fn: Transform,
    by: Sequence[str],
    large_from: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Apply ``aggregate_fn``, which groups on ``by``, with map-side aggregation for skewed groups.

    Skew detection takes several passes, so ``rows`` is materialized first.
    """
    return transform_by_group_size(
        materialize(rows), by, aggregate_fn, aggregate_fn, large_from
    )


def aggregate_and_join(
    left: DataFrame,
    aggregate_fn: Transform,
    right: DataFrame,
    keys: Sequence[str],
    large_from: int = LARGE_GROUP_ROWS,
    how: str = "inner",
    within: Sequence[str] = (),
) -> DataFrame:
    """Group ``left`` by ``keys`` using ``aggregate_fn``, then inner or left join it to ``right``.

    Both steps share one shuffle of ``left``, except for keys that are skewed on either side.
    Those use separate shuffles: the aggregation also partitions by its remaining grouping columns,
    ``within``, and adaptive query execution (AQE) can split the join.
    """
    left, right = filter_not_null(left, *keys), filter_not_null(right, *keys)
    all_keys_df = left.select(keys).union(right.select(keys))
    sizes = estimate_sizes(all_keys_df, keys, large_from)
    skew_join_fn = split_left_join if how == "left" else join_on

    def aggregate_and_join_copartitioned(
        left_df: DataFrame, right_df: DataFrame
    ) -> DataFrame:
        if sizes.rows > ROWS_PER_TASK:
            right_df = repartition_by_size(right_df, keys, sizes.rows)
        return aggregate_fn(repartition_by_size(left_df, keys, sizes.rows)).join(
            right_df, keys, how
        )

    if sizes.largest_group < large_from:
        return aggregate_and_join_copartitioned(left, right)
    if sizes.rows <= ROWS_PER_TASK:
        return skew_join_fn(aggregate_fn(left), right, keys)
    skewed_keys_df = broadcast(
        materialize(find_large_groups(all_keys_df, keys, large_from))
    )
    regular_df = aggregate_and_join_copartitioned(
        *(join_on(df, skewed_keys_df, keys, "anti") for df in (left, right))
    )
    left, right = (join_on(df, skewed_keys_df, keys, "semi") for df in (left, right))
    aggregated_df = skew_aware_aggregate(
        left, aggregate_fn, [*keys, *within], large_from
    )
    # Materializing the skewed rows gives Spark their size, so it can broadcast them if small.
    return regular_df.unionByName(skew_join_fn(aggregated_df, materialize(right), keys))


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    large_from: int = LARGE_GROUP_ROWS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join on ``keys``, distributing skewed keys on either side across multiple tasks.

    If ``left`` is expensive to compute, pass a table with a similar key distribution as ``like``
    for size estimation.
    """
    right, like = filter_not_null(right, *keys), left if like is None else like
    right_sizes = estimate_sizes(right, keys, large_from)
    if right_sizes.largest_group >= large_from:
        return split_left_join(left, right, keys)
    left_sizes = estimate_sizes(like, keys, large_from)
    row_count = left_sizes.rows + right_sizes.rows
    if row_count <= ROWS_PER_TASK:
        return join_on(left, right, keys, "left")

    output_columns = [*left.columns, *right.drop(*keys).columns]
    # Salt the skewed keys, since AQE does not split a shuffle with an explicit partition count.
    if left_sizes.largest_group >= large_from:
        skewed_keys_df = broadcast(
            materialize(find_large_groups(like, keys, large_from))
        )
        num_salts = coalesce(ceil(col("estimated_rows") / large_from), lit(1))
        left_salt = pmod(xxhash64(*left.columns), num_salts)
        right_salts = explode(sequence(lit(0), num_salts - 1))
        left = join_on(left, skewed_keys_df, keys, "left", match_nulls=True).withColumn(
            "_way", left_salt
        )
        right = join_on(right, skewed_keys_df, keys, "left").withColumn(
            "_way", right_salts
        )
        keys = [*keys, "_way"]
    left, right = (repartition_by_size(df, keys, row_count) for df in (left, right))
    return left.join(right, list(keys), "left").select(output_columns)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join on ``keys``, broadcasting ``right`` if its size is at most ``max_bytes``."""
    if fits_broadcast(right, max_bytes):
        return left.join(broadcast(right), list(keys), "left").select(
            *left.columns, *right.drop(*keys).columns
        )
    return skew_aware_left_join(left, right, keys, like=like)
