"""Partition pruning and key filtering for merging a batch into a large partitioned table."""

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from cartstrata.operators.skew import get_shuffle_partitions

# Maximum number of batch keys whose hashes (one long each) may be broadcast.
MAX_BROADCAST_KEYS = 4_000_000

# Without a shuffle, each task writes one file per partition. That is cheaper within either limit.
_PARTITION_COUNT_THRESHOLD = 4
_FILE_COUNT_THRESHOLD = 256

# Maximum number of ranges in a predicate; beyond this, the closest ranges are merged.
_MAX_RANGES = 16


class BatchScope:
    """The partitions and keys affected by a batch. The constructor scans the batch once.

    If ``ranged`` names a non-null integer column, the batch's value ranges for it are also pushed
    down to scans. This allows row group skipping even if the table is partitioned differently.
    """

    def __init__(
        self,
        batch: DataFrame,
        partition_col: str,
        key: Sequence[str],
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
        ranged: str | None = None,
    ):
        self._batch = batch
        self._partition = partition_col
        self._key_hash = xxhash64(*key)
        self._broadcast_keys = max_broadcast_keys
        # Cast to string so any value round-trips through Python; very early dates would not.
        self._partition_name = col(partition_col).cast("string")
        bounds = (
            [F.min(ranged).alias("low"), F.max(ranged).alias("high")] if ranged else []
        )
        stats = batch.groupBy(partition_col).agg(count("*").alias("rows"), *bounds)
        stats = stats.withColumn(partition_col, self._partition_name).collect()
        self._touched = {row[partition_col]: row.rows for row in stats}
        self._in_ranges = (
            _build_range_predicate(ranged, [row[2:] for row in stats])
            if ranged
            else lit(True)
        )

    def in_partitions(self, target_df: DataFrame) -> DataFrame:
        """Filter the target to the batch's partitions and ranges, pruning all other partitions."""
        predicate = self._partition_name.isin(
            [name for name in self._touched if name is not None]
        )
        if None in self._touched:
            predicate |= self._partition_name.isNull()
        return target_df.filter(predicate & self._in_ranges)

    def candidates(self, target_df: DataFrame) -> DataFrame:
        """Return a superset of the target rows matching a batch key, without shuffling them."""
        target_df = self.in_partitions(target_df)
        return (
            self._matching(target_df, broadcast(self._hashes()))
            if self._is_small
            else target_df
        )

    def affected(self, target_df: DataFrame) -> DataFrame:
        """Return all target rows matching a batch key, plus any hash collisions."""
        candidates = self.candidates(target_df)
        return (
            candidates if self._is_small else self._matching(candidates, self._hashes())
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for the affected partitions if the write would create too many files."""
        has_few_partitions = len(self._touched) <= max(
            _PARTITION_COUNT_THRESHOLD,
            _FILE_COUNT_THRESHOLD // get_shuffle_partitions(df),
        )
        return df if has_few_partitions else df.hint("rebalance", self._partition)

    @cached_property
    def _is_small(self) -> bool:
        limit = self._broadcast_keys
        return sum(self._touched.values()) <= limit or self._hashes().count() <= limit

    def _hashes(self) -> DataFrame:
        return self._batch.select(self._key_hash.alias("_key_hash")).distinct()

    def _matching(self, target_df: DataFrame, hashes: DataFrame) -> DataFrame:
        return target_df.join(hashes, self._key_hash == col("_key_hash"), "semi")


def _build_range_predicate(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate that covers all ``ranges`` and excludes the widest gaps between them."""
    if not ranges:
        return lit(False)
    lows, highs = zip(*sorted(ranges), strict=True)
    highs = list(accumulate(highs, max))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    spans = pairwise([0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(lows)])
    return reduce(
        or_, (col(column).between(lows[start], highs[end - 1]) for start, end in spans)
    )
