"""Reuse a single shuffle for aggregations and joins on a key and the subsequent table write.

Table partitions are mapped to consecutive ranges, which are split evenly across tasks. A large
partition therefore spans many tasks while each task covers few partitions, which keeps the output
file count low without a second shuffle.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, split, xxhash64

from cartstrata.operators.skew import (
    LARGE_GROUP_ROWS,
    sample_group_sizes,
    estimate_num_partitions,
)

TASK_COLUMN = "_task"

# Partitions are hashed into this many slots to bound the statistics collected to the driver.
_SLOTS = 512


class PartitionLayout:
    """Assigns table partitions to tasks, using sizes estimated from a sample of ``like``."""

    def __init__(
        self,
        like: DataFrame,
        partition_col: str,
        key: Sequence[str],
        large_from: int = LARGE_GROUP_ROWS,
    ):
        self._slot = pmod(F.hash(partition_col), lit(_SLOTS))
        by_slot = sample_group_sizes(like, [partition_col, *key], large_from).groupBy(
            self._slot
        )
        slot_stats = by_slot.agg(
            F.sum("estimated_rows"), F.max("estimated_rows")
        ).collect()
        sizes = {slot: row_count for slot, row_count, _ in slot_stats}
        self.has_large_key = any(
            max_group_size >= large_from for *_, max_group_size in slot_stats
        )
        self._sizes = [sizes.get(slot, 1) for slot in range(_SLOTS)]
        self._tasks = estimate_num_partitions(like, sum(sizes.values()))

    def deal(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Repartition ``df`` to co-locate rows with the same partition value and ``key_cols``.

        Aggregations and joins need no further shuffle if their keys include the added
        ``TASK_COLUMN``.
        """
        start = self._of_slot(accumulate(self._sizes, initial=0))
        size = self._of_slot(self._sizes)
        offset = start + pmod(xxhash64(*key_cols), size)
        task_id = (offset * self._tasks / sum(self._sizes)).cast("int")
        # Make the column non-nullable, or a join would recompute it for an inferred null filter.
        return df.withColumn(TASK_COLUMN, coalesce(task_id, lit(0))).repartitionById(
            self._tasks, TASK_COLUMN
        )

    def _of_slot(self, values: Iterable[int]) -> Column:
        """Look up the entry of ``values`` for each row's slot.

        A single string literal is much faster to plan than one literal per value.
        """
        return split(lit(",".join(map(str, values))), ",").cast("array<long>")[
            self._slot
        ]
