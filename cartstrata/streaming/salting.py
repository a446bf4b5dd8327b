"""Key salting for skewed stream-stream joins, where adaptive query execution does not apply.

Each join key has a grid of salt buckets. A left row gets a random left salt and is replicated
across all right salts, and vice versa, so every matching pair joins in exactly one bucket.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rand, sequence, when

from cartstrata.operators.joins import filter_not_null, union_all
from cartstrata.operators.skew import LARGE_GROUP_ROWS, find_large_groups, lookup_join
from cartstrata.sources.scratch import materialize

LEFT_SALT, RIGHT_SALT = "left_salt", "right_salt"
LEFT_SALTS = "left_salts"
RIGHT_SALTS = "right_salts"


@dataclass(frozen=True)
class Salting:
    """Salt counts per join key. These must not change for the lifetime of a checkpoint.

    ``salts`` is the default left salt count, which guards against unexpected skew. The ``hot``
    table, which can be any size, overrides ``left_salts`` and ``right_salts`` for known hot keys.
    """

    salts: int = 4
    hot: DataFrame | None = None

    @classmethod
    def fitted_to(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        large_from: int = LARGE_GROUP_ROWS,
    ) -> "Salting":
        """Derive salt counts from estimated rows per key, for replays where the input is known."""
        salt_count = (1 + col("estimated_rows") / large_from).cast("int")
        sides = {LEFT_SALTS: left, RIGHT_SALTS: right}
        large_groups = union_all(
            find_large_groups(filter_not_null(df, key), [key], large_from).select(
                key, salt_count.alias(name)
            )
            for name, df in sides.items()
        )
        hot_keys = materialize(
            large_groups.groupBy(key).agg(*(F.max(name).alias(name) for name in sides))
        )
        return cls(1, None if hot_keys.isEmpty() else hot_keys)

    def left(self, df: DataFrame, key: str) -> DataFrame:
        """Add both salt columns to the left side. Null keys never match, so any salt will do.

        Apply this directly after the source: a retried task reads it in the same order, so the
        seeded random salts are reproducible. Unlike a hash, they also spread duplicate rows.
        """
        df = self._with_grid(df, key)
        salt_count = when(col(key).isNull(), 2**31 - 1).otherwise(col(LEFT_SALTS))
        salted_df = df.withColumn(LEFT_SALT, (rand(seed=0) * salt_count).cast("int"))
        return _replicate_with_salt(salted_df, RIGHT_SALT, RIGHT_SALTS).drop(LEFT_SALTS)

    def right(self, df: DataFrame, key: str) -> DataFrame:
        """Like ``left``, but for the right side. Null keys never match and are dropped."""
        df = self._with_grid(filter_not_null(df, key), key)
        salted_df = df.withColumn(
            RIGHT_SALT, (rand(seed=0) * col(RIGHT_SALTS)).cast("int")
        )
        return _replicate_with_salt(salted_df, LEFT_SALT, LEFT_SALTS).drop(
            LEFT_SALTS, RIGHT_SALTS
        )

    def _with_grid(self, df: DataFrame, key: str) -> DataFrame:
        defaults = {LEFT_SALTS: self.salts, RIGHT_SALTS: 1}
        if self.hot is None:
            return df.withColumns(
                {name: lit(count) for name, count in defaults.items()}
            )
        return lookup_join(df, self.hot, [key]).fillna(defaults)


def _replicate_with_salt(df: DataFrame, salt_col: str, count_col: str) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), col(count_col) - 1)))
