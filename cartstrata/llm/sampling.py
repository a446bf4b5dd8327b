"""Holdout splitting and stratified sampling for classifier training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

_NUM_FOLDS = 5
_HASH_RANGE = 2**53


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% evaluation split. Rows with null ids are never held out."""
    fold = crc32(col(id_column).cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(0)


def sample_per_label(
    df: DataFrame,
    label_column: str,
    label_counts: Mapping,
    id_column: str,
    rows_per_label: int,
) -> DataFrame:
    """Sample about ``rows_per_label`` rows for each label, keeping all rows of rarer labels.

    ``label_counts`` maps each label to its row count. Sampling uses a hash of the id, so it needs
    no shuffle and is deterministic across task retries.
    """
    if not label_counts:
        return df.filter(lit(False))
    fractions = [min(1.0, rows_per_label / count) for count in label_counts.values()]
    fraction = try_element_at(
        map_from_arrays(lit(list(label_counts)), lit(fractions)), col(label_column)
    )
    return df.filter(pmod(xxhash64(id_column), _HASH_RANGE) / _HASH_RANGE < fraction)
