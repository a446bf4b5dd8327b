"""Exact top-k maximum inner product search over integer vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartstrata.llm.cover_tree import CoverTree, DualTreeSearch
from cartstrata.llm.workers import prepare_workers
from cartstrata.sources.scratch import materialize

# Just under 2 ** 63: inner products of vectors with smaller squared norms cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18
_TILE_KEY = ["query_block", "data_block"]
# Bytes per vector component and overhead per row, used to estimate block sizes.
_COMPONENT_BYTES, _ROW_BYTES = 8, 64
# Tiles are hash-partitioned. Extra partitions make collisions rare when there are few tiles.
_TASKS_PER_TILE, _TASKS_PER_CORE = 4, 16


def quantize(vector_column: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or return null if any is null or not finite."""
    all_finite = forall(vector_column, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector_column, lambda x: floor(x.cast("double") * scale))
    )


def find_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_bytes: int = 32 * 2**20,
    tree_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, data id and ``score``.

    Both sides are hashed by id into blocks of at most about ``block_bytes``, so duplicate vectors
    do not cause skew. Each tile (one query block paired with one data block) is searched in a
    single task using cover trees of up to ``tree_rows`` rows, and emits only the top ``k`` per
    query. The data is therefore shuffled once per query block.

    A query never matches its own id, ties go to the lower id, and all candidates are returned if
    there are fewer than ``k``. Shorter vectors are treated as zero-padded. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. A row is dropped if its id, its vector or any
    component is null, or if its norm is so large that a score could overflow a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(data.sparkSession)
    queries, data = (
        materialize(_prepare_vectors(df, id_column, vector_column))
        for df in (queries, data)
    )
    num_cores = data.sparkSession.sparkContext.defaultParallelism
    query_blocks = _compute_block_count(queries, block_bytes, tree_rows, wanted=1)
    data_blocks = _compute_block_count(
        data, block_bytes, tree_rows, math.ceil(num_cores / query_blocks)
    )
    queries = queries.select(
        _assign_block(query_blocks), _explode_all_blocks(data_blocks), "*"
    )
    data = data.select(
        _explode_all_blocks(query_blocks), _assign_block(data_blocks), "*"
    )
    # Tiles are small but compute-heavy, so data size must not determine the partition count.
    num_partitions = min(
        _TASKS_PER_TILE * query_blocks * data_blocks, _TASKS_PER_CORE * num_cores
    )
    queries, data = (
        df.toDF(*_TILE_KEY, "id", "vector")
        .repartition(num_partitions, *_TILE_KEY)
        .groupBy(_TILE_KEY)
        for df in (queries, data)
    )

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(data_table):
            data_trees = list(_build_trees(data_table, tree_rows))
            for query_tree in _build_trees(query_table, tree_rows):
                results.append(DualTreeSearch(query_tree, data_trees, k).results())
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    candidates = queries.cogroup(data).applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(col(id_column).cast("long"), col(vector_column).cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    by_id = df.toDF("id", "vector").filter(is_valid).groupBy("id")
    return by_id.agg(F.min("vector").alias("vector"))


def _compute_block_count(
    df: DataFrame, block_bytes: int, tree_rows: int, wanted: int
) -> int:
    """Return the block count by data size, raised up to ``wanted`` if each block gets a tree."""
    row_bytes = size("vector").cast("long") * _COMPONENT_BYTES + _ROW_BYTES
    row_count, total_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(wanted, math.ceil(row_count / tree_rows)),
    )


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_all_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _build_trees(table: pa.Table, tree_rows: int) -> Iterator[CoverTree]:
    """Build cover trees over vectors of similar dimension to limit zero-padding."""
    vectors = table["vector"].combine_chunks()
    ids = table["id"].to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    size_buckets = np.frexp(sizes)[1]
    for bucket in np.unique(size_buckets):
        bucket_indices = np.flatnonzero(size_buckets == bucket)
        for indices in np.array_split(
            bucket_indices, math.ceil(len(bucket_indices) / tree_rows)
        ):
            value_mask = np.arange(sizes[indices].max()) < sizes[indices, None]
            matrix = np.zeros(value_mask.shape, np.int64)
            matrix[value_mask] = vectors.take(indices).flatten().to_numpy()
            yield CoverTree(ids[indices], matrix)
