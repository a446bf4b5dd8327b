"""Exact item co-occurrence counts, with no task doing work quadratic in a large basket's size.

The input is a table of distinct ``basket`` and ``item`` rows. Three rules bound the work:

* Items in fewer than ``min_count`` baskets cannot appear in a result pair and are pruned.
* In baskets larger than a chunk, pairs are generated only for items that occur in at least
  ``min_count`` large baskets. Any other pair must occur in a small basket to reach the threshold,
  so it is generated there, and the few large baskets containing its rarer item are then looked up.
  A handful of huge baskets therefore generates no pairs.
* The remaining items of a large basket are split into chunks, and each pair of chunks is an
  independent unit of work that can run in any task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cartstrata.operators.joins import join_on, union_all
from cartstrata.operators.skew import get_shuffle_partitions, repartition_by_size
from cartstrata.sources.scratch import materialize

CHUNK_SIZE = 512

_PAIR_COLUMNS = ("item_a", "item_b")


def count_items(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each item, returning ``item`` and ``basket_count``."""
    return basket_items.groupBy("item").agg(count("*").alias("basket_count"))


def count_pairs(
    basket_items: DataFrame, min_count: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    ``pair_count`` is the co-occurrence count; ``count_a`` and ``count_b`` are per-item basket
    counts. ``basket_items`` is read several times and should be materialized.
    """
    item_counts = materialize(
        count_items(basket_items).filter(col("basket_count") >= min_count)
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > chunk_size).select("basket")
    )
    row_count = basket_items.count()
    if min_count > 1:
        basket_items = join_on(basket_items, item_counts, ["item"], "semi")

    if large_baskets.isEmpty():
        pairs = _aggregate_pairs(
            _generate_intra_chunk_pairs(
                _collect_chunks(basket_items, ["basket"], row_count)
            )
        )
    else:
        pairs = _count_with_large_baskets(
            basket_items, large_baskets, min_count, chunk_size, row_count
        )
    pairs = pairs.filter(col("pair_count") >= min_count)
    for side in "ab":
        pairs = join_on(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), [f"item_{side}"]
        )
    return pairs


def _count_with_large_baskets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    min_count: int,
    chunk_size: int,
    row_count: int,
) -> DataFrame:
    large_basket_items = materialize(
        join_on(basket_items, large_baskets, ["basket"], "semi")
    )
    frequent_items = count_items(large_basket_items).filter(
        col("basket_count") >= min_count
    )
    large_chunks = _split(
        join_on(large_basket_items, frequent_items, ["item"], "semi"),
        chunk_size,
        large_basket_items.count(),
    )
    small_chunks = _collect_chunks(
        join_on(basket_items, large_baskets, ["basket"], "anti"), ["basket"], row_count
    )
    pair_dfs = [
        _generate_intra_chunk_pairs(small_chunks),
        _generate_intra_chunk_pairs(large_chunks),
        _generate_cross_chunk_pairs(large_chunks),
    ]
    partial_counts = materialize(_aggregate_pairs(union_all(pair_dfs)))

    rare_items = join_on(large_basket_items, frequent_items, ["item"], "anti")
    candidates = union_all(
        join_on(
            partial_counts.select(*_PAIR_COLUMNS, col(item_col).alias("item")),
            rare_items,
            ["item"],
        ).select(*_PAIR_COLUMNS, "basket", col(other_col).alias("item"))
        for item_col, other_col in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    cooccurrences = (
        join_on(candidates, large_basket_items, ["basket", "item"], "semi")
        .drop("item")
        .distinct()
    )
    combined_counts = partial_counts.unionByName(_aggregate_pairs(cooccurrences))
    return combined_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("pair_count").alias("pair_count")
    )


def _collect_chunks(
    basket_items: DataFrame, group_cols: list[str], row_count: int
) -> DataFrame:
    items = sort_array(collect_list("item")).alias("items")
    return (
        repartition_by_size(basket_items, group_cols, row_count)
        .groupBy(group_cols)
        .agg(items)
    )


def _split(basket_items: DataFrame, chunk_size: int, row_count: int) -> DataFrame:
    chunk_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    basket_items = join_on(basket_items, chunk_counts, ["basket"])
    basket_items = basket_items.withColumn(
        "chunk", pmod(xxhash64("item"), col("chunks"))
    )
    return materialize(
        _collect_chunks(basket_items, ["basket", "chunks", "chunk"], row_count)
    )


def _generate_intra_chunk_pairs(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select("items", posexplode("items").alias("index", "item_a"))
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select("item_a", explode(remaining_items).alias("item_b"))


def _generate_cross_chunk_pairs(chunks: DataFrame) -> DataFrame:
    other_chunk_id = explode(sequence(col("chunk") + 1, col("chunks") - 1))
    chunk_pairs = chunks.filter(col("chunk") + 1 < col("chunks")).select(
        "basket", col("items").alias("own_items"), other_chunk_id.alias("chunk")
    )
    # These rows are small but expensive to explode, so AQE must not coalesce their partitions.
    return (
        join_on(chunk_pairs, chunks, ["basket", "chunk"])
        .repartition(get_shuffle_partitions(chunks), "basket", "chunk", "own_items")
        .select("items", explode("own_items").alias("own"))
        .select("own", explode("items").alias("other"))
        .select(
            least("own", "other").alias("item_a"),
            greatest("own", "other").alias("item_b"),
        )
    )


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("pair_count"))
