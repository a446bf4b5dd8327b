"""Transform the bronze basket tables into the denormalized silver table of enriched order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftleft, shiftright, when

from cartstrata.operators.footprint import BatchScope
from cartstrata.operators.joins import (
    fits_broadcast,
    join_on,
    filter_not_null,
    split_left_join,
)
from cartstrata.operators.layout import TASK_COLUMN, PartitionLayout
from cartstrata.operators.skew import (
    skew_aware_left_join,
    repartition_unless_skewed,
    lookup_join,
    aggregate_and_join,
    get_shuffle_partitions,
)
from cartstrata.schemas import (
    AISLES,
    DEPARTMENTS,
    ENRICHED_ORDERS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
)
from cartstrata.sources.lake import Source, is_materialized

LINE_KEY = ("order_id", "product_id")
HEADER_COLUMNS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
)
NAME_COLUMNS = ("product_name", "aisle", "department")
# Ranges of 2^8 order ids are co-located so they can be counted with a bitmap of four longs.
RUN_BITS = 8

_INT_OFFSET = 2**31

# Ranges of 2^20 order ids share a partition, so a batch of recent orders touches few partitions.
# Block numbers wrap around, which bounds the partition count for any id distribution.
_BLOCK_BITS = 20
_BLOCKS = 4096
# Up to this many tasks may each write a file per block; above that, rebalance by block first.
_FEW_TASKS = 16


def first_lines(
    lines: DataFrame, key: Sequence[str] = LINE_KEY, **aggregates: Column
) -> DataFrame:
    """Deduplicate lines by ``key``, keeping the lowest cart position, then flag, with nulls last.

    Position and reorder flag are packed into one long, so the minimum runs as a hash aggregate that
    removes duplicates before the shuffle. A struct minimum or a window would sort all lines twice.
    Extra ``aggregates`` are computed over all lines for each key and included as output columns.
    """
    position = col("add_to_cart_order")
    flag = col("reordered")
    packed = shiftleft(position.cast("long"), 32).bitwiseOR(
        flag.cast("long") + _INT_OFFSET
    )
    aggregated_df = lines.groupBy(*key).agg(
        F.min(position).alias("add_to_cart_order"),
        F.min(packed).alias("packed"),
        F.min(when(position.isNull(), flag)).alias("unplaced_flag"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    unpacked_flag = (col("packed").bitwiseAND(2**32 - 1) - _INT_OFFSET).cast("int")
    selected_flag = when(position.isNull(), col("unplaced_flag")).when(
        shiftright("packed", 32) == position, unpacked_flag
    )
    return aggregated_df.select(
        *key, position, selected_flag.alias("reordered"), *aggregates
    )


def basket_contents(lines: DataFrame) -> DataFrame:
    """Return distinct order-product pairs, including those with no header or catalog match."""
    return filter_not_null(lines, *LINE_KEY).select(*LINE_KEY).distinct()


def enrich_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Left join aisle and department names to products with a non-null id.

    Joining the names to products rather than order lines avoids two joins on the largest table.
    """
    catalog = filter_not_null(products, "product_id")
    catalog = join_on(catalog, aisles.select(*AISLES.fields), ["aisle_id"], "left")
    catalog = join_on(
        catalog, departments.select(*DEPARTMENTS.fields), ["department_id"], "left"
    )
    return catalog.select("product_id", *NAME_COLUMNS)


def join_order_headers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate lines and inner join them to all matching order headers."""
    headers = orders.select(*HEADER_COLUMNS)
    return aggregate_and_join(
        lines, first_lines, headers, ["order_id"], within=["product_id"]
    )


def join_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join lines to all matching catalog rows; unmatched products get null names."""
    return lookup_join(lines, catalog, ["product_id"])


def enrich_lines(
    lines: DataFrame, orders: DataFrame, catalog: DataFrame, by_order: bool = False
) -> DataFrame:
    """Build the silver order lines. Duplicate order or product ids fan out the matching lines.

    With ``by_order``, the result is partitioned by order as in ``repartition_unless_skewed``. This
    adds a shuffle only if the catalog is too large to broadcast.
    """
    with_headers_df = join_order_headers(lines, orders)
    if fits_broadcast(catalog):
        enriched_df = with_headers_df.join(broadcast(catalog), "product_id", "left")
    else:
        enriched_df = skew_aware_left_join(
            with_headers_df, catalog, ["product_id"], like=lines
        )
        if by_order:
            enriched_df = repartition_unless_skewed(
                enriched_df, "order_id", like=filter_not_null(lines, "order_id")
            )
    return enriched_df.select(*ENRICHED_ORDERS.columns)


def load_enriched_catalog(source: Source) -> DataFrame:
    """Apply ``enrich_products`` to the bronze tables of a lake or extract."""
    return enrich_products(
        source.read(PRODUCTS), source.read(AISLES), source.read(DEPARTMENTS)
    )


def load_enriched_lines(source: Source, by_order: bool = False) -> DataFrame:
    """Read the silver lines if materialized in ``source``, otherwise compute them from bronze.

    Set ``by_order`` so that grouping by order runs in small tasks without another shuffle.
    """
    if is_materialized(source, ENRICHED_ORDERS):
        silver_df = source.read(ENRICHED_ORDERS)
        return (
            repartition_unless_skewed(silver_df, "order_id") if by_order else silver_df
        )
    return enrich_lines(
        source.read(PRIOR_LINES),
        source.read(ORDERS),
        load_enriched_catalog(source),
        by_order,
    )


def lines_to_store(source: Source) -> DataFrame:
    """Build the silver lines with internal columns, including pending lines with no header yet."""
    lines = source.read(PRIOR_LINES)
    return silver_rows(
        lines, source.read(ORDERS), load_enriched_catalog(source), like=lines
    )


def silver_rows(
    lines: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    like: DataFrame,
    **aggregates: Column
) -> DataFrame:
    """Deduplicate lines, left join headers and catalog names, and partition for the silver write.

    Sizes are estimated from ``like``, which must cover all ids in ``lines`` and be cheap to read.
    Including the block in the join key leaves rows sorted by block, avoiding a sort on write.
    """
    lines, headers, like = (
        add_order_block(filter_not_null(df, "order_id"))
        for df in (lines, select_flagged_headers(orders), like)
    )
    join_keys = ["order_block", "order_id"]
    layout = PartitionLayout(
        like.select(join_keys).union(headers.select(join_keys)),
        "order_block",
        ["order_id"],
    )
    if layout.has_large_key:
        deduplicated_df = first_lines(lines, [*join_keys, "product_id"], **aggregates)
        joined_df = split_left_join(deduplicated_df, headers, join_keys)
        if get_shuffle_partitions(joined_df) > _FEW_TASKS:
            joined_df = joined_df.hint("rebalance", "order_block")
    else:
        id_range = shiftright("order_id", RUN_BITS)
        deduplicated_df = first_lines(
            layout.deal(lines, id_range),
            [*join_keys, TASK_COLUMN, "product_id"],
            **aggregates,
        )
        joined_df = deduplicated_df.join(
            layout.deal(headers, id_range), [*join_keys, TASK_COLUMN], "left"
        ).drop(TASK_COLUMN)
    return join_catalog_for_matched_lines(joined_df, catalog)


def select_flagged_headers(orders: DataFrame) -> DataFrame:
    """Select the header columns plus ``has_header``, null for unmatched lines after a left join."""
    return orders.select(*HEADER_COLUMNS, lit(True).alias("has_header"))


def join_catalog_for_matched_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the catalog to lines with a header; pending lines get null names and do not fan out."""
    keyed_df = lines.withColumn(
        "released_id", when(col("has_header"), col("product_id"))
    )
    catalog = catalog.withColumnRenamed("product_id", "released_id")
    return lookup_join(keyed_df, catalog, ["released_id"]).drop("released_id")


def add_order_block(rows: DataFrame) -> DataFrame:
    """Add ``order_block``, the silver table's partition column, derived from the order id."""
    block = pmod(shiftright("order_id", _BLOCK_BITS), lit(_BLOCKS))
    return rows.withColumn("order_block", block.cast("int"))


def get_order_scope(rows: DataFrame) -> BatchScope:
    """Return the order blocks and order ids referenced by ``rows``."""
    order_ids_df = add_order_block(filter_not_null(rows, "order_id").select("order_id"))
    return BatchScope(order_ids_df, "order_block", ["order_id"], ranged="order_id")
