"""Apply a stream of order edits, handling late and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cartstrata.jobs.editing import as_loaded, record_edits, stamp_made_rows
from cartstrata.jobs.live import catch_up
from cartstrata.operators.edits import mark_keyed_edits
from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.plans.baskets import add_order_block, get_order_scope
from cartstrata.schemas import ORDER_EDITS, ORDERS
from cartstrata.sources.lake import Lake
from cartstrata.sources.table import MERGE_ACTION, DELETE, UPDATE
from cartstrata.streaming import runner


def start_order_edits(
    lake: Lake, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of edits into orders in one commit, writing only affected orders.

    Each affected order is recomputed from its full edit log, so an out-of-order edit cannot
    overwrite a newer row or restore a deleted order. Silver and golden tables are then updated.
    """
    orders = lake.table(ORDERS).create()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.require_no_refresh()
        order_ids = filter_not_null(batch_df, "order_id").select("order_id").distinct()
        scope = get_order_scope(order_ids)

        def filter_affected_orders(df: DataFrame) -> DataFrame:
            candidates = scope.candidates(add_order_block(df)).drop("order_block")
            return join_on(candidates, order_ids, ["order_id"], "semi")

        edit_log = record_edits(lake, ORDER_EDITS, batch_df).stored(
            narrow=filter_affected_orders
        )
        original_df = as_loaded(orders.stored(narrow=filter_affected_orders))
        edited_df = stamp_made_rows(mark_keyed_edits(original_df, edit_log, "order_id"))
        changes = [
            edited_df.withColumn(MERGE_ACTION, lit(UPDATE)),
            order_ids.withColumn(MERGE_ACTION, lit(DELETE)),
        ]
        orders.merge(union_all(changes))
        catch_up(lake, sources=[ORDERS])

    return runner.start(edits, lake, "order-edits-stream", process_batch, every)
