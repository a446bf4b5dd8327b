"""Stream order files from the raw folder into the bronze layer."""

from pyspark.sql.streaming import StreamingQuery

from cartstrata.jobs.ingest import add_ingestion_timestamp
from cartstrata.schemas import ORDERS, STRING, TableSpec
from cartstrata.sources.delimited import RawFolder
from cartstrata.sources.lake import Lake
from cartstrata.streaming import runner

LANDED_ORDERS = TableSpec(
    "bronze",
    "landed_orders",
    {"file_name": STRING, **ORDERS.columns},
    partition_by="eval_set",
)


def start_order_ingest(
    lake: Lake,
    raw_folder: RawFolder,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new order file exactly once, adding the file name and ingestion timestamp."""
    orders = add_ingestion_timestamp(raw_folder.watch(ORDERS, files_per_batch))
    table = lake.table(LANDED_ORDERS)
    return runner.start(
        orders, lake, "order-ingest", runner.once(table, table.append), every
    )
