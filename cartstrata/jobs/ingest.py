"""Ingest raw files into bronze tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp

from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.schemas import LOADED_AT, TableSpec
from cartstrata.sources.delimited import RawFolder
from cartstrata.sources.lake import Lake


def add_ingestion_timestamp(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp, which is the same for all rows in a write."""
    return df.withColumn(LOADED_AT, localtimestamp())


def ingest_table(lake: Lake, raw_folder: RawFolder, table: TableSpec) -> int:
    """Overwrite a bronze table from its raw feed and return the number of rows written."""
    return (
        lake.table(table)
        .replace(add_ingestion_timestamp(raw_folder.read(table)))
        .rows_written
    )


def ingest_tables(
    lake: Lake, raw_folder: RawFolder, tables: Sequence[TableSpec]
) -> dict[str, int]:
    """Ingest feeds in parallel and return the rows written by table name."""
    counts = run_in_parallel(
        lake.spark, tables, lambda table: ingest_table(lake, raw_folder, table)
    )
    return {table.name: count for table, count in zip(tables, counts, strict=True)}
