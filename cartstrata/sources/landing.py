"""The landing archive, which stores each raw line as a row with its file name and line number."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    sha2,
    when,
)

from cartstrata.schemas import LANDING_LINES
from cartstrata.sources.delimited import FEEDS, Feed, RawFolder
from cartstrata.sources.files import Folder
from cartstrata.sources.lake import Source
from cartstrata.sources.scratch import create_scratch_folder

LINES_PER_PART = 250_000


def line_content() -> Column:
    """Return ``line_text`` without its trailing carriage return, if any."""
    return regexp_replace("line_text", r"\r\z", "")


def dispatch_by_feed(build_expr: Callable[[Feed], Column | str]) -> Column:
    """Return a column that selects the result of ``build_expr`` for each row's feed."""
    cases = [
        when(col("feed") == name, build_expr(feed)) for name, feed in FEEDS.items()
    ]
    return coalesce(*cases)


def filter_data_lines(landing: DataFrame) -> DataFrame:
    """Keep lines that produce bronze rows, dropping headers, blank lines and unknown feeds."""
    is_blank = col("line_text").rlike(r"\A *+\r?\z")
    return landing.filter(col("feed").isin(*FEEDS) & (col("line_no") != 1) & ~is_blank)


def restore_files(
    landing: DataFrame, raw_dir: str, lines_per_piece: int = LINES_PER_PART
) -> RawFolder:
    """Restore archived lines as raw files in ``raw_dir``, which must not exist yet.

    Each source file becomes a folder of part files, each with a header, so that large files are
    written and read in parallel. The folder is named with a hash because the original file name
    may be too long, empty or reserved. Every feed gets a folder, even if it has no lines.
    """
    landing = landing.withColumn("delivery", sha2("file_name", 256))
    partition_columns = ["feed", "delivery", "piece"]
    text = col("line_text")
    lines = filter_data_lines(landing).withColumn(
        "piece", expr(f"line_no div {lines_per_piece}")
    )
    # Spark's reader skips a line of only tabs or other control characters unless it is quoted.
    text = when(
        text.rlike(r"\A[\x00-\x20]++\z"), concat(lit('"'), line_content(), lit('"'))
    ).otherwise(text)
    header = dispatch_by_feed(lambda feed: feed.separator.join(feed.table.fields))
    headers = (
        lines.select(*partition_columns).distinct().withColumn("line_text", header)
    )
    (
        lines.withColumn("line_text", text)
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, col("line_no").asc_nulls_first())
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(raw_dir)
    )
    deliveries = landing.select("delivery", "file_name").distinct()
    raw_folder = RawFolder(landing.sparkSession, raw_dir, deliveries=deliveries)
    for feed in FEEDS.values():
        Folder(raw_folder.spark, raw_folder.path(feed.table)).create()
    return raw_folder


def restore_to_scratch(source: Source, *feeds: str) -> RawFolder:
    """Restore the given feeds (all by default) to a new raw folder in scratch space."""
    lines = source.read(LANDING_LINES).filter(col("feed").isin(*(feeds or FEEDS)))
    return restore_files(lines, f"{create_scratch_folder(source.spark, 'landing')}/raw")
