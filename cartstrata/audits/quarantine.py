"""Quarantine raw lines that violate their schema, for which ingestion silently produces nulls."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    regexp_replace,
    size,
    split,
    when,
)

from cartstrata.functions.text import is_unparseable
from cartstrata.schemas import DOUBLE, INT, LANDING_LINES, LONG, STRING, TableSpec
from cartstrata.sources.delimited import FEEDS, Feed
from cartstrata.sources.lake import Lake
from cartstrata.sources.landing import filter_data_lines, line_content, dispatch_by_feed

log = logging.getLogger(__name__)

QUARANTINE = TableSpec(
    "bronze",
    "quarantined_lines",
    {
        "file_name": STRING,
        "line_no": LONG,
        "feed": STRING,
        "reason": STRING,
        "bad_column": STRING,
        "line_text": STRING,
    },
)

# Match fields that are empty or guaranteed to parse as their type, with too few digits to overflow.
_SIMPLE_NUMBER_PATTERNS = {
    INT: "(?:-?[0-9]{1,9})?",
    LONG: "(?:-?[0-9]{1,18})?",
    DOUBLE: r"(?:-?[0-9]++(?:\.[0-9]++)?)?",
}


class FeedHealth(NamedTuple):
    """Counts of a feed's data lines that pass and fail schema validation."""

    good_lines: int
    failing_lines: int


def rebuild_quarantine(lake: Lake) -> dict[str, FeedHealth]:
    """Overwrite the quarantine table and count each feed's lines in the same pass."""
    feed_counts = [count_if(col("feed") == name).alias(name) for name in FEEDS]
    input_metrics = Observation()
    failure_metrics = Observation()
    lines = filter_data_lines(lake.read(LANDING_LINES)).observe(
        input_metrics, *feed_counts
    )
    lake.table(QUARANTINE).replace(
        find_malformed_lines(lines).observe(failure_metrics, *feed_counts)
    )

    totals = input_metrics.get
    health = {
        name: FeedHealth(totals[name] - count, count)
        for name, count in failure_metrics.get.items()
    }
    for name, counts in health.items():
        log.info("%s: %d good lines, %d quarantined", name, *counts)
    return health


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed data lines with the first failure ``reason`` and leftmost ``bad_column``.

    A regex fast path accepts nearly all lines, so only the remainder is parsed.
    """
    candidates = lines.filter(~dispatch_by_feed(_passes_fast_validation)).withColumn(
        "content", line_content()
    )
    parsed = candidates.withColumns(
        {
            "fields": dispatch_by_feed(_fields),
            "surplus": dispatch_by_feed(_count_extra_fields),
        }
    ).withColumn(
        "bad_column",
        when(col("surplus") == 0, dispatch_by_feed(_first_invalid_numeric_column)),
    )
    reason = (
        when(col("surplus") < 0, "too_few_fields")
        .when(col("surplus") > 0, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    # Use explode instead of a filter: predicate pushdown would duplicate the parser for each field.
    malformed = parsed.withColumn("reason", explode(array_compact(array(reason))))
    return malformed.select(*QUARANTINE.columns)


def _passes_fast_validation(feed: Feed) -> Column:
    type_patterns = {**_SIMPLE_NUMBER_PATTERNS, STRING: f'[^"{feed.separator}]*+'}
    field_patterns = [
        type_patterns[data_type] for data_type in feed.table.fields.values()
    ] + [""] * feed.ends_in_separator
    return col("line_text").rlike(rf"\A{feed.separator.join(field_patterns)}\r?\z")


def _fields(feed: Feed) -> Column:
    """Parse the line as ingestion does, using positional field names shared by all feeds."""
    max_fields = max(other_feed.field_count for other_feed in FEEDS.values())
    return feed.parse(col("content"), [f"f{index}" for index in range(max_fields)])


def _count_extra_fields(feed: Feed) -> Column:
    unquoted = regexp_replace("content", '"[^"]*"', "")
    return size(split(unquoted, feed.separator)) - feed.field_count


def _first_invalid_numeric_column(feed: Feed) -> Column:
    invalid_columns = [
        when(is_unparseable(col("fields")[f"f{index}"], data_type), name)
        for index, (name, data_type) in enumerate(feed.table.fields.items())
        if data_type != STRING
    ]
    return coalesce(*invalid_columns)
