"""Stream-stream interval join of basket lines to order headers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from cartstrata.functions.dates import as_utc_instant, timestamp_ntz_literal
from cartstrata.operators.joins import join_on, union_all
from cartstrata.schemas import BOOLEAN, INT, LOADED_AT, LONG, TIME, TableSpec
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize
from cartstrata.sources.table import CommitMetadata
from cartstrata.streaming import runner
from cartstrata.streaming.salting import LEFT_SALT, RIGHT_SALT, RIGHT_SALTS, Salting

MATCHED_LINES = TableSpec(
    "silver",
    "matched_lines",
    {
        "order_id": LONG,
        "product_id": LONG,
        "add_to_cart_order": INT,
        "line_ingested_at": TIME,
        "matched": BOOLEAN,
        "user_id": LONG,
        "order_ingested_at": TIME,
    },
)

END_OF_TIME = datetime(9999, 12, 31)

# Spark drops rows from 1970-01-01 or earlier as late, so shift event time forward by 2000 years.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def create_heartbeat(
    spark: SparkSession, delivered_until: datetime = END_OF_TIME
) -> DataFrame:
    """Create a heartbeat row marking both streams as complete up to ``delivered_until``."""
    return spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(delivered_until).alias(LOADED_AT)
    )


def start_matching(
    lake: Lake,
    lines: DataFrame,
    orders: DataFrame,
    heartbeats: DataFrame,
    within_hours: int = 48,
    watermark_delay: str = "1 minute",
    salting: Salting = Salting(),
    every: str | None = None,
) -> StreamingQuery:
    """Join each line to its order headers ingested within ``within_hours`` and append the result.

    Both streams must arrive in ``ingestion_date`` order, to within ``watermark_delay``. Rows stay
    in state until the watermark rules out further matches; lines with no match are then appended
    as unmatched. ``heartbeats`` advance the watermark while a stream is idle or has ended.
    """
    lines = lines.select("order_id", "product_id", "add_to_cart_order", LOADED_AT)
    orders = orders.select("order_id", "user_id", LOADED_AT)
    salted_lines = _apply_watermark(
        salting.left(lines, "order_id"), heartbeats, watermark_delay
    ).alias("line")
    salted_orders = _apply_watermark(
        salting.right(orders, "order_id"), heartbeats, watermark_delay
    ).alias("header")
    join_condition = expr(f"""line.order_id IS NOT NULL
        AND line.order_id = header.order_id
        AND line.{LEFT_SALT} = header.{LEFT_SALT} AND line.{RIGHT_SALT} = header.{RIGHT_SALT}
        AND header.instant >= line.instant - INTERVAL {within_hours} HOURS
        AND header.instant <= line.instant + INTERVAL {within_hours} HOURS""")
    joined_df = salted_lines.join(salted_orders, join_condition, "left").select(
        "line.order_id",
        "product_id",
        "add_to_cart_order",
        col(f"line.{LOADED_AT}").alias("line_ingested_at"),
        col(f"header.{LOADED_AT}").isNotNull().alias("matched"),
        "user_id",
        col(f"header.{LOADED_AT}").alias("order_ingested_at"),
        f"line.{LEFT_SALT}",
        f"line.{RIGHT_SALT}",
        RIGHT_SALTS,
    )
    table = lake.table(MATCHED_LINES)

    def append_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        # Drop heartbeats here: in the stream, the optimizer would push this below the watermark.
        df = batch_df.filter(col(LEFT_SALT) >= 0)
        if salting.hot is not None:
            df = _deduplicate_unmatched(materialize(df))
        table.append(df.select(*MATCHED_LINES.columns), notes)

    return runner.start(
        joined_df, lake, "line-matching", runner.once(table, append_batch), every
    )


def _deduplicate_unmatched(joined_df: DataFrame) -> DataFrame:
    """Keep all matches, and one unmatched row per line if none of its salted replicas matched.

    Replicas share an event time, so unmatched ones are emitted in the same micro-batch.
    """
    line_key = ["order_id", "product_id", "add_to_cart_order", "line_ingested_at"]
    is_resolved = col("matched") | (col(RIGHT_SALTS) == 1)
    miss_counts = (
        joined_df.filter(~is_resolved)
        .groupBy(*line_key, RIGHT_SALTS)
        .agg(count_distinct(RIGHT_SALT))
    )
    unmatched_keys = miss_counts.filter(col(RIGHT_SALTS) == miss_counts[-1]).select(
        line_key
    )
    first_replicas = joined_df.filter(~is_resolved & (col(RIGHT_SALT) == 0))
    unmatched_df = join_on(
        first_replicas, unmatched_keys, line_key, "semi", match_nulls=True
    )
    return joined_df.filter(is_resolved).union(unmatched_df)


def _apply_watermark(
    df: DataFrame, heartbeats: DataFrame, watermark_delay: str
) -> DataFrame:
    """Add heartbeats and set the watermark. Heartbeats use salt -1, so they never match data."""
    salts = dict.fromkeys((LEFT_SALT, RIGHT_SALT), lit(-1))
    salted_heartbeats = heartbeats.withColumns({"order_id": lit(0).cast(LONG), **salts})
    event_time = as_utc_instant(col(LOADED_AT) + lit(_EVENT_TIME_OFFSET))
    combined_df = union_all([df, salted_heartbeats])
    # Keep columns nullable so the state schema is the same regardless of which input is empty.
    numeric_cols = {"order_id", LEFT_SALT, RIGHT_SALT, RIGHT_SALTS} & set(
        combined_df.columns
    )
    nullable_cols = {
        name: when(col(LOADED_AT).isNotNull(), col(name)) for name in numeric_cols
    }
    return combined_df.withColumns(
        {**nullable_cols, "instant": event_time}
    ).withWatermark("instant", watermark_delay)
