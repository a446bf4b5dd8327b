"""Streams must process each row exactly once when they crash around a commit and restart."""

import pytest
from pyspark.sql.functions import col, lit

from cartstrata import RawFolder, cli, schemas
from cartstrata.streaming import ingest
from cartstrata.streaming.salting import LEFT_SALT, RIGHT_SALT, Salting
from tests.support import assert_rows_equal, create_dataframe, run_with_crashes


def test_each_order_file_is_ingested_once(spark, lake, tmp_path):
    folder = tmp_path / "raw" / "feed=basket_orders"
    folder.mkdir(parents=True)
    raw = RawFolder(spark, str(folder.parent))
    for name in ("monday.csv", "late friday+1.csv"):
        (folder / name).write_text("header\n1;7;prior\n1;7;prior\n")
        run_with_crashes(
            lambda: ingest.start_order_ingest(lake, raw).awaitTermination()
        )
    landed = lake.read(ingest.LANDED_ORDERS).select("file_name", "order_id", "eval_set")
    assert_rows_equal(
        landed, [("monday.csv", 1, "prior"), ("late friday+1.csv", 1, "prior")] * 2
    )


def test_salting_distributes_many_hot_keys_on_both_sides_and_preserves_matches(spark):
    def create_keyed_df(num_rows, num_keys):
        return spark.range(num_rows).select((col("id") % num_keys).alias("key"))

    lines = create_keyed_df(1100 * 60, 1100).union(
        create_keyed_df(500, 1).select(lit(None))
    )
    headers = create_keyed_df(1100, 1100).union(create_keyed_df(600, 1))
    salting = Salting.fitted_to(lines, headers, "key", large_from=10)
    left = salting.left(lines, "key")
    right = salting.right(headers, "key")

    join_keys = ["key", LEFT_SALT, RIGHT_SALT]
    assert all(
        df.groupBy(join_keys).count().filter("count >= 30").isEmpty()
        for df in (left, right)
    )
    match_counts = left.join(right, join_keys).groupBy("key").count()
    assert_rows_equal(
        match_counts, lines.join(headers, "key").groupBy("key").count().collect()
    )


def test_cli_stream_processes_inbox_backlog(spark, lake, tmp_path):
    inbox = str(tmp_path / "inbox")
    sale = ("05-01-2024", "Toys", 2.5, 10.0, "Guest", 0.0, 2)
    create_dataframe(spark, schemas.SHOP_SALES, [sale, sale]).write.parquet(inbox)
    cli.main(["stream", "sales", "--lake", lake.root, "--inbox", inbox])
    assert_rows_equal(lake.read(schemas.SALES_KPI), [("Toys", 4.5, 2, 2.5)])
