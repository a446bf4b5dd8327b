"""A few skewed orders must not inflate the task size for all other orders."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr

from cartstrata.operators import skew
from cartstrata.plans import kpis
from cartstrata.registry import get_all_queries
from cartstrata.schemas import AISLES, DEPARTMENTS, ORDERS, PRIOR_LINES, PRODUCTS
from cartstrata.sources.lake import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    settings,
    query_reference_sql,
    write_input_tables,
)
from tests.test_task_sizes import max_rows_per_task, get_physical_plan, extract_shuffles


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    """Write regular orders, one with many distinct products, and one with many duplicate lines."""
    rng = random.Random(0)
    products = [None, *range(300)]
    lines = [(rng.randrange(-9, 2000), rng.choice(products)) for _ in range(12_000)]
    lines += (
        [(1, i % 40_000) for i in range(100_000)] + [(2, 5)] * 100_000 + [(None, 5)]
    )
    tables = {
        AISLES: [(aisle, f"aisle {aisle}") for aisle in range(8)],
        DEPARTMENTS: [
            (department, f"department {department}") for department in range(3)
        ],
        PRODUCTS: [(i % 290, f"smoked {i}", i % 9, i % 4) for i in range(291)],
        ORDERS: [(i % 2000, i % 300, "prior", i // 300) for i in range(2003)],
        PRIOR_LINES: [(*line, i % 7, i % 2) for i, line in enumerate(lines)],
    }
    return write_input_tables(tmp_path_factory.mktemp("store"), tables)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)


@pytest.fixture
def run_in_small_tasks(spark, store, monkeypatch):
    """Return a query runner that asserts partition counts scale for regular and skewed orders."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name):
        result_df = get_all_queries()[name](spark, store)
        shuffles = extract_shuffles("\n".join([*plans, get_physical_plan(result_df)]))
        assert {keys for keys, num_partitions in shuffles if num_partitions >= 8} >= {
            "order_id",
            "order_id product_id",
        }
        return result_df

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_query


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_aggregate_and_join_preserves_rows_with_skew_on_either_side(
    spark, how, broadcast_up_to
):
    key = expr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 999 END"
    )
    left = spark.range(40_000).select(key.alias("key"), (col("id") % 13).alias("part"))
    right = spark.range(4000).selectExpr(
        "if(id < 950, id % 900, 7) AS key", "hex(id) AS name"
    )
    expected = left.filter("key IS NOT NULL").distinct().join(right, "key", how)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        joined = skew.aggregate_and_join(
            left, lambda df: df.distinct(), right, ["key"], 1000, how, within=["part"]
        )
        assert_rows_equal(joined, expected.collect())
        assert_rows_equal(
            joined.groupBy("key").count(), expected.groupBy("key").count().collect()
        )


def test_hot_key_is_aggregated_across_multiple_tasks(spark):
    left = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "id AS part"
    )
    right = spark.range(5000).toDF("key")
    joined = skew.aggregate_and_join(
        left, lambda df: df.distinct(), right, ["key"], within=["part"]
    )
    assert max_rows_per_task(joined) < 2 * skew.ROWS_PER_TASK
    assert joined.count() == 300_000


def test_shoppers_are_segmented_in_small_tasks(run_in_small_tasks, store):
    result_df = run_in_small_tasks("segment_shoppers").select("user_id", "line_count")
    query = "SELECT user_id, count(*) FROM it WHERE department IS NOT NULL GROUP BY ALL"
    assert_rows_equal(result_df, query_reference_sql(store, "enrich_orders", query))


def test_approx_catalog_reach_is_computed_in_small_tasks(run_in_small_tasks, store):
    rows = (
        run_in_small_tasks("approx_catalog_reach")
        .filter("depth = 2")
        .drop("depth")
        .collect()
    )
    count_exprs = "count(*), count(DISTINCT order_id), count(DISTINCT user_id)"
    query = f"SELECT department, aisle, {count_exprs} FROM it GROUP BY ALL"
    exact_counts = {
        row[:3]: row[3:] for row in query_reference_sql(store, "enrich_orders", query)
    }
    assert_rows_equal([row[:3] for row in rows], exact_counts)
    assert all(
        row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2) for row in rows
    )


def test_lines_are_aggregated_once_with_catalog_too_large_to_broadcast(
    spark, run_in_small_tasks, store, monkeypatch
):
    monkeypatch.setattr(kpis, "fits_broadcast", lambda catalog: False)
    assert "order_id" not in get_physical_plan(
        kpis.aggregate_product_reorders(Extract(spark, store))
    )
    name = "top_products_per_aisle"
    assert_matches_sql(run_in_small_tasks(name), name, store)


@pytest.mark.parametrize(
    "name",
    [
        "top_products_per_aisle",
        "report_aisle_treemap",
        "report_product_search",
        "report_top_reorder",
        "report_volume_vs_reorder",
        "basket_size_distribution",
    ],
)
def test_lines_are_counted_exactly_in_small_tasks(run_in_small_tasks, store, name):
    assert_matches_sql(run_in_small_tasks(name), name, store)


@pytest.mark.parametrize("name", ["report_aisle_treemap", "report_volume_vs_reorder"])
def test_global_report_aggregate_does_not_rescan_lines(spark, store, name):
    assert "order_id" not in get_physical_plan(get_all_queries()[name](spark, store))
