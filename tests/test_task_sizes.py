"""Test that task count, not task size, grows with the input and full-table shuffles are minimal."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from cartstrata.mining.substitutes import switches
from cartstrata.operators import skew
from cartstrata.plans import baskets, kpis, sales
from cartstrata.registry import get_all_queries
from cartstrata.schemas import (
    AISLES,
    DEPARTMENTS,
    ENRICHED_ORDERS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
)
from cartstrata.sources import table
from cartstrata.sources.lake import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    settings,
    write_input_tables,
)

# Keys of the shuffles whose partition count must scale with the number of order lines.
EXPECTED_SHUFFLE_KEYS = {
    "report_orders_by_department": ["order_id"],
    "report_executive_totals": ["order_id"],
    "department_order_overlap": ["order_id", "basket"],
    "report_catalog_tree": ["order_id"],
    "segment_shoppers": ["order_id"],
    "approx_catalog_reach": ["order_id"],
    "top_products_per_aisle": ["order_id"],
    "report_aisle_treemap": ["order_id"],
    "shopper_profiles": ["order_id", "user_id product_id", "user_id department"],
    "judge_substitute_offers": ["order_id", "user_id aisle_id"],
    "predict_next_order_reorders": ["order_id", "user_id product_id"],
    "report_product_search": ["order_id"],
    "report_top_reorder": ["order_id"],
    "report_volume_vs_reorder": ["order_id"],
    "frequent_product_sets": ["order_id", "family parent"],
    "basket_size_distribution": ["order_id"],
}


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    """Write 24,000 lines with duplicates, nulls, unknown products and a duplicate catalog key."""
    rng = random.Random(0)
    products = [None, *range(300)]
    tables = {
        AISLES: [(aisle, f"aisle {aisle}") for aisle in range(8)],
        DEPARTMENTS: [
            (department, f"department {department}") for department in range(3)
        ],
        PRODUCTS: [(i % 290, f"smoked {i}", i % 9, i % 4) for i in range(291)],
        ORDERS: [
            (i, i % 400, "prior" if i < 5600 else "test", i // 400) for i in range(6000)
        ],
        PRIOR_LINES: [
            (rng.randrange(-9, 5600), rng.choice(products), i % 7, i % 2)
            for i in range(24_000)
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("store"), tables)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def run(spark, store, monkeypatch):
    """Provide a query runner that returns the result and all plans, including those of writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name):
        result_df = get_all_queries()[name](spark, store)
        return result_df, "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_query


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffles(plan: str) -> list[tuple[str, int]]:
    """Return the keys and partition count of each shuffle in the plan."""
    matches = re.findall(
        r"Exchange (?:hash|shufflepartitionid)\w+\((.*), (\d+)\),", plan
    )
    column_pattern = r"(?:_right_)?([a-z_]+)#"
    return [
        (" ".join(dict.fromkeys(re.findall(column_pattern, keys))), int(n))
        for keys, n in matches
    ]


def max_rows_per_task(df) -> int:
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count")).first()[0]


def test_orders_are_counted_in_small_tasks_with_catalog_too_large_to_broadcast(
    run, store, monkeypatch
):
    monkeypatch.setattr(baskets, "fits_broadcast", lambda catalog: False)
    result_df, plan = run("report_orders_by_department")
    partition_counts = [n for keys, n in extract_shuffles(plan) if "order_id" in keys]
    assert min(partition_counts) > skew.get_shuffle_partitions(result_df)
    assert_matches_sql(result_df, "report_orders_by_department", store)


def test_large_left_join_splits_hot_and_null_keys_across_small_tasks(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END").alias("key")
    left = spark.range(30_000).select("id", key)
    right = spark.range(950).select(
        (col("id") % 900).alias("key"), F.hex("id").alias("name")
    )
    joined = skew.skew_aware_left_join(left, right, ["key"], large_from=200)
    assert max_rows_per_task(joined) < 9000
    assert_rows_equal(
        joined, left.join(right, "key", "left").select(joined.columns).collect()
    )


@pytest.mark.parametrize(
    "name", ["report_orders_by_department", "report_executive_totals"]
)
def test_distinct_order_count_reuses_order_id_partitioning(run, name):
    _, plan = run(name)
    assert {keys for keys, _ in extract_shuffles(plan) if "order_id" in keys} == {
        "order_id"
    }
    assert "Expand" not in plan


def test_silver_lines_and_headers_are_shuffled_once_regardless_of_partition_count(
    spark, store
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        silver_lines = baskets.lines_to_store(Extract(spark, store))
        shuffle_keys = [
            keys for keys, _ in extract_shuffles(get_physical_plan(silver_lines))
        ]
        assert max_rows_per_task(silver_lines) < 12_000
    assert [
        keys for keys in shuffle_keys if keys not in ("aisle_id", "department_id")
    ] == ["_task"] * 2


def test_catalog_tree_sorts_order_lines_in_small_tasks(run):
    result_df, plan = run("report_catalog_tree")
    partition_counts = [n for keys, n in extract_shuffles(plan) if keys == "order_id"]
    assert min(partition_counts) > skew.get_shuffle_partitions(result_df)


def test_silver_sales_are_shuffled_once(spark, store):
    assert (
        len(
            extract_shuffles(
                get_physical_plan(sales.sales_to_store(Extract(spark, store)))
            )
        )
        == 1
    )


def test_orders_by_aisle_is_exact_for_any_ids_without_expand(spark):
    order_ids = [None, -(2**63), 2**63 - 1, 2**32, 2**40, *range(-300, 300)]
    lines = [
        (order_id, product_id, None, "a", "d")
        for order_id in order_ids
        for product_id in (1, 2, None)
    ]
    lines += [(order_id, None, None, None, "d") for order_id in (63, 63, 64, 255, 256)]
    lines += [(None, 1, None, None, None)]
    counts = kpis.orders_by_aisle(create_dataframe(spark, ENRICHED_ORDERS, lines))
    assert "Expand" not in get_physical_plan(counts)
    assert_rows_equal(
        counts, [("d", "a", 1210, 604, 2), ("d", None, 0, 4, 0), (None, None, 1, 0, 1)]
    )


def test_switches_shuffle_once_and_match_chunked_history_results(spark):
    rng = random.Random(0)
    rows = {(rng.randrange(12), rng.randrange(9), rng.randrange(8)) for _ in range(500)}
    schema = "product_id long, user_id long, order_number int, aisle_id long"
    purchases = create_dataframe(spark, schema, [(*row, row[0] % 2) for row in rows])
    unchunked_df = switches(purchases)
    assert [keys for keys, _ in extract_shuffles(get_physical_plan(unchunked_df))] == [
        "user_id aisle_id"
    ]
    expected = unchunked_df.collect()
    assert len(expected) > 50
    for skew_threshold in (1, 21):
        assert_rows_equal(switches(purchases, skew_threshold), expected)


def test_product_offers_are_merged_and_ranked_after_one_shuffle(run):
    _, plan = run("find_substitute_products")
    assert "product_id substitute_id aisle_id" not in dict(extract_shuffles(plan))


@pytest.mark.parametrize("name", ["report_top_reorder", "top_products_per_aisle"])
def test_aggregates_join_product_names_without_broadcasting_catalog(run, store, name):
    result_df, plan = run(name)
    assert "BroadcastExchange" not in plan
    assert_matches_sql(result_df, name, store)
