"""Test physical plans with automatic broadcast joins disabled and with skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64
from cartstrata.operators.footprint import BatchScope
from cartstrata.operators.joins import join_on
from cartstrata.operators.skew import (
    skew_aware_left_join,
    repartition_unless_skewed,
    find_large_groups,
    lookup_join,
    aggregate_and_join,
)
from cartstrata.plans import baskets, kpis
from cartstrata.plans.sales import load_clean_sales
from cartstrata.reports.browse import filter_rows
from cartstrata.reports.queries import profile_categoricals
from cartstrata.schemas import BASKET_TABLES, ENRICHED_ORDERS, ORDERS, PRIOR_LINES
from cartstrata.sources.lake import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_dataframe,
    settings,
)


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return (
        spark.range(60_000, numPartitions=4)
        .select(key, xxhash64("id"))
        .toDF("key", "x")
    )


def extract_shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\),", plan)
    return [set(re.findall(r"(?:_right_)?([a-z_]+)#", key)) for key in keys]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_on_matches_native_join(spark, how):
    left = create_dataframe(
        spark, "key int, a int", [(1, 1), (1, 2), (2, 3), (None, 4)]
    )
    right = create_dataframe(
        spark, "key int, b int", [(1, 5), (1, 5), (3, 6), (None, 7)]
    )
    assert_rows_equal(
        join_on(left, right, ["key"], how), left.join(right, "key", how).collect()
    )


def test_skew_join_applies_between_aggregations_on_join_key(lopsided):
    key_counts = lopsided.groupBy("key").count()
    joined = (
        join_on(lopsided, key_counts, ["key"])
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined)


def test_find_large_groups_returns_only_hot_key(lopsided):
    large_groups = find_large_groups(lopsided, ["key"], large_from=2000)
    assert dict(large_groups.collect()) == {0: pytest.approx(30_000, rel=0.2)}


def test_repartition_is_skipped_for_hot_key(lopsided):
    assert (
        extract_shuffle_keys(
            get_executed_plan(
                repartition_unless_skewed(lopsided, "key", large_from=2000)
            )
        )
        == []
    )


def test_aggregate_and_join_splits_hot_key_without_changing_results(spark, lopsided):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    skew_join_df, regular_join_df = (
        aggregate_and_join(
            lopsided, lambda df: df.distinct(), lookup_df, ["key"], skew_threshold
        )
        for skew_threshold in (2000, 10**7)
    )
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_rows_equal(skew_join_df, regular_join_df.collect())


def test_left_join_splits_hot_key_on_right_side(spark, lopsided):
    left = spark.range(-5, 900).toDF("key")
    joined = skew_aware_left_join(left, lopsided, ["key"], large_from=2000)
    assert "skew=true" in get_executed_plan(joined)
    assert_rows_equal(joined, left.join(lopsided, "key", "left").collect())


def test_profile_categoricals_reads_only_candidate_columns(spark, small_data):
    plan = get_executed_plan(profile_categoricals(spark, small_data))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r":(\w+)", ",".join(read_schemas))) == {"string", "int"}


def test_unskewed_header_join_shuffles_each_side_once(spark, small_data):
    data = Extract(spark, small_data)
    lines = baskets.join_order_headers(data.read(PRIOR_LINES), data.read(ORDERS))
    assert extract_shuffle_keys(get_executed_plan(lines)) == [
        {"order_id"},
        {"order_id"},
    ]


@pytest.mark.parametrize("max_bytes, broadcasts", [(10**6, True), (1000, False)])
def test_catalog_is_broadcast_only_when_small(spark, small_data, max_bytes, broadcasts):
    data = Extract(spark, small_data)
    lines = baskets.join_order_headers(data.read(PRIOR_LINES), data.read(ORDERS))
    enriched = lookup_join(
        lines, baskets.load_enriched_catalog(data), ["product_id"], max_bytes
    )
    enriched = enriched.select(*ENRICHED_ORDERS.columns)
    assert ("Broadcast" in get_executed_plan(enriched)) == broadcasts
    assert_matches_sql(enriched, "enrich_orders", small_data)


def test_enrichment_avoids_python_udfs_and_prunes_columns(spark, small_data):
    plan = get_executed_plan(baskets.load_enriched_lines(Extract(spark, small_data)))
    assert not re.search("Cartesian|NestedLoop|Python|ingestion_date|days_since", plan)


def test_sales_plan_pushes_down_filters_and_shuffles_once_before_aggregation(
    spark, small_data
):
    plan = get_executed_plan(
        kpis.sales_by_category(load_clean_sales(Extract(spark, small_data)))
    )
    assert "PushedFilters: [IsNotNull(price), IsNotNull(units_sold)]" in plan
    assert list(map(len, extract_shuffle_keys(plan))) == [1, 7]


def test_eval_set_filter_prunes_partitions(messy_lake, tmp_path):
    orders = messy_lake.table(ORDERS).create()
    expected = orders.read().filter("eval_set = 'train'").collect()
    # Corrupt the files outside the target partition so the query fails if it reads any of them.
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "eval_set=train":
            file.write_bytes(b"not parquet")
    assert_rows_equal(filter_rows(orders.read(), {"eval_set": "train"}), expected)


@pytest.mark.parametrize("broadcast_keys, broadcasts", [(3, True), (2, False)])
def test_batch_keys_are_broadcast_only_for_small_batches(
    spark, broadcast_keys, broadcasts
):
    schema = "part int, key string"
    batch_df = create_dataframe(
        spark, schema, [(1, "a"), (1, "a"), (None, None), (3, "new")]
    )
    existing_df = create_dataframe(
        spark, schema, [(1, "a"), (1, "b"), (2, "c"), (None, None), (None, "d")]
    )
    affected_df = BatchScope(batch_df, "part", ["key"], broadcast_keys).affected(
        existing_df
    )
    assert ("Broadcast" in get_executed_plan(affected_df)) == broadcasts
    assert_rows_equal(affected_df, [(1, "a"), (None, None)])
