"""Test sketches against exact counts, regressions against NumPy, and profiles against plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartstrata.analytics import queries as analytics
from cartstrata.analytics.sketches import find_heavy_hitter_products
from cartstrata.operators import profiling
from cartstrata.operators.regression import fit_least_squares
from cartstrata.reports import queries as reports
from cartstrata.reports.browse import browse
from cartstrata.schemas import BRONZE_TABLES, DOUBLE, INT, LONG
from cartstrata.sources.queries import unparseable_feed_numbers
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    query_reference_sql,
)


@pytest.fixture(params=["medium_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, relative_tolerance):
    return abs(estimate - exact) <= (max(relative_tolerance * exact, 2) if exact else 0)


def compute_exact_profile(data_dir):
    connection = connect_duckdb(data_dir)
    return {
        (spec.name, column, data_type.simpleString()): connection.sql(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {spec.name}"
        ).fetchall()[0]
        for spec in BRONZE_TABLES
        for column, data_type in spec.columns.items()
    }


def test_approx_reach_is_within_five_percent_at_every_rollup_level(spark, data):
    exact = query_reference_sql(
        data,
        "enrich_orders",
        """SELECT 2 - grouping(department) - grouping(aisle), department, aisle,
            count(*), count(DISTINCT order_id), count(DISTINCT user_id)
        FROM it GROUP BY ROLLUP (department, aisle)""",
    )
    actual = {
        row[:4]: row[4:]
        for row in analytics.approx_catalog_reach(spark, data).collect()
    }
    assert actual.keys() == {row[:4] for row in exact}
    for row in exact:
        assert all(
            is_close(*pair, 0.05) for pair in zip(actual[row[:4]], row[4:], strict=True)
        )


def test_approx_cardinalities_are_within_ten_percent(spark, data):
    actual = {
        row[:2]: row[2:]
        for row in reports.approx_column_cardinality(spark, data).collect()
    }
    exact = compute_exact_profile(data)
    assert len(actual) == len(exact)
    for (table, column, _), (row_count, null_count, distinct_count) in exact.items():
        assert actual[table, column][:2] == (row_count, null_count)
        assert is_close(actual[table, column][2], distinct_count, 0.1)


def test_categorical_columns_are_counted_exactly(spark, data):
    expected = [
        (*column, *counts)
        for column, counts in compute_exact_profile(data).items()
        if column[2] in ("string", "int") and 1 <= counts[2] <= 500
    ]
    assert_rows_equal(reports.profile_categoricals(spark, data), expected)


def test_approx_percentiles_are_within_rank_error_bound(spark, data):
    exact = query_reference_sql(
        data,
        "clean_sales",
        """SELECT product_category, measure, list(amount ORDER BY amount)
        FROM it UNPIVOT (amount FOR measure IN (price, revenue)) GROUP BY ALL""",
    )
    groups = {(category, measure): values for category, measure, values in exact}
    actual = analytics.approx_sales_quantiles(spark, data).collect()
    assert len(actual) == 6 * len(groups)
    for category, measure, pct, count, estimate in actual:
        values = groups[category, measure]
        ranks = np.flatnonzero(np.array(values) == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * pct / 100).min() <= count / 1000 + 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    line_id = col("id")
    product_id = (
        when(line_id % 3 == 0, -1).when(line_id % 300 == 1, -2).otherwise(line_id)
    )
    lines_df = spark.range(30_000, numPartitions=7).select(
        product_id.alias("product_id")
    )
    assert_rows_equal(
        find_heavy_hitter_products(lines_df), [(-1, 10_000, 30_000), (-2, 100, 30_000)]
    )


def test_price_elasticity_matches_numpy_least_squares(spark, data):
    groups = query_reference_sql(
        data,
        "clean_sales",
        """SELECT product_category,
            list([1, ln(price), discount, ln(1 + marketing_spend), ln(units_sold)])
        FROM it WHERE price > 0 AND units_sold > 0 AND discount IS NOT NULL AND marketing_spend >= 0
        GROUP BY ALL HAVING count(*) >= 100""",
    )
    expected = []
    for category, sales in groups:
        matrix = np.array(sales)
        coefficients = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
        expected.append((category, len(sales), *coefficients.tolist()))
    assert expected
    assert_rows_equal(analytics.price_elasticity(spark, data), expected, tolerance=1e-9)


def test_rank_deficient_fit_returns_null_coefficients(spark):
    feature_fns = {
        "free": lambda x: x * x,
        "constant": lambda x: 0.1,
        "collinear": lambda x: 3 * x + 1,
    }
    rows = [
        (name, x / 7, feature_fn(x / 7))
        for name, feature_fn in feature_fns.items()
        for x in range(9)
    ]
    fits_df = fit_least_squares(
        create_dataframe(spark, "name string, x double, y double", rows),
        ["name"],
        {"a": col("x"), "b": col("y")},
        target=1 + 2 * col("x") - col("y"),
    )
    null_fits = [(name, 9, None, None, None) for name in ("constant", "collinear")]
    assert_rows_equal(
        fits_df, [("free", 9, 1.0, 2.0, -1.0), *null_fits], tolerance=1e-9
    )


def test_unparseable_numbers_are_non_null_fields_that_parse_to_null(spark, messy_data):
    fields_by_table = {spec.name: spec.fields for spec in BRONZE_TABLES}
    select_sql = "SELECT feed, texts, ints, longs, doubles FROM it"
    parse_failures = Counter()
    for feed, texts, *numbers in query_reference_sql(
        messy_data, "landed_fields", select_sql
    ):
        parsed_by_type = dict(zip((INT, LONG, DOUBLE), numbers, strict=True))
        present_fields = zip(texts, fields_by_table[feed].items(), strict=False)
        for index, (text, (column, data_type)) in enumerate(present_fields):
            if (
                text is not None
                and data_type in parsed_by_type
                and parsed_by_type[data_type][index] is None
            ):
                parse_failures[feed, column, text] += 1
    expected = [(*field, count) for field, count in parse_failures.items()]
    assert_rows_equal(unparseable_feed_numbers(spark, messy_data), expected)


def test_profiling_and_pagination_handle_special_characters_in_column_names(spark):
    rows = [("x", 1), ("X", None), ("x", 3)]
    df = create_dataframe(spark, "a string, b int", rows).toDF(
        "shelf.name", "row `count`"
    )
    expected_profile = [
        ("shelf.name", "string", 3, 0, 2),
        ("row `count`", "int", 3, 1, 2),
    ]
    assert_rows_equal(profiling.column_profile(df), expected_profile)
    assert profiling.filter_choices(df).count() == 5
    assert_rows_equal(
        browse(df, {"shelf.name": "x"}, page_size=1), [(1, 1, "x", 1), (2, 2, "x", 3)]
    )
