"""Test the models for holdout accuracy and target leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice, product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cartstrata import Extract, Lake, schemas
from cartstrata.models import aisles, forecast, recommend, reorders, segments, units
from cartstrata.models.evaluation import area_under_roc
from cartstrata.models.queries import FORECAST_START, UNITS_HOLDOUT_START
from cartstrata.plans.baskets import load_enriched_lines
from cartstrata.plans.sales import SALE_COLUMNS, load_clean_sales
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    create_dataframe,
    query_reference_sql,
)

PURCHASE_HISTORY_SQL = """
    SELECT DISTINCT user_id, product_id
    FROM order_products_prior JOIN basket_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def overwrite_units_sold_from(sales, start_date):
    should_overwrite = col("order_date") >= start_date
    return sales.withColumn(
        "units_sold", when(should_overwrite, 999).otherwise(col("units_sold"))
    )


def verify_reported_metrics(evaluation, model_metric, baseline_metric):
    """Assert that the job's reported metrics match the recomputed ones, and return the latter."""
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (model_metric, baseline_metric)
    )
    return model_metric, baseline_metric


def test_units_model_fits_each_category_at_high_cardinality(spark, tmp_path):
    rows = [
        (
            date(2024, 1, 1),
            f"c{n}",
            5.0,
            100.0 * discount,
            "Guest",
            0.0,
            100 + n * (n % 2 == discount),
        )
        for n in range(300)
        for discount in (0, 1)
    ]
    sales = create_dataframe(spark, schemas.CLEAN_SALES, rows * 3).select(*SALE_COLUMNS)
    scored = units.score(units.fit(sales, str(tmp_path / "model")), sales).collect()
    assert all(
        row.predicted_units == pytest.approx(row.units_sold, rel=0.01) for row in scored
    )


def test_units_model_beats_category_mean_and_is_reproducible_after_reload(
    spark, medium_data, lake
):
    sales = load_clean_sales(Extract(spark, medium_data))
    result = units.train_and_evaluate(lake, sales, UNITS_HOLDOUT_START)
    predictions = result.predictions.toPandas().fillna({"product_category": "none"})
    train_sales = sales.where(col("order_date") < UNITS_HOLDOUT_START).toPandas()
    category_means = train_sales.groupby(
        train_sales.product_category.fillna("none")
    ).units_sold.mean()
    baseline_units = predictions.product_category.map(category_means).fillna(
        train_sales.units_sold.mean()
    )
    errors = [
        (y_pred - predictions.units_sold).abs().mean()
        for y_pred in (predictions.predicted_units, baseline_units)
    ]
    model_mae, baseline_mae = verify_reported_metrics(result.evaluation, *errors)
    assert model_mae <= 0.8 * baseline_mae
    loaded_model = units.UnitsModel.load(spark, result.model_path)
    rescored = units.score(loaded_model, result.predictions.select(*SALE_COLUMNS))
    assert_rows_equal(rescored, result.predictions.collect())


def test_holdout_labels_do_not_leak_into_predicted_units(messy_lake):
    sales = load_clean_sales(messy_lake)
    original, perturbed = (
        units.train_and_evaluate(messy_lake, df, UNITS_HOLDOUT_START).predictions.drop(
            "units_sold"
        )
        for df in (sales, overwrite_units_sold_from(sales, UNITS_HOLDOUT_START))
    )
    holdout_df = sales.where(col("order_date") >= UNITS_HOLDOUT_START)
    assert original.where("predicted_units >= 0").count() == holdout_df.count()
    assert_rows_equal(perturbed, original.collect(), tolerance=1e-6)


def test_forecast_beats_trailing_mean_baseline(spark, large_data):
    sales = load_clean_sales(Extract(spark, large_data))
    forecast_df, evaluation = forecast.forecast_units(sales, FORECAST_START)
    query = f"""SELECT product_category, sum(units_sold) / 28 FROM it
        WHERE DATE '{FORECAST_START}' - order_date BETWEEN 1 AND 28 GROUP BY 1"""
    forecast_pdf = forecast_df.toPandas()
    trailing_means = dict(query_reference_sql(large_data, "clean_sales", query))
    predictions = [
        forecast_pdf.forecast_units,
        forecast_pdf.product_category.map(trailing_means).fillna(0),
    ]
    errors = [
        (y_pred - forecast_pdf.actual_units).abs().sum() for y_pred in predictions
    ]
    model_error, baseline_error = verify_reported_metrics(evaluation, *errors)
    assert model_error <= 0.8 * baseline_error


def test_future_sales_do_not_leak_into_forecast(messy_lake):
    sales = load_clean_sales(messy_lake)
    original, perturbed = (
        forecast.forecast_units(df, FORECAST_START)[0].drop("actual_units").collect()
        for df in (sales, overwrite_units_sold_from(sales, FORECAST_START))
    )
    assert Counter(row.product_category for row in original) == {
        "Toys": 28,
        "Lamps, floor": 28,
    }
    assert_rows_equal(perturbed, original)


def test_area_under_roc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = Random(8)
    rows = [
        (rng.choice([0, 1, None]), 0.5 + rng.randrange(11) / 1e9) for _ in range(200)
    ]
    negatives, positives = (
        [score for label, score in rows if label == target] for target in (0, 1)
    )
    expected = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)]
    )
    scored = create_dataframe(spark, "label int, score double", rows)
    assert area_under_roc(scored, "score") == pytest.approx(expected)
    assert area_under_roc(scored.where("label = 1"), "score") is None


def test_next_order_model_beats_purchase_frequency_baseline(spark, medium_data):
    lake = Lake.scratch(spark, medium_data)
    evaluation = reorders.predict_reorders(lake)
    predictions = (
        lake.read(reorders.NEXT_ORDER_PREDICTIONS).where("label IS NOT NULL").toPandas()
    )
    query = PURCHASE_HISTORY_SQL.replace("DISTINCT", "DISTINCT order_id,")
    history = pd.DataFrame(query_duckdb(medium_data, query))
    purchase_rates = history.groupby([1, 2]).size() / history.groupby(1)[0].nunique()

    def compute_auc(scores):
        is_positive = predictions.label.to_numpy() == 1
        return (
            scores.rank().to_numpy()[is_positive].mean() - (is_positive.sum() + 1) / 2
        ) / (~is_positive).sum()

    baseline_scores = purchase_rates.loc[
        list(zip(predictions.user_id, predictions.product_id, strict=True))
    ]
    model_auc, baseline_auc = verify_reported_metrics(
        evaluation, compute_auc(predictions.probability), compute_auc(baseline_scores)
    )
    assert model_auc > baseline_auc


def test_next_order_predictions_are_complete_and_ignore_shoppers_own_labels(
    messy_lake, messy_data
):
    expected = query_duckdb(
        messy_data,
        f"""
        SELECT DISTINCT o.order_id, user_id, h.product_id, (
            SELECT max((t.product_id IS NOT DISTINCT FROM h.product_id)::INT)
            FROM order_products_train AS t WHERE t.order_id = o.order_id
        )
        FROM basket_orders AS o JOIN ({PURCHASE_HISTORY_SQL}) AS h USING (user_id)
        WHERE eval_set IN ('train', 'test') AND o.order_id IS NOT NULL
        """,
    )
    reorders.predict_reorders(messy_lake)
    original_df = messy_lake.read(reorders.NEXT_ORDER_PREDICTIONS)
    assert_rows_equal(original_df.drop("probability"), expected)

    user_orders = messy_lake.read(schemas.ORDERS).where("user_id = 1")
    remaining_lines = messy_lake.read(schemas.TRAIN_LINES).join(
        user_orders, "order_id", "anti"
    )
    messy_lake.table(schemas.TRAIN_LINES).replace(remaining_lines)
    reorders.predict_reorders(messy_lake)
    user_rows_before, user_rows_after = (
        df.where("user_id = 1").drop("label").collect()
        for df in (original_df, messy_lake.read(reorders.NEXT_ORDER_PREDICTIONS))
    )
    assert user_rows_before
    assert_rows_equal(user_rows_after, user_rows_before, tolerance=1e-6)


def test_get_top_unpurchased_matches_brute_force(spark):
    rng = Random(9)
    rankings = [rng.sample(range(20), 20) for _ in range(2)]
    purchased = {user_id: rng.sample(range(20), 1 + user_id) for user_id in range(20)}
    expected = [
        (user_id, rank, item)
        for user_id, items in purchased.items()
        for rank, item in enumerate(
            [i for i in rankings[user_id % 2] if i not in items][:4], 1
        )
    ]
    purchase_rows = [
        (user_id, user_id % 2, i) for user_id, items in purchased.items() for i in items
    ]
    ranking_rows = [
        (cluster, i, rank)
        for cluster in (0, 1)
        for rank, i in enumerate(rankings[cluster], 1)
    ]
    recommendations = recommend.get_top_unpurchased(
        create_dataframe(
            spark, "user_id long, taste int, product_id long", purchase_rows
        ),
        create_dataframe(spark, "taste int, product_id long, rank long", ranking_rows),
        places=4,
    )
    assert_rows_equal(
        recommendations.select("user_id", "place", "product_id"), expected
    )


def test_recommendations_are_unpurchased_complete_and_sorted(messy_lake, messy_data):
    recommend.recommend(messy_lake)
    purchased = defaultdict(set)
    recommendations = defaultdict(list)
    for user_id, item in query_duckdb(messy_data, PURCHASE_HISTORY_SQL):
        purchased[user_id].add(item)
    for row in messy_lake.read(recommend.RECOMMENDATIONS).orderBy("place").collect():
        recommendations[row.user_id].append(row)

    catalog = set().union(*purchased.values())
    assert recommendations.keys() <= purchased.keys()
    for user_id, items in purchased.items():
        rows, expected_count = recommendations[user_id], min(10, len(catalog - items))
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (catalog - items)) == expected_count
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))


def test_recommendation_hits_are_near_or_above_best_seller_baseline(spark, medium_data):
    lake = Lake.scratch(spark, medium_data)
    evaluation = recommend.recommend(lake)
    purchased = set(query_duckdb(medium_data, PURCHASE_HISTORY_SQL))
    holdout = set(
        query_duckdb(medium_data, PURCHASE_HISTORY_SQL.replace("prior", "train"))
    )
    buyer_counts = Counter(item for _, item in purchased)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    best_sellers = [
        (user_id, item)
        for user_id in {user_id for user_id, _ in purchased}
        for item in islice(
            (item for item in ranking if (user_id, item) not in purchased), 10
        )
    ]
    recommendations = (
        lake.read(recommend.RECOMMENDATIONS).select("user_id", "product_id").collect()
    )
    model_hits, baseline_hits = verify_reported_metrics(
        evaluation, *(len(holdout & set(p)) for p in (recommendations, best_sellers))
    )
    assert model_hits >= 0.9 * baseline_hits > 0


def test_recommender_learns_preferences_from_long_tail_products(spark, lake):
    popular_items = range(2100)
    niche_items = [range(5000, 5012), range(6000, 6012)]
    unpurchased = {
        user_id: niche_items[user_id % 2][user_id // 2] for user_id in range(24)
    }
    lines = [
        (n, item)
        for n in unpurchased
        for item in (*popular_items, *niche_items[n % 2])
        if item != unpurchased[n]
    ]
    lake.table(schemas.PRIOR_LINES).replace(
        create_dataframe(spark, schemas.PRIOR_LINES, lines)
    )
    lake.table(schemas.ORDERS).replace(
        create_dataframe(spark, schemas.ORDERS, [(n, n) for n in unpurchased])
    )
    lake.table(schemas.TRAIN_LINES).create()
    recommend.recommend(lake, places=1, groups=2)
    recommendations = lake.read(recommend.RECOMMENDATIONS).select(
        "user_id", "product_id"
    )
    assert_rows_equal(recommendations, unpurchased.items())


def test_segments_are_compact_and_centroid_distances_are_correct(spark, medium_data):
    lake = Lake.scratch(spark, medium_data)
    assignments = segments.segment(lake, load_enriched_lines(lake)).toPandas()
    assignments = assignments.set_index("user_id").sort_index()
    query = "SELECT user_id, department FROM it WHERE user_id NOTNULL AND department NOTNULL"
    lines = pd.DataFrame(query_reference_sql(medium_data, "enrich_orders", query))
    profiles = pd.crosstab(lines[0], lines[1], normalize="index")
    centroids = profiles.groupby(assignments.segment).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert len(centroids) == 6
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.9
    assert (
        assignments.distance.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    sizes = (
        lake.read(segments.SEGMENT_PROFILES)
        .select("segment", "shopper_count")
        .distinct()
    )
    assert_rows_equal(sizes, Counter(assignments.segment).items())


def test_most_aisles_are_suggested_correctly(spark, large_data):
    data = Extract(spark, large_data)
    suggestions, evaluation = aisles.suggest_aisles(
        data.read(schemas.PRODUCTS), data.read(schemas.AISLES)
    )
    labeled = suggestions.where("known_aisle_id IS NOT NULL").toPandas()
    accuracy = (labeled.known_aisle_id == labeled.suggested_aisle_id).mean()
    verify_reported_metrics(
        evaluation, accuracy, labeled.known_aisle_id.value_counts(normalize=True).max()
    )
    assert accuracy >= 0.6


def test_known_aisle_does_not_leak_into_own_suggestion(spark):
    products = [
        (1, "oat milk", 1),
        (2, "soy milk", 1),
        (3, "goat milk", 1),
        (4, "rye bread", 2),
    ]
    products += [
        (5, "Zebra milk", 2),
        (5, "zebra milk 2l", 2),
        (6, " RYE ", 99),
        (7, None, 1),
    ]
    suggestions, _ = aisles.suggest_aisles(
        create_dataframe(spark, schemas.PRODUCTS, products),
        create_dataframe(spark, schemas.AISLES, [(1,), (2,)]),
    )
    expected = [
        (5, "Zebra milk", 2, 1),
        (5, "zebra milk 2l", 2, 1),
        (6, " RYE ", None, 2),
    ]
    assert_rows_equal(suggestions.where("product_id >= 5"), expected)
