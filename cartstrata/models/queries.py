"""Query entry points that run each model on a directory of input tables and log its metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartstrata.models import aisles, forecast, recommend, reorders, segments, units
from cartstrata.plans.baskets import load_enriched_lines
from cartstrata.plans.sales import load_clean_sales
from cartstrata.schemas import AISLES, PRODUCTS
from cartstrata.sources.lake import Extract, Lake

UNITS_HOLDOUT_START = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 1)


def predict_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict units sold for each sale from October 2024 onward, training on earlier sales."""
    lake = Lake.scratch(spark, data_dir)
    return units.train_and_evaluate(
        lake, load_clean_sales(lake), UNITS_HOLDOUT_START
    ).predictions


def forecast_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the first 28 days of December 2024."""
    forecast_df, _ = forecast.forecast_units(
        load_clean_sales(Extract(spark, data_dir)), FORECAST_START
    )
    return forecast_df


def predict_next_order_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously bought product is in a shopper's next order."""
    lake = Lake.scratch(spark, data_dir)
    reorders.predict_reorders(lake)
    return lake.read(reorders.NEXT_ORDER_PREDICTIONS)


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per shopper, based on similar shoppers' purchases."""
    lake = Lake.scratch(spark, data_dir)
    recommend.recommend(lake)
    return lake.read(recommend.RECOMMENDATIONS)


def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into six segments by their share of order lines in each department."""
    lake = Lake.scratch(spark, data_dir)
    return segments.segment(lake, load_enriched_lines(lake))


def suggest_product_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's aisle from its name alone, for use where the aisle is missing."""
    extract = Extract(spark, data_dir)
    suggestions, _ = aisles.suggest_aisles(extract.read(PRODUCTS), extract.read(AISLES))
    return suggestions
