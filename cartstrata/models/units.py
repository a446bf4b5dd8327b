"""Predict units sold from a sale's date, category, segment, price, discount and marketing spend.

Log units are linear in the numeric features, with separate coefficients per category. These are
shrunk towards a global fit, which is the fallback for rare and unseen categories. Segment, weekday
and month then each add their mean residual. The model is stored as tables with one row per
categorical level, so it scales to any cardinality.
"""

import math
import uuid
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    month,
    struct,
    when,
)

from cartstrata.functions.exact import is_finite
from cartstrata.functions.text import normalize_label
from cartstrata.models.evaluation import Evaluation, report
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.operators.regression import fit_least_squares
from cartstrata.plans.sales import SALE_COLUMNS
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize

_NUMERIC_FEATURES = ("log_price", "discount_tenths", "log_spend")
_CATEGORICAL_FEATURES = ("segment", "weekday", "month", "missing_numbers")
_MAX_LOG_UNITS = math.log(2**31)
# Shrinkage strength: the number of rows at which the data and the prior have equal weight.
_PRIOR_ROWS = 1.0


@dataclass(frozen=True)
class UnitsModel:
    """Global fit (``shared``), per-category offsets (``departures``) and level ``effects``."""

    shared: DataFrame
    departures: DataFrame
    effects: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UnitsModel":
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )


@dataclass(frozen=True)
class UnitsTrainingResult:
    """Holdout sales with ``predicted_units``, the saved model's path and its evaluation."""

    predictions: DataFrame
    model_path: str
    evaluation: Evaluation


def fit(train_df: DataFrame, path: str) -> UnitsModel:
    """Fit the model on silver sales with non-null dates and save it to a new directory ``path``."""

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")

    log_units = log1p(greatest("units_sold", lit(0)))
    numeric_cols = list(map(col, _NUMERIC_FEATURES))
    regressors = {
        f"{name}_slope": column
        for name, column in zip(_NUMERIC_FEATURES, numeric_cols, strict=True)
    }
    feature_means = [avg(name).alias(f"{name}_mean") for name in _NUMERIC_FEATURES]

    def fit_regression(
        df: DataFrame, group_cols: list[str], target: Column, output_col: str
    ) -> DataFrame:
        fits = fit_least_squares(
            filter_not_null(df, *_NUMERIC_FEATURES),
            group_cols,
            regressors,
            target,
            _PRIOR_ROWS,
            feature_means,
        )
        return fits.select(
            *group_cols, struct(fits.drop(*group_cols).columns).alias(output_col)
        )

    features_df = _add_features(train_df)
    global_fit = write_and_reload(
        "shared", fit_regression(features_df, [], log_units, "shared")
    )
    features_df = features_df.withColumn("shared", global_fit.scalar())
    global_residual = log_units - _linear_predictor("shared", numeric_cols)
    category_offsets = write_and_reload(
        "departures", fit_regression(features_df, ["category"], global_residual, "own")
    )
    residual = log_units - col("response")
    residuals = _add_log_units_estimate(features_df, category_offsets).withColumn(
        "residual", residual
    )
    effect = F.sum("residual") / (count("*") + _PRIOR_ROWS)
    by_level = residuals.unpivot(
        "residual", _CATEGORICAL_FEATURES, "kind", "level"
    ).groupBy("kind", "level")
    return UnitsModel(
        global_fit,
        category_offsets,
        write_and_reload("effects", by_level.agg(effect.alias("effect"))),
    )


def score(model: UnitsModel, sales: DataFrame) -> DataFrame:
    """Add a finite, non-negative ``predicted_units``, which is 0 if there was no training data."""
    df = _add_features(sales).withColumn("shared", model.shared.scalar())
    df = _add_log_units_estimate(df, model.departures)
    for feature in _CATEGORICAL_FEATURES:
        effects = (
            model.effects.filter(col("kind") == feature)
            .drop("kind")
            .toDF(feature, "effect")
        )
        df = join_on(df, effects, [feature], "left", match_nulls=True)
        df = df.withColumn("response", expr("response + zeroifnull(effect)")).drop(
            "effect"
        )
    log_units = least(greatest("response", lit(0.0)), lit(_MAX_LOG_UNITS))
    return df.select(*sales.columns, expm1(log_units).alias("predicted_units"))


def train_and_evaluate(
    lake: Lake, sales: DataFrame, holdout_start: date
) -> UnitsTrainingResult:
    """Train on sales before ``holdout_start``, save the model, and evaluate from that date on."""
    dated_sales = materialize(
        filter_not_null(sales, "order_date").select(*SALE_COLUMNS)
    )
    is_training = col("order_date") < holdout_start
    train_df = dated_sales.filter(is_training)
    path = f"{lake.job_folder('units-model')}/{uuid.uuid4().hex}"
    predictions = materialize(
        score(fit(train_df, path), dated_sales.filter(~is_training))
    )
    return UnitsTrainingResult(predictions, path, _evaluate(predictions, train_df))


def _add_features(sales: DataFrame) -> DataFrame:
    """Add feature columns, normalizing text labels and setting invalid numeric values to null."""
    price = col("price")
    discount = col("discount")
    spend = col("marketing_spend")
    numeric_cols = [
        when(is_finite(price), log(price)),
        when(discount.between(0, 100), discount / 10),
        when(is_finite(spend) & (spend >= 0), log1p(spend)),
    ]
    categorical_cols = [
        normalize_label(col("customer_segment")),
        dayofweek("order_date").cast("string"),
        month("order_date").cast("string"),
        array(*(column.isNull() for column in numeric_cols)).cast("string"),
    ]
    features = dict(
        zip(
            (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES),
            (*numeric_cols, *categorical_cols),
            strict=True,
        )
    )
    return sales.withColumns(
        {"category": normalize_label(col("product_category")), **features}
    )


def _add_log_units_estimate(df: DataFrame, category_offsets: DataFrame) -> DataFrame:
    """Add log units estimated from the category and numeric features, imputing nulls with means."""
    df = join_on(df, category_offsets, ["category"], "left", match_nulls=True)
    imputed_cols = [
        coalesce(name, f"own.{name}_mean", f"shared.{name}_mean")
        for name in _NUMERIC_FEATURES
    ]
    return df.withColumn(
        "response",
        _linear_predictor("shared", imputed_cols)
        + _linear_predictor("own", imputed_cols),
    )


def _linear_predictor(coef_col: str, numeric_cols: list[Column]) -> Column:
    terms = [
        col(f"{coef_col}.{name}_slope") * column
        for name, column in zip(_NUMERIC_FEATURES, numeric_cols)
    ]
    return coalesce(sum(terms, col(f"{coef_col}.intercept")), lit(0.0))


def _evaluate(predictions: DataFrame, train_df: DataFrame) -> Evaluation:
    """Report MAE against a category-mean baseline, using the global mean for unseen categories."""
    units = col("units_sold")
    category_means = train_df.groupBy("product_category").agg(
        avg(units).alias("category_mean")
    )
    global_mean = train_df.agg(avg(units)).scalar()
    errors = (
        join_on(
            predictions, category_means, ["product_category"], "left", match_nulls=True
        )
        .withColumn("baseline", coalesce("category_mean", global_mean, lit(0.0)))
        .agg(
            *(avg(F.abs(col(name) - units)) for name in ("predicted_units", "baseline"))
        )
    )
    return report("units per sale", "mean absolute error", *errors.first())
