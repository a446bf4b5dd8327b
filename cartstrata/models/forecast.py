"""Forecast daily unit sales per category.

A forecast is the product of the category's recent daily level, a day-of-week weight and a seasonal
factor from the same weeks a year earlier. All three are derived from sums over daily totals, so
any number of categories can be fitted at once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from cartstrata.models.evaluation import Evaluation, report
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.sources.scratch import materialize

_LEVEL_DAYS = 28
_YEAR_DAYS = 364
# Last year's seasonal ratio is a single noisy observation, so it is damped to half weight.
_SEASONALITY_WEIGHT = 0.5


def forecast_units(
    sales: DataFrame, start_date: date, horizon: int = 28, min_history_days: int = 100
) -> tuple[DataFrame, Evaluation]:
    """Forecast ``horizon`` days from sales before ``start_date``, alongside the actual units.

    The error is compared against a baseline that uses only the recent daily level.
    """
    day = datediff("order_date", lit(start_date)).alias("day")
    daily_sales = filter_not_null(sales, "order_date", "product_category").groupBy(
        "product_category", day
    )
    daily_sales = materialize(daily_sales.agg(F.sum("units_sold").alias("units")))

    model_params = _fit(daily_sales.filter(col("day") < 0), horizon)
    future_days = model_params.filter(
        col("history_days") >= min_history_days
    ).withColumn("day", explode(sequence(lit(0), lit(horizon - 1))))
    forecast = col("level") * col("weekday_weights")[col("day") % 7] * col("season")
    predictions = join_on(
        future_days, daily_sales, ["product_category", "day"], "left"
    ).select(
        "product_category",
        date_add(lit(start_date), col("day")).alias("forecast_date"),
        coalesce("units", lit(0)).alias("actual_units"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
        "level",
    )
    predictions = materialize(predictions)
    errors = [
        F.sum(F.abs(col(c) - col("actual_units"))) for c in ("forecast_units", "level")
    ]
    evaluation = report(
        "daily units", "summed absolute error", *predictions.agg(*errors).first()
    )
    return predictions.drop("level"), evaluation


def _fit(history: DataFrame, horizon: int) -> DataFrame:
    """Fit the level, weekday weights and seasonal factor for each category.

    ``day`` is the offset from the first forecast day, so days equal modulo 7 share a weekday.
    """
    day, units = col("day"), col("units")
    clipped_units = greatest(units, lit(0))

    def compute_daily_mean(start: int, num_days: int) -> Column:
        return (
            F.sum(when(day.between(start, start + num_days - 1), units).otherwise(0))
            / num_days
        )

    weekday_weights = [
        try_divide(
            7 * F.sum(when(pmod(day, 7) == weekday, clipped_units).otherwise(0)),
            F.sum(clipped_units),
        )
        for weekday in range(7)
    ]
    prior_level_start = -_YEAR_DAYS - _LEVEL_DAYS
    seasonal_ratio = try_divide(
        compute_daily_mean(-_YEAR_DAYS, horizon),
        compute_daily_mean(prior_level_start, _LEVEL_DAYS),
    )
    seasonal_factor = when(
        (F.min(day) <= prior_level_start) & (seasonal_ratio > 0),
        F.pow(seasonal_ratio, _SEASONALITY_WEIGHT),
    )
    return history.groupBy("product_category").agg(
        count("*").alias("history_days"),
        compute_daily_mean(-_LEVEL_DAYS, _LEVEL_DAYS).alias("level"),
        array(*weekday_weights).alias("weekday_weights"),
        seasonal_factor.otherwise(1.0).alias("season"),
    )
