"""Ranking, correlation and search reports on the golden reorder table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    covar_pop,
    desc,
    exists,
    explode,
    lit,
    row_number,
    stddev_pop,
    when,
)

from cartstrata.functions.text import contains_ignoring_case
from cartstrata.operators.joins import filter_not_null


def top_reordered(reorder_kpi: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` products by reorder rate, breaking ties by volume, ID and name."""
    sort_order = [
        desc("reorder_rate"),
        desc("times_ordered"),
        asc_nulls_last("product_id"),
        asc_nulls_last("product_name"),
    ]
    top_products = (
        filter_not_null(reorder_kpi, "reorder_rate").orderBy(*sort_order).limit(top_n)
    )
    return top_products.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def volume_reorder_correlation(reorder_kpi: DataFrame) -> DataFrame:
    """Return products with a reorder rate, adding the overall volume-rate Pearson correlation."""
    products = filter_not_null(reorder_kpi, "reorder_rate")
    volume = col("times_ordered")
    rate = col("reorder_rate")
    has_variance = (F.min(volume) < F.max(volume)) & (F.min(rate) < F.max(rate))
    pearson = covar_pop(volume, rate) / (stddev_pop(volume) * stddev_pop(rate))
    return products.withColumn(
        "correlation", products.agg(when(has_variance, pearson)).scalar()
    )


def search_products(reorder_kpi: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per search term and product whose name contains it, ignoring case."""
    term_array = lit(list(dict.fromkeys(terms))).cast("array<string>")
    in_name = partial(contains_ignoring_case, col("product_name"))
    # A name-only predicate is pushed down to the catalog scan, so only matches are joined.
    matches = reorder_kpi.filter(exists(term_array, in_name))
    return matches.select(explode(term_array).alias("term"), "*").filter(
        in_name(col("term"))
    )
