"""Data quality audits for the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, min_by, struct

from cartstrata.functions.dates import truncate_to_month, parse_sale_date
from cartstrata.functions.exact import is_positive, aggregate_exact_sums
from cartstrata.functions.text import normalize_label
from cartstrata.operators.joins import join_on, union_all
from cartstrata.operators.ordered import values_at_positions
from cartstrata.operators.sums import roll_up_sums
from cartstrata.plans.kpis import REVENUE
from cartstrata.plans.sales import (
    SALE_COLUMNS,
    has_measures,
    is_blank,
    deduplicate_sales,
    get_valid_sales,
)
from cartstrata.schemas import LOADED_AT
from cartstrata.sources.scratch import materialize


def summarize_cleaning(bronze_df: DataFrame) -> DataFrame:
    """Count dropped rows by reason and retained rows with missing values, per load month."""
    load_month = truncate_to_month(col(LOADED_AT)).alias("load_month")
    input_counts_df = bronze_df.groupBy(load_month).agg(
        count("*").alias("rows_in"),
        count_if(is_blank()).alias("blank_rows"),
        count_if(has_measures()).alias("usable_rows"),
    )
    cleaned_df = deduplicate_sales(get_valid_sales(bronze_df))
    cleaned_df = cleaned_df.groupBy(load_month).agg(
        count("*").alias("rows_out"),
        count_if(parse_sale_date(col("sale_date")).isNull()).alias("undated_rows"),
        count_if(col("discount").isNull()).alias("no_revenue_rows"),
    )
    counts_df = union_all([input_counts_df, cleaned_df])
    monthly_df = roll_up_sums(
        counts_df.groupBy("load_month"), counts_df.drop("load_month").columns
    ).fillna(0)
    usable_count = col("usable_rows")
    return monthly_df.select(
        "load_month",
        "rows_in",
        "blank_rows",
        (col("rows_in") - col("blank_rows") - usable_count).alias(
            "missing_measure_rows"
        ),
        (usable_count - col("rows_out")).alias("repeated_rows"),
        "rows_out",
        "undated_rows",
        "no_revenue_rows",
    )


def find_category_variants(sales_df: DataFrame) -> DataFrame:
    """Return category spelling variants that the sales KPI reports separately, with their revenue.

    Cleaning preserves case, tabs and non-breaking spaces. Among spellings that differ only in
    these, the one with the most sales is the ``usual_spelling`` and the rest are returned.
    """
    sale_count = count("*").alias("sale_count")
    spellings_df = aggregate_exact_sums(
        sales_df, ["product_category"], [REVENUE], sale_count
    )
    spellings_df = materialize(
        spellings_df.withColumn("folded", normalize_label(col("product_category")))
    )
    most_frequent = min_by(
        "product_category", struct(-col("sale_count"), "product_category")
    )
    canonical_df = spellings_df.groupBy("folded").agg(
        most_frequent.alias("usual_spelling")
    )
    revenue = REVENUE.total().alias("total_revenue")
    return (
        join_on(spellings_df, canonical_df, ["folded"])
        .filter(col("product_category") != col("usual_spelling"))
        .select("product_category", "usual_spelling", "sale_count", revenue)
    )


def find_price_outliers(sales_df: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Return sales priced more than ``iqr_factor`` IQRs outside their category's quartiles."""
    group_cols = ["product_category"]
    positions = {
        "lower_quartile": lambda n: n / 4,
        "upper_quartile": lambda n: 3 * n / 4,
    }
    quartiles_df = materialize(
        values_at_positions(sales_df, group_cols, "price", positions)
    )
    price, lower, upper = map(col, ("price", *positions))
    is_outlier = is_positive(
        [(-1, price), (1 + iqr_factor, lower), (-iqr_factor, upper)]
    )
    is_outlier |= is_positive(
        [(1, price), (-1 - iqr_factor, upper), (iqr_factor, lower)]
    )
    return join_on(
        sales_df.select(*SALE_COLUMNS), quartiles_df, group_cols, match_nulls=True
    ).filter(is_outlier)
