"""Check the basket tables' primary and foreign keys, which the source files do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.plans.baskets import LINE_KEY
from cartstrata.schemas import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from cartstrata.sources.lake import Source

PRIMARY_KEYS = {
    ORDERS: ("order_id",),
    PRODUCTS: ("product_id",),
    PRIOR_LINES: LINE_KEY,
    TRAIN_LINES: LINE_KEY,
}
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (PRIOR_LINES, "order_id", ORDERS),
    (PRIOR_LINES, "product_id", PRODUCTS),
    (TRAIN_LINES, "order_id", ORDERS),
    (TRAIN_LINES, "product_id", PRODUCTS),
    (PRODUCTS, "aisle_id", AISLES),
    (PRODUCTS, "department_id", DEPARTMENTS),
)


def find_duplicate_keys(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Find keys that occur more than once. A ``variant_count`` of 1 means exact duplicates."""
    variants = (
        filter_not_null(df, *key_cols)
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    counts = variants.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"), count("*").alias("variant_count")
    )
    return counts.filter(col("row_count") > 1)


def count_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return one row counting the ``column`` values that are null or missing from ``parent``."""
    key_counts = child.groupBy(column).agg(count("*").alias("rows"))
    parent_keys = parent.select(column).distinct().withColumn("known", lit(True))
    is_null = col(column).isNull()
    is_orphan = ~is_null & col("known").isNull()
    counts = join_on(key_counts, parent_keys, [column], "left").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_rows"),
        F.sum(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return counts.fillna(0)


def find_all_duplicate_keys(source: Source) -> DataFrame:
    """Run ``find_duplicate_keys`` on every keyed basket table, ignoring the load timestamp."""
    return union_all(
        find_duplicate_keys(
            source.read(table).select(*table.fields), key_cols
        ).withColumn("table_name", lit(table.name))
        for table, key_cols in PRIMARY_KEYS.items()
    ).select("table_name", *LINE_KEY, "row_count", "variant_count")


def count_all_foreign_key_violations(source: Source) -> DataFrame:
    """Run ``count_foreign_key_violations`` on every foreign key in the basket tables."""
    return union_all(
        count_foreign_key_violations(
            source.read(child), column, source.read(parent)
        ).select(
            lit(child.name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )
