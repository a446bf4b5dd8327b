"""Detect products listed under multiple IDs, which splits their volume in the product KPI."""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lower,
    octet_length,
    regexp_replace,
    trim,
    udf,
)

from cartstrata.operators.graph import connected_components
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.operators.skew import lookup_join
from cartstrata.schemas import LONG, PRIOR_LINES, PRODUCTS, TableSpec
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize

MASTER_PRODUCTS = TableSpec(
    "silver", "master_products", {"product_id": LONG, "master_id": LONG}
)


def consolidate(lake: Lake) -> DataFrame:
    """Write the mapping from duplicate products to master IDs and return it with order counts.

    ``order_count`` counts the distinct orders containing the product, and ``group_orders`` counts
    those containing any of the ``group_size`` products that share its master ID.
    """
    lake.table(MASTER_PRODUCTS).replace(master_products(lake.read(PRODUCTS)))
    mapping = lake.read(MASTER_PRODUCTS)
    lines = filter_not_null(lake.read(PRIOR_LINES), "order_id").select(
        "order_id", "product_id"
    )
    lines = materialize(
        filter_not_null(
            lookup_join(lines, mapping, ["product_id"]), "master_id"
        ).distinct()
    )
    aggregates = [
        mapping.groupBy("master_id").agg(count("*").alias("group_size")),
        lines.groupBy("product_id").agg(count("*").alias("order_count")),
        lines.groupBy("master_id").agg(
            count_distinct("order_id").alias("group_orders")
        ),
    ]
    for aggregate in aggregates:
        mapping = join_on(mapping, aggregate, aggregate.columns[:1], "left")
    return mapping.fillna(0)


def master_products(products: DataFrame) -> DataFrame:
    """Map products that share an aisle and name to the lowest ID in their connected component.

    Each listing links only to the lowest matching ID, avoiding pairwise edges for common names.
    """
    listings = filter_not_null(products, "product_id", "product_name", "aisle_id")
    listings = materialize(_with_normalized_name(listings).filter(col("name") != ""))
    min_ids = listings.groupBy("aisle_id", "name").agg(
        F.min("product_id").alias("lowest")
    )
    edges = join_on(listings, min_ids, ["aisle_id", "name"]).select(
        "product_id", "lowest"
    )
    return connected_components(edges.toDF("a", "b").distinct()).toDF(
        *MASTER_PRODUCTS.columns
    )


def _with_normalized_name(listings: DataFrame) -> DataFrame:
    """Normalize names to lowercase NFC, collapsing runs of spaces, tabs and non-breaking spaces.

    Spark has no built-in Unicode normalization, so non-ASCII names go through a Python UDF.
    """
    normalize_udf = udf(
        lambda name: unicodedata.normalize("NFC", name.lower()), useArrow=True
    )
    trimmed_name = trim(regexp_replace("product_name", "[ \t\u00a0]+", " "))
    trimmed = listings.select("product_id", "aisle_id", trimmed_name.alias("name"))
    is_ascii = octet_length("name") == length("name")
    ascii_listings = trimmed.filter(is_ascii).withColumn("name", lower("name"))
    return ascii_listings.union(
        trimmed.filter(~is_ascii).withColumn("name", normalize_udf("name"))
    )
