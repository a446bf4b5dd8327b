"""Check that the catalog is a strict hierarchy, as the department reports assume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from cartstrata.operators.joins import join_on, filter_not_null


def find_misclassified_products(products: DataFrame) -> DataFrame:
    """Find products whose department differs from the most common one in their aisle.

    Such a product makes its aisle appear under a second department in the aisle KPI.
    ``usual_share`` is the fraction of the aisle's products in ``usual_department_id``. Ties are
    broken by the lowest department ID.
    """
    hierarchy_cols = ["aisle_id", "department_id"]
    listings = (
        filter_not_null(products, "product_id", *hierarchy_cols)
        .select("product_id", *hierarchy_cols)
        .distinct()
    )
    department_mode = min_by("department_id", struct(-col("count"), "department_id"))
    aisle_stats = (
        listings.groupBy(*hierarchy_cols)
        .count()
        .groupBy("aisle_id")
        .agg(
            department_mode.alias("usual_department_id"),
            (F.max("count") / F.sum("count")).alias("usual_share"),
        )
    )
    joined = join_on(listings, aisle_stats, ["aisle_id"])
    return joined.filter(col("department_id") != col("usual_department_id"))
