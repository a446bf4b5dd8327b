"""Transform bronze sales into silver sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, trim

from cartstrata.functions.dates import truncate_to_month, parse_sale_date
from cartstrata.functions.exact import discounted_revenue
from cartstrata.operators.layout import TASK_COLUMN, PartitionLayout
from cartstrata.schemas import CLEAN_SALES, LOADED_AT, SHOP_SALES
from cartstrata.sources.lake import Source, is_materialized

LABEL_COLUMNS = ("product_category", "customer_segment")
# Business columns of silver sales, excluding the derived revenue and the load timestamp.
SALE_COLUMNS = tuple(
    name for name in CLEAN_SALES.columns if name not in ("revenue", LOADED_AT)
)


def is_blank() -> Column:
    """Match bronze rows whose business fields are all null, such as delimiter-only input lines."""
    return ~greatest(*(col(name).isNotNull() for name in SHOP_SALES.fields))


def has_measures() -> Column:
    """Match sales with non-null price and units. The values are not range-checked."""
    return col("price").isNotNull() & col("units_sold").isNotNull()


def trim_labels(sales: DataFrame) -> DataFrame:
    """Trim spaces around category and segment, preserving case and other whitespace."""
    return sales.withColumns({label: trim(label) for label in LABEL_COLUMNS})


def get_valid_sales(bronze_df: DataFrame) -> DataFrame:
    """Filter to sales with price and units and trim their labels, ready for deduplication."""
    return trim_labels(bronze_df.filter(has_measures()))


def deduplicate_sales(sales: DataFrame, *derived_columns: str) -> DataFrame:
    """Deduplicate sales on their business fields, keeping the earliest load timestamp.

    Pass ``derived_columns`` to also retain columns computed from those fields.
    """
    return sales.groupBy(*SHOP_SALES.fields, *derived_columns).agg(
        F.min(LOADED_AT).alias(LOADED_AT)
    )


def add_date_and_revenue(sales: DataFrame) -> DataFrame:
    """Add ``order_date`` (null if unparseable) and ``revenue`` (null if the discount is null)."""
    return sales.withColumns(
        {
            "order_date": parse_sale_date(col("sale_date")),
            "revenue": discounted_revenue(
                col("price"), col("discount"), col("units_sold")
            ),
        }
    )


def build_distinct_sales(bronze_df: DataFrame) -> DataFrame:
    """Build the silver rows, retaining the raw ``sale_date`` used in the deduplication key."""
    return add_date_and_revenue(deduplicate_sales(get_valid_sales(bronze_df)))


def clean(bronze_df: DataFrame) -> DataFrame:
    """Build silver sales: filter, trim and deduplicate, then add the order date and revenue."""
    return build_distinct_sales(bronze_df).select(*CLEAN_SALES.columns)


def load_clean_sales(source: Source) -> DataFrame:
    """Read the silver sales if materialized in ``source``, otherwise compute them from bronze."""
    if is_materialized(source, CLEAN_SALES):
        return source.read(CLEAN_SALES)
    return clean(source.read(SHOP_SALES))


def add_order_month(sales: DataFrame) -> DataFrame:
    """Add ``order_month``, the partition column of the silver sales table."""
    return sales.withColumn(
        "order_month", truncate_to_month(parse_sale_date(col("sale_date")))
    )


def sales_to_store(source: Source) -> DataFrame:
    """Build silver sales with internal columns, partitioned to write few files per month."""
    sales = add_order_month(get_valid_sales(source.read(SHOP_SALES)))
    layout = PartitionLayout(sales, "order_month", list(SHOP_SALES.fields))
    if layout.has_large_key:
        sales = deduplicate_sales(sales, "order_month").hint("rebalance", "order_month")
    else:
        sales = deduplicate_sales(
            layout.deal(sales, *SHOP_SALES.fields), "order_month", TASK_COLUMN
        )
    return add_date_and_revenue(sales.drop(TASK_COLUMN))
