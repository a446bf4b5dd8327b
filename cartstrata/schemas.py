"""Table definitions: the layer, name, schema and layout of every table the workflow stores.

Writes are validated against these definitions and reads apply them, so schemas are never inferred
and columns are matched by name. Tables private to one job are defined alongside that job.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()

LOADED_AT = "ingestion_date"
# Records how manual edits affected a row, if at all.
EDIT_STATE = "edit_state"
MADE, REMOVED = "made", "removed"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a stored table. ``key`` lists the merge key columns.

    Jobs that maintain a table may store data that is hidden from readers: the ``private`` columns
    and rows that do not satisfy the SQL predicate ``shown``.
    """

    layer: str
    name: str
    columns: dict[str, DataType]
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    private: dict[str, DataType] = field(default_factory=dict)
    shown: str = "true"

    @property
    def stored_columns(self) -> dict[str, DataType]:
        return self.columns | self.private

    @property
    def fields(self) -> dict[str, DataType]:
        """The business fields: all columns except the ingestion timestamp."""
        return {
            name: dtype for name, dtype in self.columns.items() if name != LOADED_AT
        }


def build_struct_type(columns: dict[str, DataType]) -> StructType:
    """Build a Spark schema in which every column is nullable."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _bronze_spec(name: str, **fields: DataType) -> TableSpec:
    return TableSpec("bronze", name, {**fields, LOADED_AT: TIME})


def _editable_spec(name: str, **fields: DataType) -> TableSpec:
    """Build a bronze table spec with soft deletes, so that edits can be undone."""
    not_deleted = f"{EDIT_STATE} IS DISTINCT FROM '{REMOVED}'"
    return replace(
        _bronze_spec(name, **fields), private={EDIT_STATE: STRING}, shown=not_deleted
    )


SHOP_SALES = _editable_spec(
    "shop_sales",
    sale_date=STRING,
    product_category=STRING,
    price=DOUBLE,
    discount=DOUBLE,
    customer_segment=STRING,
    marketing_spend=DOUBLE,
    units_sold=INT,
)
AISLES = _editable_spec("aisles", aisle_id=LONG, aisle=STRING)
DEPARTMENTS = _editable_spec("departments", department_id=LONG, department=STRING)
PRODUCTS = _bronze_spec(
    "products", product_id=LONG, product_name=STRING, aisle_id=LONG, department_id=LONG
)
ORDERS = replace(
    _editable_spec(
        "basket_orders",
        order_id=LONG,
        user_id=LONG,
        eval_set=STRING,
        order_number=INT,
        order_dow=INT,
        order_hour_of_day=INT,
        days_since_prior_order=DOUBLE,
    ),
    partition_by="eval_set",
    key=("order_id",),
)
PRIOR_LINES = _bronze_spec(
    "order_products_prior",
    order_id=LONG,
    product_id=LONG,
    add_to_cart_order=INT,
    reordered=INT,
)
TRAIN_LINES = _bronze_spec("order_products_train", **PRIOR_LINES.fields)

LANDING_LINES = TableSpec(
    "bronze",
    "landing_lines",
    {"file_name": STRING, "line_no": LONG, "feed": STRING, "line_text": STRING},
)

STOCKOUTS = TableSpec(
    "bronze",
    "stockouts",
    {
        "stockout_id": LONG,
        "reported_at": TIME,
        "order_id": LONG,
        "product_id": LONG,
        "replacement_id": LONG,
    },
)

_EDIT = {"edit_id": LONG, "edited_at": TIME}
ORDER_EDITS = TableSpec(
    "bronze", "order_edits", {**_EDIT, "edit_kind": STRING, **ORDERS.fields}
)
SALE_EDITS = TableSpec(
    "bronze",
    "sale_edits",
    {
        **_EDIT,
        "old_row": build_struct_type(SHOP_SALES.fields),
        "new_row": build_struct_type(SHOP_SALES.fields),
    },
)
CATALOG_EDITS = TableSpec(
    "bronze",
    "catalog_edits",
    {
        **_EDIT,
        "edit_kind": STRING,
        "aisle_id": LONG,
        "department_id": LONG,
        "new_name": STRING,
    },
)

CLEAN_SALES = TableSpec(
    "silver",
    "clean_sales",
    {
        "order_date": DATE,
        "product_category": STRING,
        "price": DOUBLE,
        "discount": DOUBLE,
        "customer_segment": STRING,
        "marketing_spend": DOUBLE,
        "units_sold": INT,
        "revenue": DOUBLE,
        LOADED_AT: TIME,
    },
    partition_by="order_month",
    # The raw date string is part of a sale's deduplication key.
    private={"sale_date": STRING, "order_month": DATE},
)
ENRICHED_ORDERS = TableSpec(
    "silver",
    "enrich_orders",
    {
        "order_id": LONG,
        "product_id": LONG,
        "product_name": STRING,
        "aisle": STRING,
        "department": STRING,
        "user_id": LONG,
        "order_number": INT,
        "order_dow": INT,
        "order_hour_of_day": INT,
        "reordered": INT,
    },
    partition_by="order_block",
    key=("order_block", "order_id"),
    # Lines stay hidden until their order header arrives. Cart position is kept to rank duplicates.
    private={"has_header": BOOLEAN, "add_to_cart_order": INT, "order_block": INT},
    shown="has_header",
)

SALES_KPI = TableSpec(
    "golden",
    "kpi_sales_by_category",
    {
        "product_category": STRING,
        "total_revenue": DOUBLE,
        "total_units": LONG,
        "avg_price": DOUBLE,
    },
    key=("product_category",),
)
AISLE_KPI = TableSpec(
    "golden",
    "kpi_orders_by_dept_aisle",
    {
        "department": STRING,
        "aisle": STRING,
        "line_count": LONG,
        "order_count": LONG,
        "product_count": LONG,
    },
    key=("department", "aisle"),
)
REORDER_KPI = TableSpec(
    "golden",
    "kpi_reorder_rate",
    {
        "product_id": LONG,
        "product_name": STRING,
        "times_ordered": LONG,
        "reorder_rate": DOUBLE,
    },
    key=("product_id", "product_name"),
)

CATALOG_TABLES = (PRODUCTS, AISLES, DEPARTMENTS)
BASKET_TABLES = (ORDERS, PRIOR_LINES, TRAIN_LINES, *CATALOG_TABLES)
BRONZE_TABLES = (SHOP_SALES, *BASKET_TABLES)
SILVER_TABLES = (CLEAN_SALES, ENRICHED_ORDERS)
GOLDEN_TABLES = (SALES_KPI, AISLE_KPI, REORDER_KPI)
WORKFLOW_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *GOLDEN_TABLES)
EDITABLE_TABLES = (AISLES, DEPARTMENTS, ORDERS, SHOP_SALES)
INPUT_TABLES = (
    *BRONZE_TABLES,
    LANDING_LINES,
    STOCKOUTS,
    ORDER_EDITS,
    SALE_EDITS,
    CATALOG_EDITS,
)
