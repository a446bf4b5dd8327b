"""Test reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime

import pytest

from cartstrata import schemas
from cartstrata.registry import get_all_queries
from tests.support import assert_rows_equal, write_input_tables

JANUARY = datetime(2024, 1, 9)
FEBRUARY = datetime(2024, 2, 9)
PRIOR = schemas.PRIOR_LINES.name
TRAIN = schemas.TRAIN_LINES.name

INPUT_TABLES = {
    schemas.SHOP_SALES: [
        ("05-01-2024", "Toys", 10.0, 0.0, "Guest", 1.0, 1, JANUARY),
        ("05-01-2024", " Toys ", 10.0, 0.0, "Guest", 1.0, 1, FEBRUARY),
        ("06-01-2024", "Toys", 11.0, 50.0, "Guest", 1.0, 2, JANUARY),
        ("07-01-2024", "Toys", 12.0, None, "Guest", 1.0, 3, JANUARY),
        ("31-02-2024", "Toys", 18.01, 100.0, "Guest", 1.0, 1, FEBRUARY),
        ("08-01-2024", None, 7.0, 0.0, "Guest", 1.0, 9, FEBRUARY),
        ("08-01-2024", "Lamps", None, 0.0, "Guest", 1.0, 1, JANUARY),
        (*[None] * 7, JANUARY),
    ],
    schemas.DEPARTMENTS: [(1, "dairy")],
    schemas.AISLES: [(1, "milk"), (2, "cheese")],
    schemas.PRODUCTS: [
        (1, "Crème", 1, 1),
        (2, "Brie", 2, 1),
        (3, " CRÈME\t", 1, 1),
        (3, "Oat  milk", 1, 1),
        (4, "oat milk", 1, None),
        (5, "Creme", 1, 9),
        (6, "Brie", 7, 9),
    ],
    schemas.ORDERS: [
        (10, 100, "prior", 1, 0, 9, None),
        (11, 100, "prior", 4, 0, 9, None),
        (12, 200, "prior", 1, 0, 9, None),
        (12, 200, "prior", 1, 0, 10, None),
        (13, 100, "train", 4, 0, 9, 7.0),
    ],
    schemas.PRIOR_LINES: [
        (10, 1, 1, 0),
        (10, 1, 1, 0),
        (10, 2, 2, 1),
        (11, 1, 1, 0),
        (11, None, 2, 0),
        (12, 2, 1, 0),
        (99, 1, 1, 0),
        (99, 4, 2, 0),
    ],
    schemas.TRAIN_LINES: [(13, 77, 1, 0), (None, 77, 1, 0)],
}

EXPECTED = {
    "report_executive_totals": [(84.0, 16, 11.6, 3, 2, 5)],
    "report_revenue_share": [("Toys", 21.0, 25.0), (None, 63.0, 75.0)],
    "report_top_category": [
        ("total_revenue", None, 63.0),
        ("avg_price", "Toys", 12.75),
    ],
    "report_orders_by_department": [("dairy", 5, 3, 2, 4), (None, 0, 1, 0, 1)],
    "report_aisle_treemap": [
        ("dairy", "cheese", 3, 0.6, 0.6, 1),
        ("dairy", "milk", 2, 0.4, 0.4, 2),
    ],
    "report_catalog_tree": [
        (0, None, None, None, 5, 3, 2),
        (1, "dairy", None, None, 5, 3, 2),
        (2, "dairy", "milk", None, 2, 2, 1),
        (3, "dairy", "milk", "Crème", 2, 2, 1),
        (2, "dairy", "cheese", None, 3, 2, 1),
        (3, "dairy", "cheese", "Brie", 3, 2, 1),
        *((depth, None, None, None, 0, 1, 0) for depth in (1, 2, 3)),
    ],
    "report_catalog_counts": [("dairy", 2, 3, 2, 1), (None, 2, 3, 1, 2)],
    "audit_sales_cleaning": [
        (date(2024, 1, 1), 5, 1, 1, 0, 3, 0, 1),
        (date(2024, 2, 1), 3, 0, 0, 1, 2, 1, 0),
    ],
    "sales_price_outliers": [(None, "Toys", 18.01, 100.0, "Guest", 1.0, 1, 10.0, 12.0)],
    "audit_basket_keys": [
        ("basket_orders", 12, None, 2, 2),
        ("products", None, 3, 2, 2),
        (PRIOR, 10, 1, 2, 1),
    ],
    "audit_basket_references": [
        (PRIOR, "order_id", 8, 0, 2, 1),
        (PRIOR, "product_id", 8, 1, 0, 0),
        (TRAIN, "order_id", 2, 1, 0, 0),
        (TRAIN, "product_id", 2, 0, 2, 1),
        ("products", "aisle_id", 7, 0, 1, 1),
        ("products", "department_id", 7, 1, 2, 1),
    ],
    "reconcile_basket_layers": [(8, 1, 2, 1, 0, 6, 5, 0)],
    "audit_reorder_flags": [(100, 10, 1, 2, 1, 0), (100, 11, 4, 1, 0, 1)],
    "audit_order_sequences": [(100, 3, 4, 2, 1, 1)],
    "audit_catalog_hierarchy": [(5, 1, 9, 1, 2 / 3)],
    "consolidate_duplicate_products": [
        (1, 1, 3, 3, 3),
        (3, 1, 3, 0, 3),
        (4, 1, 3, 1, 3),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("by_hand"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, data, name):
    assert_rows_equal(get_all_queries()[name](spark, data), EXPECTED[name])
