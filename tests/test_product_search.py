"""Product search must filter the catalog by name before joining and aggregating."""

from cartstrata.reports.queries import report_product_search
from cartstrata.schemas import ORDERS, PRIOR_LINES, PRODUCTS
from tests.support import assert_rows_equal, settings, write_input_tables


def max_join_rows_with_product_name(plan) -> int:
    """Return the largest row count among an executed plan's joins that output product_name."""
    children = plan.children()
    row_counts = [
        max_join_rows_with_product_name(children.apply(i))
        for i in range(children.size())
    ]
    if "Join" in plan.nodeName() and "product_name" in plan.schema().fieldNames():
        row_counts.append(plan.metrics().apply("numOutputRows").value())
    return max(row_counts, default=0)


def test_unmatched_product_names_are_filtered_before_join(spark, tmp_path):
    names = ["Smoked crème", "100% rye", None, *(f"plain {i}" for i in range(200))]
    tables = {
        PRODUCTS: [*enumerate(names), (0, "plain"), (1, "100% rye")],
        ORDERS: [(order_id, 1) for order_id in range(10)],
        PRIOR_LINES: [
            (order_id, i, 1, order_id % 2) for order_id in range(10) for i in range(210)
        ],
    }
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        result_df = report_product_search(spark, write_input_tables(tmp_path, tables))
        assert_rows_equal(
            result_df.collect(),
            [
                ("smoked", 0, "Smoked crème", 10, 0.5),
                ("CRÈME", 0, "Smoked crème", 10, 0.5),
                ("100%", 1, "100% rye", 20, 0.5),
            ],
        )
    assert (
        max_join_rows_with_product_name(result_df._jdf.queryExecution().executedPlan())
        == 3
    )
