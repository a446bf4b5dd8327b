"""Tests for deduplicating order lines by order and product."""

from itertools import combinations_with_replacement, product

from cartstrata.plans.baskets import first_lines
from cartstrata.schemas import PRIOR_LINES
from tests.support import assert_rows_equal, create_dataframe


def nulls_last(line):
    return [(value is None, value) for value in line]


def test_deduplication_keeps_lowest_position_then_lowest_flag(spark):
    values = [None, -(2**31), -1, 0, 1, 2**31 - 1]
    duplicate_pairs = list(combinations_with_replacement(product(values, values), 2))
    lines = [
        (order_id, None, *line)
        for order_id, pair in enumerate(duplicate_pairs)
        for line in pair
    ]
    expected = [
        (order_id, None, *min(pair, key=nulls_last))
        for order_id, pair in enumerate(duplicate_pairs)
    ]
    assert_rows_equal(
        first_lines(create_dataframe(spark, PRIOR_LINES, lines)), expected
    )
