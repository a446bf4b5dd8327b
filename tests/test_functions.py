"""Test column expressions against Python's ``fractions`` and ``datetime`` modules."""

from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, count, struct, unix_seconds

from cartstrata.functions.dates import (
    as_utc_instant,
    truncate_to_month,
    parse_sale_date,
    truncate_to_quarter,
)
from cartstrata.functions.exact import (
    ExactSum,
    discounted_revenue,
    is_positive,
    rounded_ratio,
    aggregate_exact_sums,
)
from cartstrata.functions.text import (
    contains_ignoring_case,
    distinct_words,
    parse_field,
)
from cartstrata.schemas import DOUBLE, INT, LONG
from tests.support import assert_rows_equal, create_dataframe, settings


def evaluate_expression(spark, schema, rows, expression):
    input_df = create_dataframe(spark, schema, rows)
    return [
        row[0]
        for row in input_df.select(expression(*map(col, input_df.columns))).collect()
    ]


def printed(number):
    return Fraction(repr(number))


def round_to_cents(amount):
    return int(100 * amount + Fraction(1 if amount > 0 else -1, 2)) / 100


def random_amount(rng):
    mantissa = rng.uniform(-1, 1)
    typical_amount = round(
        mantissa * 10 ** rng.randrange(8), rng.choice([0, 2, 2, 3, 7])
    )
    large_amount = float(f"{mantissa:.14f}e{rng.randrange(14, 24)}")
    return rng.choice(
        [
            typical_amount,
            typical_amount,
            mantissa * 10 ** rng.randrange(-12, 16),
            large_amount,
        ]
    )


def test_revenue_matches_decimal_arithmetic(spark):
    rng = Random(1)
    edge_cases = [
        (10.05, 50.0, 1),
        (10.05, 50.0, -1),
        (1.005, 0.0, 1),
        (0.01, 50.0, 2**31 - 1),
    ]
    edge_cases += [
        (5.0249999999999995, 0.0, 1),
        (10.05, 50.000000001, 1),
        (5.025, 1e-300, 1),
    ]
    edge_cases += [
        (33.333333333333336, 0.0, 3_000_000),
        (1e-300, 1e300, 50),
        (1e200, 100.0, 3),
    ]
    sales = edge_cases + [
        (random_amount(rng), rng.choice([0.0, 50.0, 12.5, 33.333, -7.25, 140.0]), units)
        for units in rng.choices(range(-9, 5000), k=3000)
    ]
    expected = [
        round_to_cents(printed(p) * (1 - printed(d) / 100) * u) for p, d, u in sales
    ]
    assert (
        evaluate_expression(
            spark, "p double, d double, u int", sales, discounted_revenue
        )
        == expected
    )


def test_revenue_handles_null_large_and_non_finite_inputs(spark):
    sales = [
        (1.0, None, 1),
        (1e20, 50.0, 2),
        (float("inf"), 0.0, 1),
        (float("nan"), 0.0, 1),
    ]
    revenue = evaluate_expression(
        spark, "p double, d double, u int", sales, discounted_revenue
    )
    assert list(map(str, revenue)) == ["None", "1e+20", "inf", "nan"]


def test_zero_price_return_does_not_produce_negative_zero(spark):
    revenue = evaluate_expression(
        spark, "p double, d double, u int", [(0.0, 5.0, -1)], discounted_revenue
    )
    assert str(revenue) == "[0.0]"


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = Random(2)
    groups = {
        group: [random_amount(rng) for _ in range(1 + group)] for group in range(60)
    }
    groups |= {63: [5.0249999999999995], 64: [1e20, 0.015, -1e20], 65: [10.05, -1e-300]}
    groups |= {60: [50.0, 10.05], 61: [-50.0, -10.05], 62: [0.1, 0.2, -0.3]}
    df = create_dataframe(
        spark,
        "g int, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    exact_sum = ExactSum("x")
    sums_df = aggregate_exact_sums(df, ["g"], [exact_sum], count("*").alias("n"))

    totals = {group: sum(map(printed, values)) for group, values in groups.items()}
    expected = [
        (g, float(total), round_to_cents(total / len(groups[g])))
        for g, total in totals.items()
    ]
    assert_rows_equal(
        sums_df.select("g", exact_sum.total(), exact_sum.mean(col("n"))),
        expected,
        tolerance=0,
    )


def test_weighted_sums_match_decimal_arithmetic(spark):
    rng = Random(3)
    weighted_sum = ExactSum("x", times="u")
    rows = [
        (n % 99, random_amount(rng), rng.choice([0, 3, -(2**31)])) for n in range(300)
    ]
    sums_df = aggregate_exact_sums(
        create_dataframe(spark, "g int, x double, u int", rows), ["g"], [weighted_sum]
    )
    expected = [
        (g, float(sum(printed(x) * u for _, x, u in rows[g::99]))) for g in range(99)
    ]
    assert_rows_equal(sums_df.select("g", weighted_sum.total()), expected, tolerance=0)


def test_amount_equal_to_threshold_does_not_exceed_it(spark):
    at_threshold = [
        (0.9, 0.3, 0.1),
        (0.90000000009, 0.30000000003, 0.10000000001),
        (9e22, 3e22, 1e22),
    ]
    above_threshold = [
        (0.9000000000000001, 0.3, 0.1),
        (1.2, 0.3, 1e-300),
        (7.0, 0.3, 0.1),
    ]

    def exceeds_threshold(price, upper, lower):
        return is_positive([(1, price), (-4, upper), (3, lower)])

    actual = evaluate_expression(
        spark,
        "p double, u double, l double",
        at_threshold + above_threshold,
        exceeds_threshold,
    )
    assert actual == [False] * 3 + [True] * 3


def test_sum_preserves_large_amounts_and_is_null_for_all_null_groups(spark):
    df = create_dataframe(spark, "g int, x double", [(1, 1e300), (1, 2.5), (2, None)])
    exact_sum = ExactSum("x")
    sums_df = aggregate_exact_sums(df, ["g"], [exact_sum])
    assert_rows_equal(sums_df.select("g", exact_sum.total()), [(1, 1e300), (2, None)])


def test_ratio_avoids_double_rounding(spark):
    pairs = [(1, 16), (-1, 16), (1, 3), (4_999_999_999, 10**13), (5, 0), (None, 4)]
    ratios = evaluate_expression(
        spark, "t long, n long", pairs, lambda t, n: rounded_ratio(t, n, 3)
    )
    assert ratios == [0.063, -0.063, 0.333, 0.0, None, None]


def test_parse_sale_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {"29-02-2024": date(2024, 2, 29), "01-12-0023": date(23, 12, 1)}
    invalid = [
        "29-02-2023",
        "00-01-2024",
        "01-13-2024",
        "1-1-2024",
        "2024-01-05",
        "05/01/2024",
    ]
    invalid += [
        " 05-01-2024",
        "05-01-2024\n",
        "05-01-20245",
        "01-01-0000",
        "٠٥-01-2024",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "t string", [(text,) for text in [*valid, *invalid]], parse_sale_date
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_expressions_ignore_session_time_zone(spark, zone):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)

    def build_date_struct(timestamp):
        epoch_seconds = unix_seconds(as_utc_instant(timestamp))
        return struct(
            truncate_to_month(timestamp), truncate_to_quarter(timestamp), epoch_seconds
        )

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate_expression(
            spark, "t timestamp_ntz", [(new_york_dst_gap,)], build_date_struct
        )
    assert actual == [(date(2024, 3, 1), date(2024, 1, 1), 1_710_037_800)]


@pytest.mark.parametrize(
    "kind, values",
    [
        (INT, {"7": 7, "-7": -7, "7.0": None, "2147483648": None, "7x": None}),
        (LONG, {"2147483648": 2**31, "9" * 20: None, "1e3": None}),
        (
            DOUBLE,
            {
                "7": 7.0,
                ".5": 0.5,
                "1e3": 1000.0,
                "30d": None,
                "0x10": None,
                "1,5": None,
            },
        ),
    ],
)
def test_parse_field_returns_typed_number_or_null(spark, kind, values):
    parsed = evaluate_expression(
        spark, "t string", zip(values), lambda text: parse_field(text, kind)
    )
    assert parsed == list(values.values())


def test_search_is_a_case_insensitive_literal_match(spark):
    pairs = [
        ("Crème", "CRÈME"),
        ("creme", "CRÈME"),
        ("100 g", "100%"),
        ("a.c", "."),
        (None, "a"),
    ]
    actual = evaluate_expression(
        spark, "text string, term string", pairs, contains_ignoring_case
    )
    assert actual == [True, False, False, True, None]


def test_distinct_words_normalizes_case_and_deduplicates(spark):
    assert evaluate_expression(
        spark, "t string", [(" Oat-milk, OAT 2l ",)], distinct_words
    ) == [["OAT", "MILK", "2L"]]
