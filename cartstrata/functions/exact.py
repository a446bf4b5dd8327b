"""Exact decimal arithmetic on amounts stored as doubles.

Floating-point sums depend on row order, and ties can round the wrong way (5.025 is stored as
5.02499...). Each amount is therefore treated as its full printed decimal value, and results are
rounded only once. Each calculation uses the cheapest method that gives a correct result:

* Integer arithmetic for amounts in whole cents.
* Doubles when floating-point error cannot affect the rounding or comparison.
* Arbitrary-precision arithmetic (``longhand.py``) otherwise, which is much slower.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    nullif,
    regexp_replace,
    repeat,
    rint,
    rpad,
    signum,
    transform,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from cartstrata.functions import longhand
from cartstrata.functions.longhand import (
    DOUBLE_DIGITS,
    GROUP_DIGITS,
    term,
    make_integer_term,
)

# More than 10^13 amounts below this limit can be summed as cents without overflowing a long.
_FAST_PATH_LIMIT = 8192
# Every integer below this limit is exactly representable as a double.
_EXACT_INTEGER_LIMIT = 1e15
# Upper bound on the error of a few floating-point operations, relative to operand magnitude.
_DOUBLE_ERROR_BOUND = 2e-15
# Amounts off the fast path are summed in digit groups, 36 digits on each side of the decimal point.
_SUMMED_DIGITS = 36
_NUM_DIGIT_GROUPS = 2 * _SUMMED_DIGITS // GROUP_DIGITS


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a long, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def discounted_revenue(price: Column, discount_pct: Column, units: Column) -> Column:
    """Compute price times units after discount, rounded to cents with ties away from zero."""
    micros = _to_exact_cents(price) * units * (10_000 - _to_exact_cents(discount_pct))
    biased_micros = (micros + 5_000 * signum(micros)).cast("long")
    fast_path_cents = when(
        F.abs(micros) < _EXACT_INTEGER_LIMIT, integer_divide(biased_micros, 10_000)
    )

    cents = price * units * (100 - discount_pct)
    error_bound = (
        F.abs(price * units) * (100 + F.abs(discount_pct)) * _DOUBLE_ERROR_BOUND
    )
    is_non_finite = ~(is_finite(price) & is_finite(discount_pct))
    can_use_double = is_non_finite | (F.abs(cents - rint(cents)) + error_bound < 0.5)

    digits, exponent = longhand.to_digits_and_exponent(price)
    unscaled_gross = digits.cast("decimal(17)") * (signum(price).cast("long") * units)
    discount_term = term(-discount_pct, unscaled_gross, exponent - 2)
    revenue_str = longhand.add(
        array(make_integer_term(unscaled_gross, exponent), discount_term)
    )
    rounded_revenue = when(
        F.abs(cents) < 1e37, revenue_str.cast("decimal(38,2)").cast("double")
    )
    fallback = when(can_use_double, rint(cents) / 100 + 0.0).when(
        ~can_use_double, coalesce(rounded_revenue, revenue_str.cast("double"))
    )
    return coalesce(fast_path_cents / 100, fallback)


def rounded_ratio(total: Column, count: Column, decimal_places: int) -> Column:
    """Divide a decimal or integer total by a count, rounding ties away from zero; null for count 0.

    The quotient is first truncated at one extra decimal place to avoid double rounding.
    """
    scale_factor = 10 ** (decimal_places + 1)
    truncated = integer_divide(
        total.cast("decimal(38,8)") * scale_factor, nullif(count, lit(0))
    )
    return F.round(truncated, -1) / scale_factor


def exact_weighted_sum(weighted_amounts: Sequence[tuple[int, Column]]) -> Column:
    """Compute an integer-weighted sum in exact decimal arithmetic and return it as a double."""
    approx_sum = sum(weight * amount for weight, amount in weighted_amounts)
    sum_str = longhand.add(
        array(*(term(amount, weight) for weight, amount in weighted_amounts))
    )
    return when(is_finite(approx_sum), sum_str.cast("double")).otherwise(approx_sum)


def is_positive(weighted_amounts: Sequence[tuple[int, Column]]) -> Column:
    """Return whether ``exact_weighted_sum`` is positive, using doubles unless it is near zero."""
    approx_sum = sum(weight * amount for weight, amount in weighted_amounts)
    error_bound = (
        sum(F.abs(weight * amount) for weight, amount in weighted_amounts)
        * _DOUBLE_ERROR_BOUND
    )
    cents = sum(
        weight * _to_exact_cents(amount).cast("long")
        for weight, amount in weighted_amounts
    )
    exact_sum = coalesce(cents, exact_weighted_sum(weighted_amounts))
    return when(F.abs(approx_sum) > error_bound, approx_sum).otherwise(exact_sum) > 0


class ExactSum:
    """Exact sum of amounts, optionally weighted by the integer ``times``, in additive columns.

    Magnitudes below 1e-20 or at least 1e36, far outside any realistic monetary range, are first
    summed separately as doubles, so they neither fail the job nor get dropped from the total.
    """

    def __init__(self, amount_col: str, times: str | None = None):
        self._amount, self._times = amount_col, times
        self.columns = {
            f"{amount_col}_cents": LongType(),
            f"{amount_col}_extreme": DoubleType(),
            **{
                f"{amount_col}_digits{group}": LongType()
                for group in range(_NUM_DIGIT_GROUPS)
            },
        }

    def parts(self) -> dict[str, Column]:
        """Return each row's contribution as cents, an extreme value or fixed-point digits."""
        amount = col(self._amount)
        factor = expr(self._times or "1")
        cents = _to_exact_cents(amount) * factor
        use_fast_path = (F.abs(cents) < 100 * _FAST_PATH_LIMIT).eqNullSafe(True)
        is_in_range = (F.abs(amount) >= 1e-20) & (
            F.abs(amount * factor) < 10.0**_SUMMED_DIGITS
        )
        return {
            f"_{self._amount}_cents": when(use_fast_path, cents.cast("long")),
            f"_{self._amount}_extreme": when(
                ~use_fast_path & ~is_in_range, amount * factor
            ),
            f"_{self._amount}_digits": when(
                ~use_fast_path & is_in_range, _fixed_point_digits(amount)
            ),
        }

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that sum ``parts`` into ``columns``."""
        cents, extreme, digits = (
            f"_{self._amount}_{suffix}" for suffix in ("cents", "extreme", "digits")
        )
        factor = f"if({self._amount} < 0, -1L, 1L) * {self._times or 1}"
        base = 10**GROUP_DIGITS
        digit_groups = [
            f"(substr({digits}, {-GROUP_DIGITS * (group + 1)}, {GROUP_DIGITS})::long * {factor})"
            for group in range(_NUM_DIGIT_GROUPS)
        ]
        if self._times:
            # Propagate carries once so that large factors do not overflow the sums.
            remainders = [
                *(f"{group} % {base}" for group in digit_groups[:-1]),
                digit_groups[-1],
            ]
            carries = ["0", *(f"{group} div {base}" for group in digit_groups[:-1])]
            digit_groups = list(map("{} + {}".format, remainders, carries))
        named_parts = zip([cents, extreme, *digit_groups], self.columns, strict=True)
        return [expr(f"sum({part}) AS {name}") for part, name in named_parts]

    def total(self, window: WindowSpec | None = None) -> Column:
        """Return the total as a double, optionally over a window; null if nothing was summed."""
        sums = [
            col(name) if window is None else F.sum(name).over(window)
            for name in self.columns
        ]
        return _select_by_precision(
            sums,
            _cents_to_units(sums[0]).cast("double"),
            _format_sum(sums).cast("double"),
        )

    def mean(self, count: Column) -> Column:
        """Return the sum divided by ``count``, rounded to cents."""
        sums = list(map(col, self.columns))
        mean = transform(
            array(_format_sum(sums)),
            lambda total_str: _mean_from_total(total_str, count),
        )[0]
        return _select_by_precision(
            sums, rounded_ratio(_cents_to_units(sums[0]), count, 2), mean
        )


def aggregate_exact_sums(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    sums: Sequence[ExactSum],
    *extra_aggs: Column,
) -> DataFrame:
    """Group ``df`` and compute any ``extra_aggs``, followed by the columns of ``sums``."""
    parts = {
        name: part for exact_sum in sums for name, part in exact_sum.parts().items()
    }
    aggregates = [
        aggregate for exact_sum in sums for aggregate in exact_sum.aggregates()
    ]
    return df.withColumns(parts).groupBy(*group_cols).agg(*extra_aggs, *aggregates)


def _to_exact_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, returning null if the conversion is not exact."""
    cents = rint(amount * 100)
    return when((cents / 100 == amount) & (F.abs(cents) < _EXACT_INTEGER_LIMIT), cents)


def _fixed_point_digits(amount: Column) -> Column:
    cents = F.abs(_to_exact_cents(amount)).cast("long").cast("string")
    digits, exponent = longhand.to_digits_and_exponent(amount)
    leading_zeros = repeat(lit("0"), _SUMMED_DIGITS - DOUBLE_DIGITS - exponent)
    aligned = coalesce(
        lpad(cents, _SUMMED_DIGITS + 2, "0"), concat(leading_zeros, digits)
    )
    return rpad(aligned, 2 * _SUMMED_DIGITS, "0")


def _cents_to_units(cents: Column) -> Column:
    return cents.cast("decimal(20)") / 100


def _select_by_precision(
    sums: Sequence[Column], fast_path: Column, fallback: Column
) -> Column:
    _, extreme, lowest_group, *_ = sums
    has_only_cents = extreme.isNull() & lowest_group.isNull()
    return (
        when(has_only_cents, fast_path)
        .when(~is_finite(extreme), extreme)
        .otherwise(fallback)
    )


def _format_sum(sums: Sequence[Column]) -> Column:
    cents, extreme, *digit_groups = sums
    zero = lit(0)
    digit_terms = transform(
        array(*digit_groups),
        lambda group, i: make_integer_term(
            coalesce(group, zero), i * GROUP_DIGITS - _SUMMED_DIGITS
        ),
    )
    other_terms = array(
        make_integer_term(coalesce(cents, zero), -2), term(coalesce(extreme, zero))
    )
    return longhand.add(concat(digit_terms, other_terms))


def _mean_from_total(total_str: Column, count: Column) -> Column:
    """Compute the mean rounded to cents. Digits past the third decimal place cannot affect it."""
    thousandths = regexp_replace(total_str, r"\.(...).*", "$1").try_cast("decimal(32)")
    truncated = try_divide(thousandths - try_mod(thousandths, count), count).cast(
        "decimal(32)"
    )
    rounded = concat(F.round(truncated, -1).cast("string"), lit("e-3")).cast("double")
    return coalesce(rounded, try_divide(total_str.cast("double"), count))
