"""Arbitrary-precision addition for the rare results that exceed Spark's 38-digit decimal limit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    format_string,
    lit,
    rpad,
    signum,
    struct,
    substring_index,
    translate,
    when,
)

GROUP_DIGITS = 6
DOUBLE_DIGITS = 17

# Add terms in six-digit groups, least significant first, propagating the carry. Both the sum and
# its negation are computed; the one with no final borrow gives the digits of the result.
_ADD_TERMS_SQL = """terms -> array_compact(transform(array(1, -1), sign -> aggregate(
    transform(
        sequence(least(-1, array_min(terms.exponent) div 6 - 1),
            greatest(0, array_max(terms.exponent) div 6 + 9)),
        place -> struct(place AS place, aggregate(terms, decimal(0)::decimal(37), (sum, term) -> if(
            6 * place - term.exponent BETWEEN -5 AND 16,
            sum + sign * term.factor * substr(term.digits, 17 + term.exponent - 6 * place, 6)::int,
            sum
        )::decimal(37)) AS sum)
    ),
    struct(decimal(0)::decimal(37) AS carry, '' AS text),
    (done, next) -> struct(
        floor((done.carry + next.sum) / 1000000)::decimal(37) AS carry,
        concat(lpad(pmod(done.carry + next.sum, 1000000)::string, 6, '0'),
            if(next.place = 0, '.', ''), done.text) AS text
    ),
    done -> if(done.carry = 0, concat(if(sign < 0, '-', ''), done.text), NULL)
)))[0]"""


def to_digits_and_exponent(value: Column) -> tuple[Column, Column]:
    """Return a finite double's digits, right-padded with zeros to 17, and the last one's exponent.

    Uses the shortest representation that round-trips, as older JVMs sometimes print an extra digit.
    """
    magnitude = F.abs(value)
    *candidates, fallback = (
        format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    )
    formatted = coalesce(
        *(when(text.cast("double") == magnitude, text) for text in candidates), fallback
    )
    digits = rpad(
        translate(substring_index(formatted, "e", 1), ".", ""), DOUBLE_DIGITS, "0"
    )
    return digits, substring_index(formatted, "e", -1).cast("int") - (DOUBLE_DIGITS - 1)


def term(value: Column, factor: Column | int = 1, shift: Column | int = 0) -> Column:
    """Build a term for ``value * factor * 10^shift``.

    ``value`` is a finite double, treated as its printed decimal value. ``factor`` is an integer of
    up to 27 digits.
    """
    digits, exponent = to_digits_and_exponent(value)
    return _make_term(signum(value).cast("int") * factor, digits, exponent + shift)


def make_integer_term(value: Column, shift: Column | int) -> Column:
    """Build a term for ``value * 10^shift``, where ``value`` is an integer."""
    return _make_term(value, lit("1".zfill(DOUBLE_DIGITS)), lit(shift))


def add(terms: Column) -> Column:
    """Return the exact sum of an array of terms as a string with a decimal point."""
    return call_function("transform", array(terms), expr(_ADD_TERMS_SQL))[0]


def _make_term(factor: Column, digits: Column, exponent: Column) -> Column:
    return struct(
        factor.cast("decimal(27)").alias("factor"),
        format_string("00000%s00000", digits).alias("digits"),
        exponent.alias("exponent"),
    )
