"""String expressions for searching, tokenizing and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)
from pyspark.sql.types import DataType, DoubleType

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Space, tab and non-breaking space.
_PADDING_CHARS = " \t\u00a0"


def contains_ignoring_case(text: Column, term: Column) -> Column:
    """Return whether ``text`` contains ``term`` as a literal, case-insensitive substring."""
    return lower(text).contains(lower(term))


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a label so that its case and padding variants compare equal."""
    return lower(btrim(label, lit(_PADDING_CHARS)))


def distinct_words(text: Column) -> Column:
    """Return the distinct case-folded words in ``text``."""
    return array_distinct(regexp_extract_all(upper(lower(text)), lit(_WORD_PATTERN), 0))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string field as ``data_type``, returning null if it is invalid.

    A plain cast would also accept JVM-specific literals, such as '30d' for 30.0.
    """
    if isinstance(data_type, DoubleType):
        text = when(text.rlike(_DECIMAL_PATTERN), text)
    return text.try_cast(data_type)


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Return whether a field is non-null but cannot be parsed as ``data_type``."""
    return text.isNotNull() & parse_field(text, data_type).isNull()
