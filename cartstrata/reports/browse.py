"""Table pagination with drop-down filters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from cartstrata.functions.exact import integer_divide
from cartstrata.operators.ordered import ordered_scan
from cartstrata.operators.profiling import quoted


def filter_rows(table: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows matching all equality filters; a value of ``None`` matches nulls."""
    for name, value in filters.items():
        table = table.filter(
            quoted(name).isNull() if value is None else quoted(name) == value
        )
    return table


def browse(
    table: DataFrame, filters: Mapping[str, object], page_size: int = 100
) -> DataFrame:
    """Return matching rows with ``row_no`` and ``page_no``, ordered by all columns, nulls last."""
    positional_names = [f"column_{index}" for index in range(len(table.columns))]
    filtered_df = filter_rows(table, filters).toDF(*positional_names)
    numbered_df = ordered_scan(
        filtered_df, [], [asc_nulls_last(c) for c in positional_names], number="row_no"
    )
    page_no = integer_divide(col("row_no") - 1, page_size) + 1
    paginated_df = numbered_df.select("row_no", page_no, *positional_names)
    return paginated_df.toDF("row_no", "page_no", *table.columns)
