"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cartstrata.registry import build_sql
from cartstrata.schemas import INPUT_TABLES, LOADED_AT, TableSpec, build_struct_type
from cartstrata.sources.table import Commit, Table

LOAD_TIME = datetime(2024, 1, 1)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_dataframe(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a table spec or DDL string. Bronze rows may omit the load timestamp."""
    struct = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else build_struct_type(schema.columns)
    )
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_input_tables(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[tuple]]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        table = _to_arrow_table(build_struct_type(spec.columns), tables.get(spec, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection


def query_duckdb(data_dir: Path | str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the input tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def query_reference_sql(
    data_dir: Path | str, query_name: str, select_sql: str = "SELECT * FROM it"
) -> list[tuple]:
    """Run ``select_sql`` against the reference SQL for ``query_name``, exposed as the CTE ``it``."""
    return query_duckdb(data_dir, f"WITH it AS ({build_sql(query_name)}) {select_sql}")


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    """Assert that the schema and rows match the reference SQL for ``query_name`` on the same input."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_sql(query_name))
        expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(
    result: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-11
) -> None:
    """Assert that rows match in any order, including duplicate counts.

    Doubles may differ by a relative or absolute ``tolerance``.
    """
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not _rows_match(*pair, tolerance)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_matches_batch_result(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that rows match the reference SQL for ``query_name``, projected to ``df.columns``."""
    assert_rows_equal(
        df,
        query_reference_sql(
            data_dir, query_name, f"SELECT {', '.join(df.columns)} FROM it"
        ),
    )


class SimulatedCrash(RuntimeError):
    """Raised to simulate a process crash."""


def run_with_crashes(job: Callable[[], object]) -> int:
    """Retry ``job`` until it succeeds, injecting one crash just before and one just after it commits
    rows to each table. Return the number of crashes."""
    original_record = Table._record
    injected_crashes = set()

    def crash_once(table: Table, commit: Commit, phase: str) -> None:
        if commit.rows_written and (table.path, phase) not in injected_crashes:
            injected_crashes.add((table.path, phase))
            raise SimulatedCrash(f"{phase} a commit to {table.spec.name}")

    def record_with_crashes(table: Table, commit: Commit) -> Commit:
        crash_once(table, commit, "before")
        original_record(table, commit)
        crash_once(table, commit, "after")
        return commit

    with patch.object(Table, "_record", record_with_crashes):
        while True:
            crash_count = len(injected_crashes)
            try:
                job()
                return crash_count
            except (SimulatedCrash, StreamingQueryException):
                if len(injected_crashes) == crash_count:
                    raise


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [
        {LOADED_AT: LOAD_TIME, **dict(zip(schema.names, row, strict=False))}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _rows_match(actual: Sequence, expected: Sequence, tolerance: float) -> bool:
    return actual == expected or all(
        a == b
        or (
            _all_floats(a, b)
            and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        )
        for a, b in zip(actual, expected, strict=True)
    )


def _all_floats(*values: object) -> bool:
    return all(isinstance(value, float) for value in values)


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]
