"""Helpers for building small DataFrames and comparing results regardless of row order."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from moodline.sources.datasets import SCHEMAS, table_path


def create_input_df(
    spark: SparkSession, table_name: str, data: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(data, SCHEMAS[table_name])


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array([*texts], pa.string())})
    )
    return (
        input_df.select(function(input_df["text"]).alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return rows(pq.read_table(table_path(data_dir, table_name)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as sorted tuples, excluding floating-point values from the sort key."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_non_float_sort_key)


def _non_float_sort_key(value: object) -> str:
    if isinstance(value, dict):
        return _non_float_sort_key([*value.items()])
    if isinstance(value, list | tuple):
        return repr([*map(_non_float_sort_key, value)])
    return "" if isinstance(value, float) else f"{value is None}{value}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close([*left.items()], [*right.items()])
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} != {expected.column_names}"
    assert_same_rows(result, expected)
