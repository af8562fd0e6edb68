"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result. Only doubles are compared with a tolerance."""
    dtypes, expected_rows = run_sql(query, data_dir)
    assert actual_df.dtypes == dtypes
    actual_rows = to_tuples(actual_df)
    if all(dtype != "double" for _, dtype in dtypes):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"
        return

    def non_double_sort_key(row: tuple) -> str:
        return repr(
            [value for value, (_, dtype) in zip(row, dtypes) if dtype != "double"]
        )

    for actual, expected in zip(
        sorted(actual_rows, key=non_double_sort_key),
        sorted(expected_rows, key=non_double_sort_key),
        strict=True,
    ):
        for left, right in zip(actual, expected):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9
            ), f"{actual} is not {expected}"
