"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def count_rows_on_disk(folder: str) -> int:
    """Count Parquet rows under ``folder``. The warehouse never deletes, so this covers all writes."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""
    return sorted(
        map(tuple, rows), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``query``."""
    expected = connect_duckdb(folder).sql(query)
    types = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]

    actual_rows, expected_rows = map(_sort_rows, (df.collect(), expected.fetchall()))
    for actual, expected_row in zip(actual_rows, expected_rows):
        assert actual == expected_row or all(
            map(_values_match, actual, expected_row)
        ), f"{actual} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
