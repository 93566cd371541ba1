"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

at = datetime.fromisoformat


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(extracts_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``extracts_dir``."""
    connection = duckdb.connect()
    for file in Path(extracts_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, extracts_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(extracts_dir) as connection:
        actual = connection.from_arrow(result_df.toArrow())
        expected = connection.sql(sql)
        schemas = [
            list(zip(relation.columns, map(str, relation.types)))
            for relation in (actual, expected)
        ]
        assert schemas[0] == schemas[1], schemas
        actual_rows = to_multiset(actual.fetchall())
        expected_rows = to_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"surplus: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def list_files(directory: str | Path, pattern: str = "*.parquet") -> set[Path]:
    """Recursively list the files matching ``pattern`` in a local directory."""
    return {path for path in Path(directory).rglob(pattern) if path.is_file()}


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]
