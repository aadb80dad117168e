"""Helpers for comparing Spark results with DuckDB SQL run on the same dataset."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB with a view for each table in `data_dir` and each named DataFrame."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(data_dir, sql, **dataframes))


def rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as sorted tuples with timezone-aware timestamps."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the SQL result's column names, types and rows, in any row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-11 relative tolerance for floats."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(_column_values(column) for column in table.columns)))


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC"))
    return column.to_pylist()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(exact_values), [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]
