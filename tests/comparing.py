"""Reading results into Python, and comparing them with the same question put to DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from trendlens.schemas import TABLE_SCHEMAS


def rows(result, *columns):
    """The rows of a DataFrame, or its named columns, as tuples in their order. Times are UTC."""
    return _to_tuples((result.select(*columns) if columns else result).toArrow())


def bag(result, *columns):
    """Like ``rows``, but sorted, with nulls first."""
    return sorted(rows(result, *columns), key=_sort_key)


def query_duckdb(data_dir, sql):
    """The rows of a query over the tables of a data folder, as tuples."""
    return _to_tuples(_execute_sql(data_dir, sql))


def assert_same_as_sql(result, data_dir, sql, ordered=False):
    """The result has the SQL's columns and rows, up to floating-point noise."""
    answer = _execute_sql(data_dir, sql)
    assert result.columns == answer.column_names
    found, expected = rows(result), _to_tuples(answer)
    if not ordered:
        found, expected = sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    assert [pair for pair in zip(found, expected) if not all(map(_is_close, *pair))][
        :3
    ] == []
    assert len(found) == len(expected)


def _execute_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            location = Path(data_dir) / f"{name}.parquet"
            pattern = location / "*.parquet" if location.is_dir() else location
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_tuples(arrow_table):
    return [_normalize_value(record) for record in arrow_table.to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=2e-9)
    return found == expected
