"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from valuesieve.sources.tables import SCHEMAS, table_path
from valuesieve.sql_specs import sql_spec


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def by(key: str, df) -> dict:
    """Index a DataFrame's rows by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_null_safe_sort_key)


def sum_plan_metric(df, node_prefix: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df) -> int:
    """Count the rows read by Parquet scans after data skipping."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query)).to_pylist()


def run_sql_spec(data_dir: str, name: str) -> list[dict]:
    """Run the SQL spec ``name`` in DuckDB and return its rows."""
    return run_sql(data_dir, sql_spec(name))


def _null_safe_sort_key(values) -> tuple:
    return tuple((value is not None, value) for value in values)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns (in order) and rows (in any order) match, with floats to nine digits."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    columns = list((actual or expected or [{}])[0])
    float_columns = {
        name for row in expected for name in columns if isinstance(row[name], float)
    }
    sort_columns = sorted(columns, key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: _null_safe_sort_key(row[name] for name in sort_columns),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_equal(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"
    assert len(actual) == len(expected)
