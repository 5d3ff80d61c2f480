"""Helpers for comparing a job's output with its SQL spec or with expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugehouse import sql_specs


def run_duckdb_query(folder, statement: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_statement(df: DataFrame, statement_name: str, folder) -> None:
    """Assert that a DataFrame has the same schema and rows as the named SQL statement's result."""
    expected = run_duckdb_query(folder, sql_specs.render_statement(statement_name))
    assert expected.num_rows, "an empty expectation proves nothing"
    assert_same_rows(df.toArrow(), expected)


def assert_has_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that a DataFrame has exactly the expected rows, ignoring keys not in its schema."""
    actual = df.toArrow()
    assert expected, "an empty expectation proves nothing"
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as tuples or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and allowing a tolerance for floats."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in exact_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
            assert actual[name].is_null().equals(expected[name].is_null()), name
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
