"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline import plain_sql
from touchline.sources.landing import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def run_query(query: str, data_dir: str) -> list[dict]:
    """Run a query against the shared CTEs in `plain_sql` and return its rows as dicts."""
    return run_sql(plain_sql.build_statement(query), data_dir).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for floats."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert dict(zip(actual.column_names, actual.schema.types, strict=True)) == dict(
        zip(expected.column_names, expected.schema.types, strict=True)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n     got {actual_row}\nexpected {expected_row}"
            )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    names = [field.name for field in fields]
    return table.select(names).sort_by([(name, "ascending") for name in names])
