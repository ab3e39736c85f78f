"""Helpers for comparing Spark and DuckDB results, ignoring row order and using naive UTC timestamps."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.plans import crosscheck
from tests.made_up import RAW_SCHEMAS


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement, which may contain placeholders, against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            file_path = Path(data_dir, f"{name}.parquet")
            pattern = (
                file_path
                if file_path.is_file()
                else Path(data_dir, name, "**", "*.parquet")
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(crosscheck.render_sql(sql)))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in to_arrow_table(result).columns]))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        ordered_rows(result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    approx_column: str = "",
) -> None:
    """Assert that schemas and rows match. Values in ``approx_column`` have a tolerance of 1 plus 8%."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        for name, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            if name == approx_column:
                matches = (
                    abs(actual_value - expected_value) <= 1 + 0.08 * expected_value
                )
            elif isinstance(actual_value, float) and isinstance(expected_value, float):
                matches = math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                )
            else:
                matches = actual_value == expected_value
            assert matches, f"{name} differs: got {actual_row}, expected {expected_row}"
