"""Helpers for comparing results regardless of row order and running the plans' SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.sources.tables import INPUT_TABLES, table_path


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by the non-float columns first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any row order; floats may differ by 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str, by: str | None = None) -> list:
    """Collect one column's values, sorted by the `by` column if given, otherwise by value."""
    return [row[-1] for row in collect_rows(df, *([by] if by else []), column)]


def count_scanned_files(df: DataFrame) -> int:
    """Count the distinct files a query scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    files = (
        file for scan in scans for file in scan.selectedPartitions().toPartitionArray()
    )
    return len({file.urlEncodedPath() for file in files})


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt the given files so that any job that reads one of them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)
