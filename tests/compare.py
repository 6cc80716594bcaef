"""Helpers for comparing Spark and DuckDB results by column name, type and value."""

import json
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, _format_type(field.type)) for field in actual.schema] == [
        (field.name, _format_type(field.type)) for field in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        for name, a, b in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            assert _is_close(
                a, b, tolerance
            ), f"{name} is {a!r} instead of {b!r} in {actual_row}"


def to_sorted_pandas(
    data: DataFrame | pa.Table, index: str | list[str]
) -> pd.DataFrame:
    """Convert a small result to pandas, indexed and sorted by its unique key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index(index, verify_integrity=True).sort_index()


def read_report(path: Path) -> list[dict]:
    """Read the rows of a job's report table from its JSON Lines part files."""
    return [
        json.loads(line)
        for part in sorted(path.glob("*.json"))
        for line in part.read_text().splitlines()
    ]
