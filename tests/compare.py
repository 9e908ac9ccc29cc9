"""Compare tables ignoring row and column order, with a tolerance for floating-point summation error."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            mismatches = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _is_close(a, b, tolerance)
            }
            assert not mismatches, f"row {actual_row[:3]}: {mismatches}"


def compute_pairwise_auc(labels, scores) -> float | None:
    """Compute AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return (
        ((positive > negative) + (positive == negative) / 2).mean()
        if positive.size * negative.size
        else None
    )


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        f.name: f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type)
        for f in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]):
    sort_keys = [
        (name, "ascending")
        for name in columns
        if not pa.types.is_list(table[name].type)
    ]
    sorted_table = table.sort_by(sort_keys)
    return zip(*(sorted_table[name].to_pylist() for name in columns))


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
