"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def copy_tables(source_dir: str, output_dir: Path, *table_names: str) -> str:
    """Copy the named tables from `source_dir` to `output_dir` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in table_names:
        (output_dir / f"{table_name}.parquet").write_bytes(
            (Path(source_dir) / f"{table_name}.parquet").read_bytes()
        )
    return str(output_dir)


def read_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def write_table(data_dir: str | Path, table_name: str, table: pa.Table) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(data_dir) / f"{table_name}.parquet")
    return str(data_dir)


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def pairwise_auc(targets: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC-AUC by brute force over all pairs of a positive (default) and a negative (repaid) example."""
    positives = [score for target, score in zip(targets, scores) if target == 1]
    negatives = [score for target, score in zip(targets, scores) if target == 0]
    if not positives or not negatives:
        return None
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def brute_force_average_precision(
    targets: Sequence[int], scores: Sequence[float]
) -> float | None:
    def precision_at(threshold: float) -> float:
        flagged_targets = [
            target for target, score in zip(targets, scores) if score >= threshold
        ]
        return sum(flagged_targets) / len(flagged_targets)

    precisions = [
        precision_at(score) for target, score in zip(targets, scores) if target == 1
    ]
    return sum(precisions) / len(precisions) if precisions else None
