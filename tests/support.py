"""Helpers for comparing results against SQL and Python reference implementations."""

import csv
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from fractions import Fraction
from itertools import accumulate
from pathlib import Path
from statistics import fmean
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from traitforge.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_concurrently(jobs: Mapping[str, Callable[[], Any]]) -> dict[str, Future]:
    """Run jobs in threads, since small jobs mostly wait. Each future holds its own exception."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def weighted_tpr(rows: Iterable[tuple[int, int, float]]) -> Fraction:
    """Compute the weighted true-positive rate of (uid, tag, score) rows by scanning every rank."""
    tags = [tag for _, tag, _ in sorted(rows, key=lambda row: (-row[2], row[0]))]
    roc_points = [
        (
            Fraction(rank - true_positives, tags.count(0)),
            Fraction(true_positives, sum(tags)),
        )
        for rank, true_positives in enumerate(accumulate(tags), start=1)
    ]

    def tpr_at(fpr_per_mille: int) -> Fraction:
        return min(
            roc_points, key=lambda point: abs(point[0] - Fraction(fpr_per_mille, 1000))
        )[1]

    return (4 * tpr_at(1) + 3 * tpr_at(5) + 3 * tpr_at(10)) / 10


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows, sorted by a key that ignores floating-point rounding error."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to the folder as Parquet, filling missing columns with null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_saved_csv(result_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and rows of a result's latest complete CSV version."""
    version_dir = max(marker.parent for marker in result_dir.glob("v*/_COMPLETE"))
    parts = [
        list(csv.reader(p.read_text().splitlines()))
        for p in version_dir.glob("rows/*.csv")
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or _is_close(got, want), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the folder's tables."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with _connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        result = connection.from_arrow(table)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} != {expected.columns}"
        assert result.types == expected.types, f"{result.types} != {expected.types}"
        assert_same_rows(table, expected.fetchall())


def run_duckdb_query(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query over the folder's tables and return its rows."""
    with _connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    def normalize(value):
        if isinstance(value, list):
            return [normalize(item) for item in value]
        return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)

    return tuple(str(normalize(value)) for value in row)


def _is_close(got, want) -> bool:
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=TOLERANCE, abs_tol=1e-12)
    return got == want
