"""Versioned result storage, so an interrupted job never exposes a partially written table.

Each result folder contains ``v00001``, ``v00002`` and so on. A version is committed once its
``_COMPLETE`` marker exists, which is written last. Storage is append-only: each save adds a
version, and readers use the latest committed one.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from traitforge.runtime import collect_bounded, parallel_map
from traitforge.sources.folders import glob_paths, read_text, write_text

STARTED, COMPLETE = "_STARTED", "_COMPLETE"
ROWS, NOTE = "rows", "note.json"
MAX_REPORT_ROWS = 10_000


@dataclass(frozen=True)
class Version:
    """One version of a result, with any number of named parts and optional JSON metadata."""

    spark: SparkSession
    folder: str

    @property
    def number(self) -> int:
        return int(self.folder.rpartition("/v")[2])

    def path(self, part: str = ROWS) -> str:
        return f"{self.folder}/{part}"

    def write(self, rows: DataFrame, part: str = ROWS) -> DataFrame:
        """Write a part as Parquet and return the written table."""
        rows.write.parquet(self.path(part))
        return self.spark.read.schema(rows.schema).parquet(self.path(part))

    def read(self, part: str = ROWS) -> DataFrame:
        return self.spark.read.parquet(self.path(part))

    def write_note(self, note: Any) -> None:
        write_text(
            self.spark, self.path(NOTE), json.dumps(note, indent=1, ensure_ascii=False)
        )

    def read_note(self) -> Any:
        return json.loads(read_text(self.spark, self.path(NOTE)))


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the committed versions of a result, oldest first."""
    markers = glob_paths(spark, folder, f"v[0-9]*/{COMPLETE}")
    versions = [Version(spark, marker.rpartition("/")[0]) for marker in markers]
    return sorted(versions, key=lambda version: version.number)


def latest(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version of a result."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no complete version.")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Reserve and yield the next version, committing it only if the block succeeds."""
    used_numbers = [
        Version(spark, path).number for path in glob_paths(spark, folder, "v[0-9]*")
    ]
    version = Version(spark, f"{folder}/v{max(used_numbers, default=0) + 1:05d}")
    write_text(spark, version.path(STARTED), "")
    yield version
    write_text(spark, version.path(COMPLETE), "")


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Save rows as a new version and return the saved table."""
    with new_version(rows.sparkSession, folder) as version:
        return version.write(rows)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest committed version of a table."""
    return latest(spark, folder).read()


def save_json(spark: SparkSession, note: Any, folder: str) -> None:
    """Save a small result, such as value lists or selected settings, as JSON."""
    with new_version(spark, folder) as version:
        version.write_note(note)


def save_report(spark: SparkSession, folder: str, **sections: Any) -> None:
    """Log job metrics and save them as JSON under ``report``; sections may be small DataFrames."""

    def to_serializable(section: Any) -> Any:
        if not isinstance(section, DataFrame):
            return section
        rows = collect_bounded(
            section.orderBy(*section.columns), MAX_REPORT_ROWS, "report rows"
        )
        return [row.asDict() for row in rows]

    report = dict(
        zip(sections, parallel_map(spark, to_serializable, sections.values()))
    )
    logging.getLogger(__name__).info("Report in %s: %s", folder, json.dumps(report))
    save_json(spark, report, f"{folder}/report")


def load_json(spark: SparkSession, folder: str) -> Any:
    """Load the latest committed version of a JSON result."""
    return latest(spark, folder).read_note()


def get_or_build_stage(
    spark: SparkSession,
    folder: str,
    build: Callable[[Version], Any],
    refresh: bool = False,
) -> Version:
    """Return a stage's latest version, calling ``build`` if none exists or ``refresh`` is set."""
    if refresh or not list_versions(spark, folder):
        with new_version(spark, folder) as version:
            build(version)
    return latest(spark, folder)


def load_or_compute_table(
    spark: SparkSession,
    folder: str,
    compute: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Load a saved table, computing and saving it first if none exists or ``refresh`` is set."""
    return get_or_build_stage(
        spark, folder, lambda version: version.write(compute()), refresh
    ).read()
