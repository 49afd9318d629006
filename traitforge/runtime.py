"""Cluster runtime utilities: shared scratch storage, lineage truncation and concurrent jobs."""

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traitforge.sources.folders import resolve_hadoop_path, write_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
# Below the minimum, one task is fast enough; above the per-core maximum, Spark splits files itself.
MIN_REPARTITION_BYTES = 2**19
MAX_REPARTITION_BYTES_PER_CORE = 2**27
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Python objects are always cached serialized; other levels add compression and decompress per read.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_folder_lock = threading.Lock()
_scratch_tables: list[str] = []
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_owners", default=()
)
_shipped_archives: set[str] = set()
_shuffle_cleanup_lock = threading.Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_shuffle_cleanup: dict[SparkSession, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="traitforge-")
            )
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested folder, defaulting to a unique path under the shared folder."""
    return requested or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch table path in the shared folder and register it for cleanup."""
    path = f"{get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    for tracked_paths in (_scratch_tables, *_scratch_scopes.get()):
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read it back, truncating the lineage.

    The result survives executor loss. Downstream queries benefit from column pruning and are
    planned from the actual table size rather than an estimate. ``release_shuffles`` deletes the
    upstream shuffle files immediately instead of at the next garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark) if release_shuffles else nullcontext():
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables written by this process. Call only after all results are saved."""
    _delete_scratch_paths(spark, _scratch_tables)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a callback that deletes the scratch tables this thread writes within the block."""
    tracked_paths: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), tracked_paths))
    try:
        yield lambda: _delete_scratch_paths(spark, tracked_paths)
    finally:
        _scratch_scopes.reset(token)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    zip_path = f"{get_shared_folder(spark)}/traitforge-code.zip"
    with _folder_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if zip_path in _shipped_archives or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_archives.add(zip_path)


@cache
def settle_worker() -> None:
    """Exclude existing objects, such as imported modules, from garbage collection. Otherwise the
    collection a worker runs after each task takes longer than the task itself."""
    gc.freeze()


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory across all executors."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # On a cluster, one entry is the driver, which runs no tasks.
    return sum(storage_bytes[:-1] or storage_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a table with fewer files than cores before expensive per-row processing.

    Large tables are already read in parallel and are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    in_size_range = (
        MIN_REPARTITION_BYTES
        < _estimated_bytes(rows)
        < n_cores * MAX_REPARTITION_BYTES_PER_CORE
    )
    return (
        rows.repartition(n_cores)
        if in_size_range and len(rows.inputFiles()) < n_cores
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising instead of truncating if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return collected


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame of settings or trial results via Arrow, avoiding Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parallel_map(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _delete_scratch_paths(spark: SparkSession, scratch_paths: list[str]) -> None:
    while scratch_paths:
        file_system, path = resolve_hadoop_path(spark, scratch_paths.pop())
        file_system.delete(path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup session-wide; the last concurrent writer restores the old setting."""
    with _shuffle_cleanup_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _previous_shuffle_cleanup[spark] = spark.conf.get(SHUFFLE_CLEANUP_CONF)
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_CONF, _previous_shuffle_cleanup.pop(spark)
                )
