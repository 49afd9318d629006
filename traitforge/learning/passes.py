"""Training data cached as array blocks, for iterative fits that sum a loss hundreds of times."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.learning.base import get_passthrough_columns
from traitforge.runtime import CACHE_STORAGE_LEVEL, settle_worker, ship_library

# A fit makes hundreds of passes, so tasks must amortise their startup cost yet fit in memory.
MIN_VALUES_PER_TASK = 1_000_000
MAX_VALUES_PER_TASK = 20_000_000
# If the partial sums exceed this many elements in total, pre-aggregate them on the executors.
MAX_COLLECTED_NUMBERS = 2**23


def repartition_for_training(
    df: DataFrame, n_values: int, useful_tasks: float = math.inf
) -> DataFrame:
    """Repartition and sort by a hash of the non-``features`` columns; see ``training_table``."""
    target_tasks = math.sqrt(n_values / MIN_VALUES_PER_TASK)
    min_tasks = n_values / MAX_VALUES_PER_TASK
    n_partitions = math.ceil(max(1, min(target_tasks, useful_tasks), min_tasks))
    row_hash = F.xxhash64(*get_passthrough_columns(df))
    return df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def pack_and_cache_blocks(
    df: DataFrame, pack_fn: Callable[[pa.RecordBatch], Any]
) -> RDD:
    """Apply ``pack_fn`` to each Arrow batch and return a cached, checkpointed RDD of the blocks."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(pack_fn(batch))]})

    ship_library(df.sparkSession)
    blocks = df.mapInArrow(pack_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(CACHE_STORAGE_LEVEL).checkpoint()
    blocks.count()
    return blocks


def sum_over_partitions(
    blocks: RDD,
    partition_fn: Callable[[Iterable, np.ndarray], np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Call ``partition_fn`` on each partition with the broadcast weights and sum the results."""
    broadcast_weights = blocks.context.broadcast(weights)

    def sum_partition(partition: Iterable) -> Iterator[np.ndarray]:
        settle_worker()
        yield partition_fn(partition, broadcast_weights.value)

    fits_on_driver = blocks.getNumPartitions() * weights.size <= MAX_COLLECTED_NUMBERS
    try:
        return blocks.mapPartitions(sum_partition).treeReduce(
            np.add, depth=1 if fits_on_driver else 2
        )
    finally:
        broadcast_weights.destroy()
