"""Skew-aware joins and aggregations, for keys where one value may hold a third of all rows.

Hot keys are the top ``MAX_HOT_KEYS`` keys with more than ``HOT_ABOVE`` rows. The list is small
enough to broadcast, and a hot key's rows are never shuffled to a single partition. Any other key
has few rows, or at most 1 / ``MAX_HOT_KEYS`` of all rows, so shuffling the rest is balanced.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.runtime import fits_broadcast, materialize

HOT_ABOVE = 1_000
MAX_HOT_KEYS = 10_000
# Approximate number of rows sampled for a key at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 10
# Aggregating this many cells takes a few hundred megabytes per task.
CELLS_PER_TASK = 2_000_000

Transform = Callable[[DataFrame], DataFrame]


class SkewedFrame:
    """A DataFrame wrapper that lazily detects hot keys once and processes them separately.

    Pass ``key_counts``, with known or estimated row counts per key in a ``load`` column, to skip
    counting. It only affects the execution plan, never the results.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        self._loads = key_counts

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join a lookup table that has one row per key.

        A table within the session's broadcast threshold is broadcast in full. A larger one is
        read twice, and only its hot-key rows are broadcast.
        """
        if fits_broadcast(lookup):
            return self._rows.join(F.broadcast(lookup), self._keys, how)
        joined = self._shuffle_join(self._ordinary(self._rows), lookup, how)
        if not self.has_hot_keys:
            return joined
        hot_rows = self._hot(self._rows)
        hot_lookup = self._hot(lookup)
        return joined.unionByName(
            hot_rows.join(F.broadcast(hot_lookup), self._keys, how)
        )

    def join_computed(self, lookup: DataFrame) -> DataFrame:
        """Inner-join an expensive lookup table, materializing it if it could be read twice."""
        return self.join(materialize(lookup) if self.has_hot_keys else lookup)

    def join_dealt(
        self, lookup: DataFrame, by: Sequence[str], n_cells: int
    ) -> DataFrame:
        """Left-join a wide lookup table and repartition on ``by`` for a later aggregation.

        Broadcast joins run after the repartition, so broadcast data is never shuffled.
        The partition count is based on ``n_cells``, the total number of cells across all groups.
        """
        if fits_broadcast(lookup):
            return _repartition_for_expansion(self._rows, by, n_cells).join(
                F.broadcast(lookup), self._keys, "left"
            )
        joined = self._shuffle_join(self._ordinary(self._rows), lookup, "left")
        if not self.has_hot_keys:
            return _repartition_for_expansion(joined, by, n_cells)
        rows = joined.unionByName(self._hot(self._rows), allowMissingColumns=True)
        value_columns = lookup.drop(*self._keys).columns
        hot_lookup = self._hot(lookup).select(
            *self._keys, F.struct(*value_columns).alias("_hot")
        )
        enriched = _repartition_for_expansion(rows, by, n_cells).join(
            F.broadcast(hot_lookup), self._keys, "left"
        )
        coalesced_columns = {
            name: F.coalesce(name, F.col("_hot")[name]) for name in value_columns
        }
        return enriched.withColumns(coalesced_columns).drop("_hot")

    def per_key(
        self,
        aggregate: Transform,
        aggregate_hot: Transform | None = None,
        cells_per_row: int = 1,
    ) -> DataFrame:
        """Apply a transform that explodes each row into cells and aggregates them within a key.

        Non-hot rows are repartitioned by key before exploding, so their aggregations need no
        further shuffle. Hot keys stay spread across partitions and rely on partial aggregation.
        Pass ``aggregate_hot`` if ``aggregate`` would move a key to one task, as a window does.
        """
        n_cells = self._rows.count() * cells_per_row if cells_per_row > 1 else 0
        aggregated = aggregate(
            _repartition_for_expansion(self._ordinary(self._rows), self._keys, n_cells)
        )
        if not self.has_hot_keys:
            return aggregated
        return aggregated.unionByName(
            (aggregate_hot or aggregate)(self._hot(self._rows))
        )

    @property
    def has_hot_keys(self) -> bool:
        return self.hot_keys is not None

    @cached_property
    def hot_keys(self) -> DataFrame | None:
        """The hot keys as a DataFrame with a broadcast hint, or None if there are none."""
        key_counts = self._loads
        if key_counts is None:
            key_counts = self._rows.groupBy(*self._keys).agg(F.count("*").alias("load"))
        candidates = key_counts.filter(F.col("load") > HOT_ABOVE).orderBy(
            F.desc("load")
        )
        top_keys = candidates.limit(MAX_HOT_KEYS).select(*self._keys).toArrow()
        return (
            F.broadcast(key_counts.sparkSession.createDataFrame(top_keys))
            if top_keys.num_rows
            else None
        )

    def _hot(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.hot_keys, self._keys, "semi")

    def _ordinary(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.hot_keys, self._keys, "anti") if self.has_hot_keys else rows
        )

    def _shuffle_join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if how == "inner":
            return rows.join(lookup, self._keys)
        # Salt null join keys: they never match, but would otherwise all land in one partition.
        # Non-null keys need a non-constant salt, or Spark would drop it from the join keys.
        has_null = reduce(or_, map(F.isnull, self._keys))
        key_hash = F.hash(*self._keys)
        salted = rows.withColumn(
            "_salt", F.when(has_null, F.hash(*rows.columns)).otherwise(key_hash)
        )
        joined = salted.join(
            lookup.withColumn("_salt", key_hash), [*self._keys, "_salt"], how
        )
        return joined.drop("_salt")


def skew_aware_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], load: str | None = None
) -> DataFrame:
    """Left-join a materialized lookup table that has one row per key.

    If ``lookup`` was derived from ``rows``, ``load`` can name its column of row counts per key.
    Without that column, ``rows`` is counted, which also detects hot keys missing from ``lookup``.
    """
    key_counts = (
        lookup.select(*keys, F.col(load).alias("load"))
        if load in lookup.columns
        else None
    )
    return SkewedFrame(rows, keys, key_counts).join(lookup, "left")


def estimate_key_loads(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Estimate the total ``weight`` per key as ``load``, from a sample sized to detect hot keys."""
    sampling_interval = F.lit(max(1, HOT_ABOVE // SAMPLES_PER_HOT_KEY))
    sampled = rows.filter(
        F.pmod(F.xxhash64(*rows.columns), sampling_interval) < F.col(weight)
    )
    return sampled.groupBy(*keys).agg(
        F.sum(F.greatest(F.col(weight), sampling_interval)).alias("load")
    )


def estimate_num_partitions(spark: SparkSession, n_cells: int) -> int | None:
    """Return a partition count that is a multiple of the core count, or None if one suffices."""
    if n_cells <= CELLS_PER_TASK:
        return None
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(n_cells / CELLS_PER_TASK / cores)


def _repartition_for_expansion(
    rows: DataFrame, keys: Sequence[str], n_cells: int
) -> DataFrame:
    """Repartition for the expanded size, ``n_cells``, as Spark would size tasks by input bytes."""
    n_partitions = estimate_num_partitions(rows.sparkSession, n_cells)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )
