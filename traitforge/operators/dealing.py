"""Partition rows by key once and reuse the partitioning across aggregations and joins on that key.

Non-hot keys are hash-partitioned into buckets, which Spark still recognizes after they are written
to storage. Rows with hot keys stay spread across partitions, as in ``skew``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from traitforge.operators.reshape import union_all
from traitforge.operators.skew import SkewedFrame, Transform, estimate_num_partitions
from traitforge.runtime import materialize, new_scratch_path, run_concurrently
from traitforge.sources.buckets import default_buckets, read_bucketed, write_bucketed

# Smaller buckets are not worth the overhead of a separate task and file.
MIN_CELLS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: ``count`` hash buckets on ``keys``, each sorted by those keys when stored."""

    keys: Sequence[str]
    count: int

    @classmethod
    def sized(cls, spark: SparkSession, keys: Sequence[str], n_cells: int) -> "Buckets":
        """Choose a bucket count so each bucket fits in a task when the data expands to ``n_cells``."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_cells // MIN_CELLS_PER_BUCKET
        )
        # Spark does not treat a single partition as bucketed.
        return cls(keys, estimate_num_partitions(spark, n_cells) or max(2, parallelism))

    def matching_shuffles(self, spark: SparkSession) -> "Buckets":
        """Round the bucket count up to a divisor or multiple of the session's shuffle partitions.

        This keeps the file count low when storing the result of a plain ``groupBy`` on the keys.
        """
        n_partitions = default_buckets(spark)
        divisors = (
            count
            for count in range(self.count, n_partitions)
            if n_partitions % count == 0
        )
        return replace(
            self,
            count=next(divisors, n_partitions * math.ceil(self.count / n_partitions)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning matches."""
        return df.repartition(self.count, *self.keys)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as bucketed files. Each task should hold only a few buckets."""
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession)
        write_bucketed(df, path, self.keys, self.count, compact=True)
        return read_bucketed(spark, path, df.schema, self.keys, self.count)


@dataclass(frozen=True)
class Dealt:
    """A DataFrame split into bucketed ``ordinary`` rows and ``hot`` rows for any ``hot_keys``."""

    ordinary: DataFrame
    hot: DataFrame | None
    buckets: Buckets
    hot_keys: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, buckets: Buckets, loads: DataFrame | None = None
    ) -> "Dealt":
        """Partition ``df`` into ``buckets``, isolating hot keys. See ``SkewedFrame`` for ``loads``."""
        return cls(
            df, None, buckets, SkewedFrame(df, buckets.keys, loads).hot_keys
        ).alike(df)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def alike(self, df: DataFrame, n_cells: int = 0) -> "Dealt":
        """Partition another DataFrame the same way, splitting buckets if its ``n_cells`` requires it."""
        keys = list(self.buckets.keys)
        n_buckets = self.buckets.count
        n_tasks = n_buckets * math.ceil(
            (estimate_num_partitions(df.sparkSession, n_cells) or n_buckets) / n_buckets
        )
        ordinary = df if self.hot_keys is None else df.join(self.hot_keys, keys, "anti")
        return replace(
            self, ordinary=ordinary.repartition(n_tasks, *keys), hot=self.hot_in(df)
        )

    def hot_in(self, df: DataFrame) -> DataFrame | None:
        """Return the rows of ``df`` that have a hot key, or None if there are no hot keys."""
        if self.hot_keys is None:
            return None
        return df.join(self.hot_keys, list(self.buckets.keys), "semi")

    def map(self, transform: Transform) -> "Dealt":
        """Apply ``transform``, which must preserve the keys and never combine rows across keys."""
        hot = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot)

    def union(self, other: "Dealt") -> "Dealt":
        """Union with rows partitioned by ``alike``, filling missing columns with nulls."""
        hot = None if self.hot is None else union_all([self.hot, other.hot])
        return replace(
            self, ordinary=union_all([self.ordinary, other.ordinary]), hot=hot
        )

    def stored(self) -> "Dealt":
        """Materialize the ordinary and hot rows in the shared scratch directory."""
        ordinary, hot = run_concurrently(
            self.ordinary.sparkSession,
            lambda: self.buckets.store(self.ordinary),
            lambda: None if self.hot is None else materialize(self.hot),
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def per_key(
        self, aggregate: Transform, aggregate_hot: Transform | None = None
    ) -> DataFrame:
        """Aggregate to a few rows per key, then bucket the hot-key results and union them with the rest.

        The constraints of ``map`` apply. Pass ``aggregate_hot`` if ``aggregate`` would move all
        rows of a key into one task, as a window function does.
        """
        aggregated = aggregate(self.ordinary)
        if self.hot is None:
            return aggregated
        return aggregated.unionByName(
            self.buckets.deal((aggregate_hot or aggregate)(self.hot))
        )
