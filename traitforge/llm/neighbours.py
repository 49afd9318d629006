"""Approximate nearest neighbours by cosine similarity, using an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of long sign hashes. A query descends to its longest matching prefix,
then ascends all trees together, one level at a time, collecting candidates and scoring them
exactly. It stops once a vector as close as the k-th best would have been found with the target
probability (Aumüller et al., 2019), so recall holds at any scale without tuning. The cost is
data-dependent: the less distinct a query's neighbours are, the more levels it has to search.

The forest is partitioned into ranges by a prefix that all trees share, so each vector is stored
once. A query first probes the range of its own prefix. Results are merged after each pass, and only
unfinished queries probe further ranges, never the same one twice. A skewed range is split by id
into shards and its queries into blocks, and each task processes one shard and one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitforge.functions.values import finite
from traitforge.llm.batches import flatten_list_array, concat_ranges
from traitforge.llm.routing import PrefixRouter
from traitforge.operators.skew import SkewedFrame
from traitforge.runtime import materialize, ship_library

# A key is a one-byte tree number followed by the hash.
HASH_BITS = 56
MAX_TREES = 254
SHARD_ROWS = 2**14
BLOCK_ROWS = 2**14
# Each pass multiplies the total number of ranges an unfinished query may probe by this factor.
WIDENING_FACTOR = 16
VISITS_PER_BATCH = 2**20

_RANGE_KEYS = ["dimension", "prefix"]


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the neighbour search and its LSH forest.

    A query probes a neighbour's range with probability ``reach``, and finds the neighbour within
    that range with probability ``recall``.
    """

    k: int = 5
    recall: float = 0.97
    n_trees: int = 96
    seed: int = 0
    reach: float = 0.99

    def __post_init__(self) -> None:
        if not 0 < self.reach < 1:
            raise ValueError("Need a reach in (0, 1).")
        if not (self.k >= 1 and 0 < self.recall < 1 and 1 <= self.n_trees <= MAX_TREES):
            raise ValueError(
                f"Need k of 1 or more, a recall in (0, 1) and 1 to {MAX_TREES} trees."
            )

    def sure_from(self, depth: int) -> float:
        """Return the minimum cosine at which matching on ``depth`` bits meets the recall target."""
        per_tree_recall = 1 - (1 - self.recall) ** (1 / self.n_trees)
        return math.cos(math.pi * (1 - per_tree_recall ** (1 / depth)))


class HashForest:
    """An LSH forest over the vectors of one shard."""

    def __init__(self, vectors: np.ndarray, search: SearchConfig):
        self._search, n_trees = search, search.n_trees
        shape = (n_trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(search.seed).standard_normal(
            shape, np.float32
        )
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        keys = self.keys_of(vectors).ravel()
        order = np.argsort(keys)
        # Store the trees contiguously, with a sentinel key at each end.
        self._keys = np.concatenate([[np.uint64(0)], keys[order], [~np.uint64(0)]])
        self._rows = np.pad((order // n_trees).astype(np.int32), 1)
        self.n_scored = 0

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash key of each vector in each tree."""
        keys = np.empty((len(vectors), len(self._planes), 8), np.uint8)
        vectors_f32 = np.float32(vectors)
        for tree, planes in enumerate(self._planes):
            keys[:, tree, 0] = tree + 1
            keys[:, tree, 1:] = np.packbits(vectors_f32 @ planes > 0, axis=1)
        return keys.view(">u8")[:, :, 0].astype(np.uint64)

    def nearest(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        excluded: np.ndarray,
        bar: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and their cosines, skipping rows in the ``excluded`` mask.

        Ties go to the earlier row. ``bar`` is a known lower bound on the k-th best cosine.
        """
        seen = excluded.copy()
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        low = high = np.searchsorted(self._keys, keys)
        while True:
            min_xor = np.minimum(
                self._keys[low - 1] ^ keys, self._keys[high] ^ keys
            ).min()
            n_suffix_bits = int(min_xor).bit_length()
            depth = HASH_BITS - n_suffix_bits
            if depth < 0 or n_suffix_bits and bar >= self._search.sure_from(depth + 1):
                return top_rows, scores
            suffix_mask = np.uint64((1 << n_suffix_bits) - 1)
            next_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            next_high = np.searchsorted(self._keys, keys | suffix_mask, "right")
            is_candidate = np.zeros_like(seen)
            is_candidate[
                self._rows[
                    concat_ranges(np.append(next_low, high), np.append(low, next_high))
                ]
            ] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen = seen | is_candidate
            low = next_low
            high = next_high

            cosines = self._cosines(query, new_rows)
            meets_bound = cosines >= bar
            top_rows = np.append(top_rows, new_rows[meets_bound])
            scores = np.append(scores, cosines[meets_bound])
            top_k = np.lexsort((top_rows, -scores))[: self._search.k]
            top_rows, scores = top_rows[top_k], scores[top_k]
            if len(top_rows) == self._search.k:
                bar = max(bar, scores[-1])

    def _cosines(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum gives identical vectors exactly the same score.
        self.n_scored += len(rows)
        dot_products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        return dot_products / (self._norms[rows] * math.hypot(*query))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's neighbours: ``query_id``, ``rank``, ``vec_id``, exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, ties go
    to the smaller id, and only vectors of the same dimension are compared. Rows with a null id are
    dropped, as are vectors that are null, zero or contain a null or non-finite value. Rows with the
    same id and dimension are deduplicated, keeping the smallest vector. Other columns are ignored
    regardless of name, and empty input produces no rows.
    """
    ship_library(vectors.sparkSession)
    n_bits = math.ceil(math.log2(max(1, vectors.count() / SHARD_ROWS)))
    router = PrefixRouter(n_bits, search.reach, search.seed)
    index = materialize(
        _build_index(_clean_vectors(vectors), router, search.k), release_shuffles=True
    )

    probe_slice = slice(0, 1)
    pending = _clean_vectors(queries).withColumn("bar", F.lit(-math.inf))
    routed = materialize(_route_queries(pending, router, probe_slice))
    neighbours = _select_top_k(_ascend(index, routed, search), search.k)
    while probe_slice.stop < 2**n_bits:
        neighbours = materialize(neighbours, release_shuffles=True)
        kth_scores = neighbours.filter(F.col("rank") == search.k).selectExpr(
            "query_id AS id", "score AS bar"
        )
        pending = (
            routed.drop("bar", "prefixes")
            .join(kth_scores, "id", "left")
            .fillna(-math.inf, "bar")
        )
        probe_slice = slice(probe_slice.stop, probe_slice.stop * WIDENING_FACTOR)
        routed = materialize(_route_queries(pending, router, probe_slice))
        if routed.isEmpty():
            break
        neighbours = _select_top_k(
            neighbours.drop("rank").union(_ascend(index, routed, search)), search.k
        )
    return neighbours


def _build_index(vectors: DataFrame, router: PrefixRouter, k: int) -> DataFrame:
    """Assign each vector the ``prefix`` of its range, dropping redundant duplicates.

    Identical vectors tie, so their k + 1 smallest ids are enough to answer any query. Spark applies
    this limit within each task before the shuffle, so duplicates do not create a hot key.
    """

    def assign_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, margins in _iter_batches_with_margins(batches, router, BLOCK_ROWS):
            yield batch.append_column(
                "prefix", pa.array(router.prefixes(margins), pa.int64())
            )

    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    pruned = (
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    return pruned.mapInArrow(assign_prefixes, _extend_schema(pruned, "prefix bigint"))


def _route_queries(
    queries: DataFrame, router: PrefixRouter, probe_slice: slice
) -> DataFrame:
    """Add the ``prefixes`` to probe next, dropping queries whose score bound ``bar`` needs none."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, margins in _iter_batches_with_margins(
            batches, router, max(1, VISITS_PER_BATCH // probe_slice.stop)
        ):
            probes = [
                router.visits(*args, probe_slice)
                for args in zip(margins, batch["bar"].to_pylist())
            ]
            yield batch.append_column(
                "prefixes", pa.array(probes, pa.list_(pa.int64()))
            )

    routed = queries.mapInArrow(
        route, _extend_schema(queries, "prefixes array<bigint>")
    )
    return routed.filter(F.size("prefixes") > 0)


def _ascend(index: DataFrame, routed: DataFrame, search: SearchConfig) -> DataFrame:
    """Find each query's top k in every shard it probes. Unprobed ranges are not shuffled."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            query_vectors = _to_scaled_matrix(block)
            ids = shard["id"].to_numpy()
            forest = HashForest(_to_scaled_matrix(shard), search)
            query_bounds = zip(block["id"].to_pylist(), block["bar"].to_pylist())
            for (query_id, min_score), query, keys in zip(
                query_bounds, query_vectors, forest.keys_of(query_vectors)
            ):
                rows, scores = forest.nearest(query, keys, ids == query_id, min_score)
                results += zip([query_id] * search.k, ids[rows], scores)
        fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))

    probes = routed.withColumn("prefix", F.explode("prefixes")).drop("prefixes")
    shard_counts = index.groupBy(*_RANGE_KEYS).agg(
        F.ceil(F.count("*") / SHARD_ROWS).alias("n_shards")
    )
    block_counts = probes.groupBy(*_RANGE_KEYS).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    )
    splits = materialize(shard_counts.join(block_counts, _RANGE_KEYS))
    shards, blocks = (
        SkewedFrame(df, _RANGE_KEYS).join(splits) for df in (index, probes)
    )
    shards = shards.withColumns(
        {"shard": _assign_bucket("n_shards"), "block": _explode_buckets("n_blocks")}
    )
    blocks = blocks.withColumns(
        {"shard": _explode_buckets("n_shards"), "block": _assign_bucket("n_blocks")}
    )
    group_keys = [*_RANGE_KEYS, "shard", "block"]
    grouped = shards.select(*group_keys, "id", "vector").groupBy(*group_keys)
    grouped = grouped.cogroup(
        blocks.select(*group_keys, "id", "vector", "bar").groupBy(*group_keys)
    )
    return grouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: finite(x).isNotNull())
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return (
        rows.filter(F.isnotnull("vec_id") & is_valid)
        .groupBy(
            F.col("vec_id").cast("long").alias("id"),
            F.size("embedding").alias("dimension"),
        )
        .agg(F.min("embedding").alias("vector"))
    )


def _assign_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count))


def _explode_buckets(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _extend_schema(rows: DataFrame, fields: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(fields)])


def _iter_batches_with_margins(
    batches: Iterator[pa.RecordBatch], router: PrefixRouter, max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of at most ``max_rows`` vectors of the same dimension, with their margins."""
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            for offset in range(0, len(dimension_batch), max_rows):
                chunk = dimension_batch.slice(offset, max_rows)
                yield chunk, router.margins(_to_scaled_matrix(chunk))


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix.

    Vectors are scaled by powers of two, which preserves cosines and avoids overflow when squaring.
    """
    vectors = (
        flatten_list_array(rows["vector"]).astype(np.float64).reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
