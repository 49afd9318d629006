"""Test nearest-neighbour search with the hash-prefix forest against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import read_records
from traitforge.llm import jobs, neighbours
from traitforge.llm.neighbours import HashForest, SearchConfig, nearest_neighbours
from traitforge.llm.routing import PrefixRouter


def table(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    conflicting_names = [
        "id",
        "vector",
        "dimension",
        "bar",
        "shard",
        "rank",
        "score",
        "query_id",
        "a.b",
    ]
    columns += [pa.array([name] * len(vectors)) for name in conflicting_names]
    return spark.createDataFrame(
        pa.table(columns, names=["vec_id", "embedding", *conflicting_names])
    )


def cosine_similarities(vectors, query):
    return vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)


def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    vectors = np.random.default_rng(7).standard_normal((4000, 32))
    df = table(spark, range(4000), vectors.tolist())
    actual = sorted(nearest_neighbours(df, df.filter("vec_id % 50 = 0")).collect())
    hits = 0
    for query in range(0, 4000, 50):
        top_k, scores = [r for r in actual if r.query_id == query], cosine_similarities(
            vectors, vectors[query]
        )
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert [row.score for row in top_k] == pytest.approx(
            [scores[r.vec_id] for r in top_k], 1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: -row.score)
        hits += len({row.vec_id for row in top_k} & set(np.argsort(-scores)[1:6]))
    assert hits / len(actual) >= 0.95


def test_job_meets_target_recall_on_stored_embeddings(spark, medium_dir):
    records = read_records(medium_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in records]) for name in ("vec_id", "embedding")
    )
    expected = {
        (ids[query], neighbour_id)
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbour_id in ids[
            np.argsort(-cosine_similarities(vectors, vectors[query]))[1:6]
        ]
    }
    actual = (
        jobs.forest_neighbours(spark, medium_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(actual)


def test_finds_clustered_neighbours_after_scoring_few_candidates():
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((500, 64)).repeat(10, 0) + 0.3 * rng.standard_normal(
        (5000, 64)
    )
    forest = HashForest(vectors, SearchConfig())
    queries = range(0, 5000, 100)
    hits = 0
    for query, keys in zip(queries, forest.keys_of(vectors[::100])):
        indices, _ = forest.nearest(vectors[query], keys, np.arange(5000) == query)
        hits += len(
            set(indices)
            & set(np.argsort(-cosine_similarities(vectors, vectors[query]))[1:6])
        )
    assert hits >= 0.95 * 250 and forest.n_scored < 0.01 * 5000 * len(queries)


def test_shard_search_stops_early_with_high_score_threshold():
    vectors = np.random.default_rng(9).standard_normal((5000, 64))
    forest = HashForest(vectors, SearchConfig())
    forest.nearest(
        vectors[0], forest.keys_of(vectors[:1])[0], np.arange(5000) == 0, bar=0.9
    )
    assert forest.n_scored < 10


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    df = table(spark, range(400), [[0.1 * i for i in range(1, 20)]] * 400)
    result_df = nearest_neighbours(df, df.filter("vec_id = 2")).orderBy("rank")
    assert [row.vec_id for row in result_df.collect()] == [0, 1, 3, 4, 5]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e200, 1e200],
        [-1e-200, 0.0],
        [-1e-200, 0.0],
        [1.0, 0.0],
    ]
    df = table(
        spark, [0, 1, 2, 2, None, *range(10, 17)], valid_vectors + invalid_vectors
    )
    actual = sorted(nearest_neighbours(df, df).collect())
    expected_pairs = [(0, 1), (0, 2), (1, 0), (1, 2), (2, 1), (2, 0)]
    assert [(row.query_id, row.vec_id) for row in actual] == expected_pairs
    assert [row.score for row in actual[:2]] == pytest.approx([math.sqrt(0.5), -1])
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []


def test_expands_only_unresolved_queries_without_reprobing_ranges(spark, monkeypatch):
    passes, original_ascend = [], neighbours._ascend

    def spy_ascend(index, routed_df, config):
        passes.append(
            [(row.id, prefix) for row in routed_df.collect() for prefix in row.prefixes]
        )
        return original_ascend(index, routed_df, config)

    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "_ascend", spy_ascend)
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((320, 32)).repeat(10, 0) + 0.1 * rng.standard_normal(
        (3200, 32)
    )
    df = table(spark, range(3200), vectors.tolist())
    result_df = nearest_neighbours(df, df.filter("vec_id % 50 = 0")).select(
        "query_id", "vec_id"
    )
    expected = {
        (query, neighbour_id)
        for query in range(0, 3200, 50)
        for neighbour_id in np.argsort(-cosine_similarities(vectors, vectors[query]))[
            1:6
        ]
    }
    assert len(expected.intersection(result_df.collect())) >= 0.95 * len(expected)
    n_queries = 64
    n_ranges = 64
    probes = sum(passes, [])
    assert len(passes[0]) == n_queries > len(dict(passes[1]))
    assert len(set(probes)) == len(probes) < 0.15 * n_queries * n_ranges


@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.99])
def test_probed_ranges_meet_target_recall(cosine):
    pair = np.array([[1, 0], [cosine, math.sqrt(1 - cosine**2)]])
    hits = []
    for seed in range(1000):
        router = PrefixRouter(8, 0.9, seed)
        query_margins, neighbour_margins = router.margins(pair)
        hits.append(
            router.prefixes(neighbour_margins)
            in router.visits(query_margins, cosine, slice(0, 256))
        )
    assert 0.88 <= np.mean(hits) < 0.99


def test_passes_without_score_threshold_probe_every_range_once():
    router = PrefixRouter(6, 0.99)
    margins = np.array([0.5, -0.5, 0.0, 1.0, -2.0, 0.5])
    passes = [
        router.visits(margins, -math.inf, slice(*bounds))
        for bounds in [(0, 1), (1, 16), (16, 256)]
    ]
    assert passes[0].tolist() == [router.prefixes(margins)]
    assert sorted(np.concatenate(passes)) == list(range(64))


def test_splits_skewed_range_and_deduplicates_ids(strained, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 2)
    parallel_vectors = [[2.0**power, 0.0] for power in range(60)]
    df = table(strained, [*range(60), 0], [*parallel_vectors, [-1.0, 0.0]])
    result_df = nearest_neighbours(
        df, df.filter("vec_id IN (1, 2, 3, 4, 5)"), SearchConfig(k=60)
    )
    assert [row[::2] for row in sorted(result_df.collect())] == [
        (query, neighbour_id)
        for query in range(1, 6)
        for neighbour_id in [*range(1, 60), 0]
        if neighbour_id != query
    ]
