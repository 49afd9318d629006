"""End-to-end tests for the age and sex prediction jobs, evaluated on held-out rows."""

import inspect
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    read_records,
    collect_sorted_rows,
    write_tables,
)
from traitforge.plans.demographics import apps
from traitforge.sources.store import load_json, load_table


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("ages")


@pytest.fixture(scope="module")
def ages(medium_dir):
    return {row["uid"]: row["age"] for row in read_records(medium_dir, "age_users")}


@pytest.fixture(scope="module")
def two_tastes(tmp_path_factory):
    """Write synthetic users whose apps come from one of two disjoint groups, plus edge cases."""
    rng = random.Random(0)
    app_lists = {
        uid: "#".join(f"{'ab'[uid % 2]}{rng.randrange(8)}" for _ in range(12))
        for uid in range(200)
    }
    app_lists |= {200: None, 201: "#", 202: "rare#rare#a1", 203: app_lists[0].upper()}
    rows = [{"uid": uid, "apps": text} for uid, text in app_lists.items()]
    return write_tables(tmp_path_factory.mktemp("tastes"), user_apps=rows)


def majority_class_share(ages):
    class_counts = Counter(age for age in ages.values() if age is not None)
    return max(class_counts.values()) / class_counts.total()


def most_probable_class(scores):
    return int(np.argmax(scores)) + 1


def assert_distributions(rows, column, size):
    probabilities = np.array([row[column] for row in rows])
    assert probabilities.shape[1] == size and probabilities.min() >= 0
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_topics_separate_user_groups(spark, two_tastes):
    rows = sorted(apps.user_app_topics(spark, two_tastes).collect())
    assert_distributions(rows, "topics", 10)
    top_topics = [
        {most_probable_class(row.topics) for row in rows[group:200:2]}
        for group in (0, 1)
    ]
    assert not top_topics[0] & top_topics[1]
    assert [row[1:] for row in rows[200:202]] == [(0, [0.1] * 10)] * 2
    assert rows[203].topics == pytest.approx(rows[0].topics)


def test_co_installed_apps_have_similar_embeddings(
    spark, two_tastes, odd_dir, tmp_path
):
    rows = collect_sorted_rows(apps.app_embeddings(spark, two_tastes, str(tmp_path)))
    normalized = {
        token: np.array(vector) / np.linalg.norm(vector) for token, _, vector in rows
    }
    assert "rare" not in normalized and normalized["a0"].shape == (128,)
    intra_sims, inter_sims = (
        [normalized["a0"] @ normalized[f"{group}{n}"] for n in range(1, 8)]
        for group in "ab"
    )
    assert min(intra_sims) > max(inter_sims)
    assert (
        collect_sorted_rows(apps.app_embeddings(spark, odd_dir, str(tmp_path))) == rows
    )

    lookup_rows = sorted(
        apps.app_vector_lookup(spark, two_tastes, str(tmp_path)).collect()
    )
    embeddings = {token: vector for token, _, vector in rows}
    assert [row.token_id for row in lookup_rows] == list(range(len(lookup_rows)))
    assert all(
        row.vector == embeddings.get(row.token, [0] * 128) for row in lookup_rows
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_subsampling_matches_keep_probabilities(request, spark, strained, tables):
    input_dir = request.getfixturevalue(tables)
    records = read_records(input_dir, "user_apps")
    app_lists = {
        row["uid"]: list(filter(None, (row["apps"] or "").split("#")))
        for row in records
    }
    counts = Counter(token for tokens in app_lists.values() for token in tokens)
    threshold = 0.002 * sum(n for n in counts.values() if n >= 3)
    keep_probs = {
        t: min(1, (threshold / n) ** 0.5 + threshold / n) * (n >= 3)
        for t, n in counts.items()
    }

    rows = sorted(apps.frequent_app_subsampling(spark, input_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        (uid, len(tokens)) for uid, tokens in app_lists.items()
    )
    for row in rows:
        remaining_tokens = iter(app_lists[row.uid])
        assert all(token in remaining_tokens for token in row.kept)
        assert row.expected_kept == pytest.approx(
            sum(map(keep_probs.get, app_lists[row.uid]))
        )
    sampled_counts = Counter(token for row in rows for token in row.kept)
    for token, keep_prob in keep_probs.items():
        stddev = math.sqrt(counts[token] * keep_prob * (1 - keep_prob))
        assert abs(sampled_counts[token] - counts[token] * keep_prob) <= 5 * stddev

    rerun_sample, reseeded_sample = (
        [
            row.kept
            for row in sorted(
                apps.frequent_app_subsampling(strained, input_dir, **kwargs).collect()
            )
        ]
        for kwargs in ({}, {"seed": 1})
    )
    assert [row.kept for row in rows] == rerun_sample != reseeded_sample


def test_saves_category_positions_and_vocabulary(spark, odd_dir, tmp_path):
    apps.app_category_multihot(spark, odd_dir, str(tmp_path))
    categories = sorted(
        {row["category"] for row in read_records(odd_dir, "app_categories")} - {None}
    )
    positions = {category: index for index, category in enumerate(categories)}
    saved = load_json(spark, f"{tmp_path}/category_positions")
    assert saved == {"size": len(categories), "positions": positions}
    counts_df = apps.app_token_counts(spark, odd_dir, str(tmp_path)).select(
        "token", "token_no"
    )
    vocabulary_df = load_table(spark, f"{tmp_path}/vocabulary").select(
        "token", "token_id"
    )
    assert collect_sorted_rows(vocabulary_df) == collect_sorted_rows(
        counts_df.distinct()
    )
