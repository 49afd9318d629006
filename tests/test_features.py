"""Tests for feature operators, using a ten-row event log with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from traitforge.operators import categories, profiles, tokens
from traitforge.operators.combinations import Combinations
from traitforge.operators.features import (
    outer_join_features,
    assemble_features,
    from_columns,
    pivot_features,
    safe_name,
)
from traitforge.operators.links import LinkGraph
from traitforge.operators.repeats import find_duplicate_rows
from traitforge.runtime import materialize, create_small_table

EVENTS = [
    (1, "login", "A", "x", 1),
    (1, "login", "A", "y", 2),
    (1, "pay", "B", "x", 4),
    (1, None, None, "x", 10),
    (2, "login", "A", "x", 3),
    (2, "pay", "A", None, 3),
    (2, "view", "C", "z", 3),
    (3, "login", "A", "y", 1),
    (3, "login", "B", "x", 2),
    (4, None, None, None, 5),
]


@pytest.fixture(scope="module")
def log(spark):
    return create_small_table(
        spark, EVENTS, "uid long, mode string, ip string, mac string, amount long"
    )


@pytest.fixture(scope="module")
def lists(spark):
    rows = [(1, ["aa", "bb"]), (2, ["aa", "cc", "cc"]), (3, ["aa"])]
    return create_small_table(spark, rows, "uid long, tokens array<string>")


def assert_per_user(df, **expected):
    rows_by_uid = {row["uid"]: row for row in df.collect()}
    for column, values in expected.items():
        actual = [
            rows_by_uid[uid][column] if uid in rows_by_uid else None
            for uid in range(1, len(values) + 1)
        ]
        assert actual == [pytest.approx(value, abs=1e-6) for value in values], column


def test_counts_skip_nulls(log):
    counts_df = profiles.completeness_counts(log, ["uid"], ["mode"])
    assert_per_user(
        counts_df, n_rows=[4, 3, 2, 1], n_filled=[3, 3, 2, 0], n_distinct=[2, 3, 1, 0]
    )


def test_numeric_profile_handles_constant_and_small_groups(log):
    assert_per_user(
        profiles.numeric_profile(
            log.withColumn("amount", F.col("amount") / 1), ["uid"], ["amount"]
        ),
        median_value=[3, 3, 1.5, 5],
        std_value=[4.031129, 0, 0.707107, None],
        skew_value=[1.469335, 0, None, None],
    )


def test_topk_encoding_counts_nulls_as_other(log):
    top_values = categories.kept_values(categories.top_k(log, {"mode": 1}), {"mode": 1})
    assert top_values == {"mode": ["login"]}
    assert_per_user(
        categories.topk_encoding(log, ["uid"], top_values),
        other_share=[0.5, 2 / 3, 0, 1],
    )
    all_other_df = categories.topk_encoding(log, ["uid"], {"mode": []})
    assert_per_user(all_other_df, kept_counts=[[]] * 4, other_count=[4, 3, 2, 1])


@pytest.mark.parametrize("k", [6, categories.MAX_WINDOW_TOP_K + 1])
def test_top_k_breaks_ties_numerically_not_lexicographically(log, k):
    top_values = categories.kept_values(
        categories.top_k(log, {"amount": k}), {"amount": k}
    )
    assert top_values == {"amount": ["3", "1", "2", "4", "5", "10"]}


def test_exceeding_max_categories_raises_instead_of_truncating(log, monkeypatch):
    monkeypatch.setattr(categories, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="more than 2 categories"):
        categories.fit_categories(log, ["mode"])


def test_popularity_and_propagation_are_weighted_by_event_count(log):
    graph = LinkGraph(log, ["ip"])
    assert_per_user(
        graph.popularity_profile(),
        mean_users=[8 / 3, 7 / 3, 2.5, None],
        mode_users=[3, 3, 2, None],
    )
    counts = graph.propagated_counts({"ip": ["uid"]})
    stats = graph.propagated_stats(["amount"])
    assert_per_user(counts.long("via", "of"), distinct_sum=[8, 7, 5, 0])
    assert_per_user(stats.long("via", "of"), avg_max=[10 / 3, 3, 3.5, None])


def test_graph_features_count_each_distinct_value_once(log):
    graph = LinkGraph(log.union(log), ["ip"])
    assert_per_user(
        graph.sharing_exposure(),
        shared_sum=[3, 2, 3, None],
        shared_ratio=[1 / 3, 0.4, 1 / 3, None],
    )
    assert_per_user(graph.neighbour_degree(), users_sum=[5, 4, 5, 0])
    pairs = Combinations.find(LinkGraph(graph.log, ["ip", "mac"]), {"ip": ["mac"]})
    assert_per_user(pairs.fanout().long("of", "to"), fanout_sum=[3, 3, 3, 0])
    assert_per_user(pairs.cooccurrence().long("of", "to"), users_sum=[6, 3, 4, 0])


def test_combinations_with_same_concatenation_do_not_collide(spark):
    log_df = create_small_table(
        spark,
        [(1, "a", "bc"), (2, "ab", "c"), (3, "a1:b", "c")],
        "uid long, x string, y string",
    )
    pairs = Combinations.find(LinkGraph(log_df, ["x", "y"]), {"x": ["y"]})
    assert_per_user(pairs.cooccurrence().long("of", "to"), users_sum=[1, 1, 1])


def test_cooccurrence_plan_has_no_join_even_with_shared_combinations(strained):
    log_df = create_small_table(
        strained, EVENTS, "uid long, mode string, ip string, mac string, amount long"
    )
    pairs = Combinations.find(LinkGraph(log_df, ["ip", "mac"]), {"ip": ["mac"]})
    result_df = pairs.cooccurrence().long("of", "to")
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_per_user(result_df, users_sum=[6, 3, 4, 0])


@pytest.mark.parametrize(
    "n_digests", [5, 2**62], ids=["colliding digests", "distinct digests"]
)
def test_duplicate_detection_is_exact_regardless_of_hash_collisions(
    strained, monkeypatch, n_digests
):
    monkeypatch.setattr("traitforge.operators.repeats.MAX_ROWS_TOGETHER", 2)
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: original_xxhash64(*cols) % n_digests
    )
    keys = ["hot"] * 4 + ["twice"] * 2 + [None] * 2 + [f"once{n}" for n in range(30)]
    df = materialize(
        create_small_table(strained, enumerate(keys), "uid long, key string")
    )
    expected = [
        (uid, key, keys.count(key), uid in (0, 4)) for uid, key in enumerate(keys[:6])
    ]
    assert collect_sorted_rows(find_duplicate_rows(df, ["key"], "uid")) == expected


def test_tfidf_sums_and_padded_sequences(lists):
    assert_per_user(tokens.tfidf_sums(lists, "uid"), tfidf_sum=[1.369579, 1.242273, 1])
    vocabulary_df = tokens.build_frequency_vocabulary(lists)
    assert_per_user(
        tokens.padded_sequences(lists, vocabulary_df, 2),
        token_ids=[[1, 3], [2, 2], [0, 1]],
    )
    filtered_vocabulary_df = vocabulary_df.filter("token <> 'cc'")
    assert_per_user(
        tokens.padded_sequences(lists, filtered_vocabulary_df, 2),
        token_ids=[[1, 3], [0, 1], [0, 1]],
    )


def test_each_token_has_unique_id(lists):
    encoded_df, vocabulary_size = tokens.bags(lists)
    assert vocabulary_size == 3
    assert collect_sorted_rows(encoded_df) == [(1, [0, 2]), (2, [0, 1, 1]), (3, [0])]


def test_feature_blocks_are_joined_by_key(spark, log):
    counts_df = categories.category_counts(log, ["uid"], ["mode"])
    pivot_block = pivot_features(
        counts_df, ["uid"], ["category"], ["view", "pay"], {"n_rows": "mode_{}"}
    )
    extra_block = from_columns(
        create_small_table(spark, [(2, 7), (9, 8)], "uid long, extra int"), ["uid"]
    )
    joined_df = outer_join_features([pivot_block, extra_block]).wide()
    assert joined_df.columns == ["uid", "mode_view", "mode_pay", "extra"]
    assert collect_sorted_rows(joined_df) == [
        (1, None, 1, None),
        (2, 1, 1, 7),
        (9, None, None, 8),
    ]
    spine_df = create_small_table(spark, [(1,), (5,)], "uid long")
    assert collect_sorted_rows(
        assemble_features(spine_df, [pivot_block, extra_block], fill=0).wide()
    ) == [(1, 0, 1, 0), (5, 0, 0, 0)]
    with pytest.raises(ValueError, match="not unique: extra"):
        outer_join_features([extra_block, extra_block])


def test_similar_values_get_different_column_names():
    names = [safe_name(value) for value in ("a.b", "a_b", "A_b", "a b", "", "é", "è")]
    assert len({name.lower() for name in names}) == len(names)
    assert all(f"x{name}".isidentifier() and name.isascii() for name in names)
