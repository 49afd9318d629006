"""Tests that rows bucketed once by user are not reshuffled for each feature."""

import pytest

from tests.support import collect_sorted_rows
from tests.test_plans import count_shuffles
from traitforge.operators import categories, profiles, repeats, skew
from traitforge.operators.combinations import Combinations
from traitforge.operators.dealing import Buckets, Dealt
from traitforge.operators.features import assemble_features, from_columns
from traitforge.operators.links import LinkGraph
from traitforge.runtime import materialize, create_small_table


@pytest.fixture(scope="module")
def log(spark):
    """Return events for 20 users, with a unique IP per event and one device per pair of users."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(40).selectExpr(
        "id DIV 2 AS uid", "id AS ip", "id DIV 4 AS mac"
    )


def test_link_features_shuffle_only_to_aggregate_by_user(log):
    combinations = Combinations.find(LinkGraph(log, ["ip", "mac"]), {"mac": ["ip"]})
    fanouts = combinations.fanout().features({"fanout_max": "{partner}_per_{link}"})
    cooccurrences = combinations.cooccurrence().features(
        {"users_sum": "{link}_to_{partner}"}
    )
    assert count_shuffles(fanouts.rows) == count_shuffles(cooccurrences.rows) == 1
    assert sorted(collect_sorted_rows(fanouts.wide())) == [
        (uid, 4) for uid in range(20)
    ]
    assert sorted(collect_sorted_rows(cooccurrences.wide())) == [
        (uid, 2) for uid in range(20)
    ]


def test_hot_users_are_aggregated_before_bucketing(log, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ABOVE", 2)
    events = log.selectExpr("greatest(uid, 17) AS uid", "ip")
    buckets = Buckets(["uid"], 3)
    bucketed = Dealt.of(events, buckets).stored()
    assert (bucketed.ordinary.count(), bucketed.hot.count()) == (4, 36)
    counts = from_columns(profiles.distinct_counts(bucketed, ["uid"], ["ip"]), ["uid"])
    # All three shuffles come from the hot user: two for partial counts and one for bucketing.
    assert count_shuffles(buckets.deal(counts.wide()).groupBy("uid").max()) == 3
    users = log.sparkSession.range(17, 21).toDF("uid")
    feature_table = assemble_features(
        users, [counts.stored(buckets)], fill=-1, buckets=buckets
    )
    assert count_shuffles(feature_table.rows) == 1
    assert collect_sorted_rows(feature_table.wide()) == [
        (17, 36),
        (18, 2),
        (19, 2),
        (20, -1),
    ]


@pytest.mark.parametrize(
    ("needed", "matching"), [(2, 2), (3, 4), (5, 8), (8, 8), (17, 24)]
)
def test_bucket_count_aligns_with_eight_shuffle_partitions(spark, needed, matching):
    assert Buckets(["uid"], needed).matching_shuffles(spark).count == matching


def test_duplicate_detection_uses_truncated_hashes(log, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        repeats, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    assert repeats.find_duplicate_rows(log, ["mac"], "ip").count() == 40
    assert [
        0 <= digest < 2**40 for digest, _ in collect_sorted_rows(materialized[0])
    ] == [True] * 10


def test_values_resembling_separators_or_nulls_are_counted_as_distinct(spark):
    texts = [None, "", "~", ",", "~s", "~e", "~,", ",~", ",", None]
    rows = [(1, "home", text, "last") for text in texts]
    graph = LinkGraph(
        create_small_table(spark, rows, "uid long, ip string, a string, b string"),
        ["ip"],
    )
    counts = graph.propagated_counts({"ip": ["a", "b"]}).long("link", "of")
    assert collect_sorted_rows(counts) == [
        (1, "ip", "a", 80, 70),
        (1, "ip", "b", 100, 10),
    ]


def test_propagated_features_reuse_edges_of_bucketed_log(log):
    bucketed = Dealt.of(log, Buckets(["uid"], 2)).stored()
    assert (
        count_shuffles(profiles.completeness_counts(bucketed, ["uid"], ["ip", "mac"]))
        == 0
    )
    assert count_shuffles(profiles.numeric_profile(bucketed, ["uid"], ["ip"])) == 0
    graph = LinkGraph(log, ["ip", "mac"], by_user=bucketed)
    counts = graph.propagated_counts({"mac": ["ip"]}).features({"distinct_sum": "ips"})
    stats = graph.propagated_stats(["ip"], ["mac"]).features({"avg_max": "last_ip"})
    assert count_shuffles(counts.rows) == count_shuffles(stats.rows) == 1
    assert sorted(collect_sorted_rows(counts.wide())) == [(uid, 8) for uid in range(20)]
    assert sorted(collect_sorted_rows(stats.wide())) == [
        (uid, uid // 2 * 4 + 3) for uid in range(20)
    ]
    exposure = graph.sharing_exposure(["mac"]).select("link", "shared_sum")
    assert collect_sorted_rows(exposure) == [("mac", 1)] * 20


def test_histogram_stats_do_not_shuffle_bucketed_counts(log):
    bucketed = Dealt.of(log, Buckets(["uid"], 2))
    counts = bucketed.per_key(
        lambda df: categories.category_counts(df, ["uid"], ["ip", "mac"])
    )
    stats = categories.histogram_stats(
        bucketed.buckets.store(counts), ["uid"], n_tasks=2
    )
    assert count_shuffles(stats) == 0
    assert (
        collect_sorted_rows(stats.select("attribute", "median_count"))
        == [("ip", 1)] * 20 + [("mac", 2)] * 20
    )
