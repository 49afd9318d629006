"""Tests that steps that explode rows after a shuffle scale their task count with input size."""

import pytest

from tests.support import collect_sorted_rows
from traitforge.operators import profiles, skew
from traitforge.operators.combinations import Combinations
from traitforge.operators.links import LinkGraph

N_USERS = 1_000


@pytest.fixture
def log(spark, monkeypatch):
    """Return a log with two events per user (4,000 cells) and limit each task to 100 cells."""
    monkeypatch.setattr(skew, "CELLS_PER_TASK", 100)
    return spark.range(2 * N_USERS).selectExpr(
        "id DIV 2 AS uid", "id AS ip", "id DIV 4 AS mac"
    )


def test_completeness_counts_use_bounded_partitions(log):
    counts_df = profiles.completeness_counts(log, ["uid"], ["ip", "mac"])
    assert counts_df.rdd.getNumPartitions() >= 40
    expected_per_user = [("ip", 2, 2, 2), ("mac", 2, 2, 1)]
    assert sorted(collect_sorted_rows(counts_df)) == [
        (uid, *row) for uid in range(N_USERS) for row in expected_per_user
    ]


def test_edges_and_combinations_use_bounded_partitions(log):
    graph = LinkGraph(log.selectExpr("*", "'home' AS wifi"), ["ip", "mac", "wifi"])
    combinations = Combinations.find(graph, {"mac": ["ip", "wifi"]})
    assert (
        len(graph.edges.inputFiles()) >= 60
        and len(combinations.holders.inputFiles()) >= 40
    )
    fanouts_df = (
        combinations.fanout().long("of", "to").select("to", "fanout_sum").distinct()
    )
    assert collect_sorted_rows(fanouts_df) == [("ip", 4), ("wifi", 1)]
