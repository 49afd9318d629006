"""Tests that skew handling redistributes hot keys without changing results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from traitforge.operators.dictionaries import translate
from traitforge.operators.distributions import exact_quantiles
from traitforge.operators.ordering import rank_rows, running_totals
from traitforge.operators.skew import SkewedFrame, skew_aware_lookup
from traitforge.runtime import materialize, create_small_table

N_ROWS = 3_000


def largest_partition_share(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    return max(size for _, size in partition_sizes_df.collect()) / df.count()


@pytest.fixture(scope="module")
def facts(strained):
    """Return a skewed fact table where half the rows have key 0 and a quarter have a null key."""
    key = F.expr("CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 0 END")
    return strained.range(N_ROWS, numPartitions=3).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot key listed", "hot key unlisted"]
)
def test_skew_join_matches_regular_join(strained, facts, how, first_key):
    lookup_df = strained.range(first_key, 500).selectExpr("id AS key", "-id AS entry")
    assert collect_sorted_rows(
        SkewedFrame(facts, ["key"]).join(lookup_df, how)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(strained, facts):
    lookup_df = materialize(facts.groupBy("key").count())
    assert largest_partition_share(facts.join(lookup_df, "key", "left")) >= 0.5
    assert (
        largest_partition_share(
            skew_aware_lookup(facts, lookup_df, ["key"], load="count")
        )
        < 0.25
    )
    non_null_facts = SkewedFrame(facts.dropna(), ["key"])
    assert largest_partition_share(non_null_facts.per_key(lambda df: df)) < 0.25


def test_unmatched_hot_key_is_spread_across_partitions(strained, facts):
    lookup_df = materialize(
        strained.range(1, 500).selectExpr("id AS key", "-id AS entry")
    )
    assert (
        largest_partition_share(
            skew_aware_lookup(facts, lookup_df, ["key"], load="n_rows")
        )
        < 0.25
    )


@pytest.mark.parametrize("threshold", ["-1", "400", "10m"], ids=["no", "one", "both"])
def test_translate_result_is_independent_of_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(n % 2, None if n % 7 == 0 else f"v{n % 60}", "same") for n in range(200)]
    entries = [("few", "0", -1, 100), *[("many", f"v{n}", n, 3) for n in range(50)]]
    lookup_df = create_small_table(
        session, entries, "column_name string, value string, entry int, n_rows long"
    )
    result_df = translate(
        create_small_table(session, rows, "few int, many string, kept string"),
        materialize(lookup_df),
        {"few": "few_entry", "many": "many_entry"},
    )
    mapping = {value: entry for _, value, entry, _ in entries}
    assert_same_rows(
        result_df,
        [
            (passthrough, mapping.get(str(a)), mapping.get(b))
            for a, b, passthrough in rows
        ],
    )


def test_running_totals_carry_across_range_partitions(strained):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.randrange(-3, 9))
        for n in range(300)
    ]
    df = create_small_table(
        strained, rng.sample(rows, len(rows)), "g string, n int, x int"
    )
    expected = []
    for group in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        cumulative_sums = list(accumulate(x for _, _, x in group_rows))
        expected += [
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_rows, cumulative_sums)
        ]
    assert_same_rows(
        running_totals(df, [F.desc("n")], {"x": F.col("x")}, ["g"]), expected
    )


def test_global_ranking_avoids_single_partition(strained):
    ranked_df = rank_rows(strained.range(N_ROWS), ["id"])
    assert ranked_df.filter("rank <> id + 1").isEmpty()
    assert largest_partition_share(ranked_df.filter("rank > 0")) < 0.4
    assert (
        "SinglePartition"
        not in ranked_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rank_rows(strained.range(0), ["id"]).isEmpty()


def test_quantile_interpolation_matches_numpy(strained):
    rng = random.Random(0)
    groups = {"big": rng.choices(range(-50, 400), k=500), "two": [1, 4], "one": [9]}
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    quantiles = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    df = create_small_table(strained, [*rows, ("none", None)], "g string, x int")
    expected = [
        (name, *np.quantile(x, [*quantiles.values()])) for name, x in groups.items()
    ]
    result_df = exact_quantiles(df, ["g"], "x", quantiles)
    assert_same_rows(result_df, [*expected, ("none", None, None, None, None)])
