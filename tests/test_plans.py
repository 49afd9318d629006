"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re
from traitforge.operators import categories, ordering, profiles
from traitforge.plans.demographics.apps import app_token_counts
from traitforge.plans.risk.columns import OPERATION_COLUMNS
from traitforge.plans.risk.events import (
    operation_enrichment,
    operation_value_popularity,
)
from traitforge.plans.risk.profiles import geo_extent
from traitforge.plans.risk.screening import class_weights
from traitforge.runtime import materialize
from traitforge.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"Exchange (?:hash|range|Single)", get_executed_plan(df)))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert (
        get_executed_plan(geo_extent(spark, small_dir)).count(
            "struct<uid:bigint,geo_code:string>"
        )
        == 2
    )
    assert "PushedFilters: [In(tag, [0,1])]" in get_executed_plan(
        class_weights(spark, small_dir)
    )


def test_enrichment_with_small_lookups_avoids_shuffles(spark, small_dir):
    for job in (operation_enrichment, operation_value_popularity, app_token_counts):
        assert count_shuffles(job(spark, small_dir)) == 0


def test_twelve_large_lookups_share_shuffles(strained, small_dir):
    assert count_shuffles(operation_value_popularity(strained, small_dir)) == 4


def test_shuffle_count_is_independent_of_column_count(strained, small_dir):
    log_df = read_table(strained, small_dir, OPERATION_COLUMNS.table)
    for columns in (["ip1"], OPERATION_COLUMNS.attributes):
        # One shuffle for rows with non-skewed user keys, and two for the hot keys' partial counts.
        assert (
            count_shuffles(profiles.completeness_counts(log_df, ["uid"], columns)) == 3
        )


def test_only_hot_key_values_are_range_partitioned(strained, small_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    profiles.numeric_profile(
        read_table(strained, small_dir, OPERATION_COLUMNS.table), ["uid"], ["day_no"]
    )
    assert [df.select("uid").distinct().count() for df in materialized_dfs] == [3]


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir):
    top_k_df = categories.top_k(
        read_table(spark, small_dir, OPERATION_COLUMNS.table), {"ip1": 3, "wifi": 5}
    )
    assert re.search(r"WindowGroupLimit .*, 5, Partial", get_executed_plan(top_k_df))
