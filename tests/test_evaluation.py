"""Tests for data splits, evaluation metrics, score blending and sketches."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_records,
    roc_auc,
    read_saved_csv,
    collect_sorted_rows,
)
from traitforge.learning.evaluator import WeightedTprEvaluator
from traitforge.operators import metrics, sketches, splits
from traitforge.plans.demographics.classifiers import stratified_folds
from traitforge.plans.risk import estimates
from traitforge.plans.risk.columns import OPERATION_VALUE_LINKS
from traitforge.plans.risk.score_files import blend_score_files, rate_score_file
from traitforge.runtime import create_small_table
from traitforge.sources.store import load_json

SCORED_SCHEMA = "uid long, tag int, score double"


def write_score_file(directory, file_name, scores):
    path = directory / file_name
    path.write_text("UID,Tag\n" + "".join(f"{uid},{score}\n" for uid, score in scores))
    return str(path)


def test_folds_are_stratified_by_age_and_depend_on_seed(strained, odd_dir):
    rows = collect_sorted_rows(stratified_folds(strained, odd_dir))
    assert len(rows) == sum(
        row["age"] is not None for row in read_records(odd_dir, "age_users")
    )
    for age in {row[1] for row in rows}:
        for column_index, n_folds in ((2, 5), (3, 10)):
            fold_sizes = Counter(row[column_index] for row in rows if row[1] == age)
            assert (
                max(fold_sizes.values())
                - min(fold_sizes[fold] for fold in range(n_folds))
                <= 1
            )
    assert rows != collect_sorted_rows(stratified_folds(strained, odd_dir, seed=8))


def test_splits_ignore_row_order_and_partitioning(spark, strained):
    rows = [(uid, uid % 3) for uid in range(100)]
    df = create_small_table(spark, rows, "uid long, y int")
    reordered_df = create_small_table(
        strained, reversed(rows), "uid long, y int"
    ).repartition(5)
    roles = collect_sorted_rows(splits.assign_holdout_roles(df, "uid", "y"))
    assert roles == collect_sorted_rows(
        splits.assign_holdout_roles(reordered_df, "uid", "y")
    )
    assert Counter(role for *_, role in roles) == {"holdout": 30, "fit": 70}


def test_weighted_tpr_uses_first_rank_nearest_to_target_fpr(strained):
    positive_ranks = {1, 2, 4, 5, 8, 12, 15, 30, 500, 1010}
    scored_df = create_small_table(
        strained,
        [(n, int(n in positive_ranks), 1 / n) for n in range(1, 1011)],
        SCORED_SCHEMA,
    )
    assert_same_rows(
        metrics.operating_points(metrics.rate_curve(scored_df, "uid", "tag")),
        [
            (1, 3, 0.2, 0.001, 0.44),
            (5, 10, 0.5, 0.005, 0.44),
            (10, 17, 0.7, 0.01, 0.44),
        ],
    )
    probabilities = array_to_vector(F.array(1 - F.col("score"), "score"))
    weighted_tpr = WeightedTprEvaluator(label="tag").evaluate(
        scored_df.withColumn("probability", probabilities)
    )
    assert weighted_tpr == pytest.approx(0.44)


def test_auc_counts_ties_as_half(strained):
    rng = random.Random(0)
    rows = [
        (uid, rng.randrange(2), rng.choice([0.0, 0.2, 0.5, 1.0])) for uid in range(200)
    ]
    _, labels, scores = zip(*rows)
    losses = [
        -math.log(max(score if label else 1 - score, 1e-15)) for _, label, score in rows
    ]
    n_correct = sum((score >= 0.5) == label for _, label, score in rows)
    expected = (
        sum(labels),
        200 - sum(labels),
        roc_auc(labels, scores),
        n_correct / 200,
        sum(losses) / 200,
    )
    assert_same_rows(
        metrics.binary_metrics(
            create_small_table(strained, rows, SCORED_SCHEMA), "tag"
        ),
        [expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, 1, 0.5)]], ids=["no rows", "one class"])
def test_ranking_metrics_are_null_without_both_classes(spark, rows):
    scored_df = create_small_table(spark, rows, SCORED_SCHEMA)
    points_df = metrics.operating_points(metrics.rate_curve(scored_df, "uid", "tag"))
    assert_same_rows(
        points_df, [(target, None, None, None, None) for target in (1, 5, 10)]
    )
    assert metrics.binary_metrics(scored_df, "tag").first()[:3] == (len(rows), 0, None)


def test_prediction_report(spark):
    rows = [(1, [0.5, 0.5, 0.0]), (3, [0.5, 0.25, 0.25])]
    report_df = metrics.prediction_report(
        create_small_table(spark, rows, "y int, probabilities array<double>"), "y"
    )
    ln2 = math.log(2)
    expected = [
        (1, 1, 1.0, 0.0, ln2),
        (3, 1, 0.0, 4.0, 2 * ln2),
        (0, 2, 0.5, 2.0, 1.5 * ln2),
    ]
    assert_same_rows(report_df, expected)


def test_score_files_are_blended_by_key(spark, tmp_path):
    first_path = write_score_file(tmp_path, "first.csv", [(1, 0.2), (2, 0.4), (3, 0.9)])
    second_path = write_score_file(tmp_path, "second.csv", [(2, 0.9), (1, 0.3)])
    blend_score_files(spark, first_path, second_path, str(tmp_path))
    header, rows = read_saved_csv(tmp_path / "scores")
    assert header == ["UID", "Tag"]
    assert {uid: float(p) for uid, p in rows} == pytest.approx(
        {"1": 0.20345, "2": 0.464976}, 1e-5
    )
    mismatches = {"only_in_first": 1, "only_in_second": 0, "repeated": 0}
    assert load_json(spark, f"{tmp_path}/report") == {"users": mismatches}
    with pytest.raises(ValueError, match="do not match"):
        blend_score_files(
            spark, first_path, second_path, str(tmp_path), same_users=True
        )
    with pytest.raises(ValueError, match="'repeated': 1"):
        blend_score_files(
            spark,
            first_path,
            write_score_file(tmp_path, "x.csv", [(1, 0)] * 2),
            str(tmp_path),
        )


def test_perfect_predictions_yield_perfect_metrics(spark, odd_dir, tmp_path):
    scores = [
        (row["uid"], int(row["tag"] == 1))
        for row in read_records(odd_dir, "risk_users")
    ]
    path = write_score_file(tmp_path, "scores.csv", scores)
    assert rate_score_file(spark, odd_dir, str(tmp_path), path=path).first()[2:] == (
        1,
        1,
        0,
    )
    assert len(load_json(spark, f"{tmp_path}/report")["operating_points"]) == 3


def test_approx_distinct_user_counts_are_within_tolerance(spark, medium_dir):
    uids_by_key = defaultdict(list)
    for row in read_records(medium_dir, "operation_log"):
        for link in OPERATION_VALUE_LINKS:
            if row[link] is not None:
                uids_by_key[row["split"], link, row[link]].append(row["uid"])
    actual = collect_sorted_rows(estimates.approx_value_popularity(spark, medium_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(uids) for key, uids in uids_by_key.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(uids_by_key[row[:3]])), 0.05, 1)
        for row in actual
    )
    hot_key_df = spark.range(600_000).selectExpr("id % 200000 AS uid", "'hot' AS ip")
    assert sketches.approx_distinct_users(hot_key_df, "uid", ["ip"]).first()[
        -1
    ] == pytest.approx(2e5, 0.03)


def test_approx_quartiles_are_observed_values_within_rank_error(spark, medium_dir):
    groups = defaultdict(list)
    for row in read_records(medium_dir, "transaction_log"):
        for column in ("trans_amt", "bal"):
            if None not in (row["merchant"], row[column]):
                groups[row["split"], row["merchant"], column].append(row[column])
    actual = collect_sorted_rows(estimates.approx_merchant_medians(spark, medium_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(x) for key, x in groups.items()
    }
    for row in actual:
        sorted_values, n = sorted(groups[row[:3]]), row[3]
        for quantile, value in zip((0.25, 0.5, 0.75), row[4:]):
            ranks = range(
                bisect_left(sorted_values, value) + 1,
                bisect_right(sorted_values, value) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    ip_expr = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1100 = 1 THEN 'warm' ELSE string(id) END"
    log_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"{ip_expr} AS ip", "string(NULL) AS mac"
    )
    ((*key, n_non_null, estimate),) = collect_sorted_rows(
        sketches.frequent_values(log_df, ["ip", "mac"], 0.002)
    )
    assert (key, n_non_null) == (["ip", "hot"], 300_000)
    assert abs(estimate - 600) <= 150


def test_frequent_values_include_placeholders(spark, medium_dir):
    actual = {
        row[:2]
        for row in collect_sorted_rows(
            estimates.approx_frequent_values(spark, medium_dir)
        )
    }
    assert {
        ("mac1", "f" * 16),
        ("mac2", "f" * 16),
        ("device_code3", "0" * 16),
    } <= actual
