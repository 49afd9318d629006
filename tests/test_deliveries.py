"""Tests for exports, score files and late operations. Valid and corrupt lines are all synthetic."""

import math
from collections import defaultdict

import pytest

from tests.odd_tables import build_inbox_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_records,
    roc_auc,
    collect_sorted_rows,
    weighted_tpr,
    write_tables,
)
from traitforge.catalog import read_expected_sql
from traitforge.plans.risk.columns import OPERATION_COLUMNS
from traitforge.plans.risk.links import link_edge_merge
from traitforge.plans.risk.score_files import evaluate_score_file
from traitforge.sources.store import load_table, list_versions

EXPORTS = {
    ("risk_users", "train_0.csv"): [
        "UID,Tag",
        "007,1",
        '"8",""',
        "",
        "UID,Tag",
        ",1",
        "9,1,1",
    ],
    ("age_users", "test_0.csv"): ["1", "2,3", "3,2147483648", '4"', "5, 3"],
    ("user_behaviour", "all_0.csv"): [
        *[f"1,2,{number},,,,,," for number in ("1.5e1", "NaN", "-0.0", "0")],
        *[f"1,2,{number},,,,,," for number in ("1e999", "inf", ".5", "4 GB")],
    ],
    ("app_usage", "13_0.csv"): ['1,"a,""b""",5,1,1970-01-11', "1,a,5,1,2023-02-29"],
    ("app_usage", "x_0.csv"): ["1,a,5,1,2024-03-01"],
    ("device_apps", "all_0.tsv"): ["d1\ta,b", 'd2\t"é\t😀"', "d3,a"],
    ("device_labels", "train_0.csv"): ["d1"],
    ("notes", "all_0.csv"): ["1,2"],
}


def test_score_file_evaluation_reports_missing_and_invalid_scores(spark, tmp_path):
    valid_lines = ["1,0.2", "1,9E-1", "2,-0.0", "3,1.5", "4,0", "77,0.5"]
    invalid_lines = ["5,NaN", "5, 0.1", "5.0,0.1", "5,0,1", "5,1e999", "5,", "5"]
    files = {
        ("a", "0.csv"): ["UID,Tag", *valid_lines, "", *invalid_lines],
        ("b", "0.csv"): ["UID,Tag"],
    }
    folder = write_tables(
        tmp_path,
        score_lines=[
            {**line, "model": line["feed"]} for line in build_inbox_rows(files)
        ],
        risk_users=[
            {"uid": uid, "tag": tag} for uid, tag in enumerate([None, 1, 1, 0, 0, 0])
        ],
    )
    tags, scores = [1, 1, 0, 0], [0.9, 0, 1.5, 0]
    ranking_metrics = float(weighted_tpr(zip(range(1, 5), tags, scores))), roc_auc(
        tags, scores
    )
    log_loss = -(math.log(0.9) + 2 * math.log(1e-15)) / 4
    assert_same_rows(
        evaluate_score_file(spark, folder, folder),
        [
            ("a", 7, 1, 1, 1, 2, 2, *ranking_metrics, 0.5, log_loss),
            ("b", 0, 0, 5, 0, 0, 0, *[None] * 4),
        ],
    )
    quarantined = load_table(spark, f"{folder}/quarantine").collect()
    assert sorted(row.line_text for row in quarantined) == sorted(invalid_lines)


def test_late_and_undated_rows_are_merged_into_edges_exactly_once(
    spark, odd_dir, tmp_path
):
    on_time_rows = [
        row for i, row in enumerate(read_records(odd_dir, "operation_log")) if i % 10
    ]
    partial_dir = write_tables(tmp_path / "early", operation_log=on_time_rows)
    output_dir = str(tmp_path / "out")
    link_edge_merge(spark, partial_dir, output_dir, deliveries=2)
    for _ in range(2):
        edges = link_edge_merge(spark, odd_dir, output_dir, deliveries=2)
        assert_matches_sql(edges, read_expected_sql(link_edge_merge), odd_dir)
        assert len(list_versions(spark, f"{output_dir}/link_edges")) == 4
    with pytest.raises(ValueError, match="lacks rows that were merged before"):
        link_edge_merge(spark, partial_dir, output_dir)


def compute_expected_degrees(operations):
    users_by_value = defaultdict(list)
    values_by_user = defaultdict(list)
    for row in operations:
        for link in OPERATION_COLUMNS.graph_links:
            users_by_value[row["split"], link, row[link]].append(row["uid"])
            values_by_user[row["split"], row["uid"], link] += {row[link]} - {None}

    def compute_degree_stats(split, link, values):
        event_uids = [users_by_value[split, link, value] for value in set(values)]
        user_counts = [len(set(uids)) for uids in event_uids]
        mean = sum(user_counts) / len(user_counts) if user_counts else None
        return (
            len(values),
            sum(map(len, event_uids)),
            sum(user_counts),
            max(user_counts, default=None),
            mean,
        )

    return {
        key: compute_degree_stats(key[0], key[2], values)
        for key, values in values_by_user.items()
    }
