"""Tests for reading CSV files with schema inference. The malformed lines are synthetic."""

import csv
import random
from datetime import date

import pytest

from tests.odd_tables import build_inbox_rows
from tests.support import write_tables
from traitforge.plans.ingest.undeclared import import_csv_folder, import_undeclared_csv
from traitforge.sources.inference import read_numbered_lines, read_inferred
from traitforge.sources.records import merge_multiline_records
from traitforge.sources.store import latest
from traitforge.sources.tables import SchemaError


def write_csv_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, encoding="utf-8")
    return str(directory)


def test_unions_files_by_column_name_and_applies_type_overrides(spark, tmp_path):
    files = {
        "a.csv": "﻿zip,n,price\r\n07,01,2\r\n",
        "b.csv": "price,day,zip\n2.5,2024-02-29,7",
    }
    input_dir = write_csv_files(tmp_path, files)
    df = read_inferred(spark, input_dir, {"zip": "string", "day": "date"})
    assert dict(df.dtypes) == {
        "zip": "string",
        "n": "bigint",
        "price": "double",
        "day": "date",
    }
    assert sorted(df.select("zip", "n", "price", "day").collect()) == [
        ("07", 1, 2.0, None),
        ("7", None, 2.5, date(2024, 2, 29)),
    ]
    assert [row.zip for row in read_inferred(spark, input_dir).collect()] == [7, 7]
    with pytest.raises(SchemaError, match="Line 2 of .*b.csv: bad_value"):
        read_inferred(spark, input_dir, {"price": "int"})


def test_line_numbers_and_inferred_types_are_consistent_across_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    lines = ["n", *map(str, range(2000)), "", "0.5"]
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    input_dir = write_csv_files(tmp_path, {"long.csv": "\n".join(lines)})
    lines_df = read_numbered_lines(session, input_dir)
    assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
        enumerate(lines, 1)
    )
    assert len(lines_df.inputFiles()) > 8
    assert read_inferred(session, input_dir).dtypes == [("n", "double")]


def test_csv_import_writes_typed_tables_and_quarantines_bad_records(spark, tmp_path):
    files = {
        "sales 2024+/1.csv": 'channel,sum\n07,1\n7,"2\n7,2,3\nchannel,sum\n',
        "sales 2024+/2.csv": "sum,sum\n1,2\n",
        "users/1.csv": "uid,UID\n1,a\n",
    }
    report_df = import_csv_folder(
        spark, write_csv_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert sorted(report_df.collect()) == [
        ("sales 2024+", "channel", "string", 1, 3, 1, 1, 2),
        ("sales 2024+", "sum", "bigint", 1, 3, 1, 1, 1),
        ("users", "UID", "string", 1, 0, 1, 1, 1),
        ("users", "uid", "bigint", 1, 0, 1, 1, 1),
    ]
    snapshot = latest(spark, f"{tmp_path}/out/tables")
    assert snapshot.read("sales 2024+.parquet").collect() == [("07", 1)]
    assert sorted(row[1:] for row in snapshot.read("quarantine").collect()) == [
        ("1.csv", 3, '7,"2', "bad_quotes"),
        ("1.csv", 4, "7,2,3", "field_count"),
        ("2.csv", 2, "1,2", "bad_header"),
    ]


def test_rejects_lines_with_missing_or_conflicting_headers(spark, tmp_path):
    files = {
        ("risk_users", name): ["UID", "1"]
        for name in ("good", "headless", "two_headed")
    }
    lines = [
        row
        for row in build_inbox_rows(files)
        if (row["file_name"], row["line_no"]) != ("headless", 1)
    ]
    lines += [lines[0], {**lines[-2], "line_text": "Tag"}]
    report_df = import_undeclared_csv(spark, write_tables(tmp_path, export_lines=lines))
    assert report_df.collect() == [("risk_users", "UID", "bigint", 1, 2, 1, 1, 1)]
    assert import_undeclared_csv(spark, str(tmp_path), feeds=["absent"]).collect() == []


def test_multiline_fields_round_trip_across_partitions(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(row_id, "".join(rng.choices('aé"|,\n', k=8))) for row_id in range(300)]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter="|").writerows([("n", "long\nnote"), *rows])
    df = read_inferred(session, str(tmp_path), separator="|")
    assert df.dtypes == [("n", "bigint"), ("long\nnote", "string")]
    assert sorted(df.collect()) == rows


def test_lines_of_malformed_or_oversized_records_are_not_merged(strained, tmp_path):
    files = {
        "unclosed.csv": '1,"a\n2,b',
        "misquoted.csv": '1,"a\n2,b\n3,"c',
        "oversized.csv": '1,"a\nb\nc\nd\ne\nf\ng\nh"',
    }
    input_dir = write_csv_files(tmp_path, {**files, "whole.csv": '1,"a\n\nb"\n2,c'})
    records_df = merge_multiline_records(
        read_numbered_lines(strained, input_dir), ["file_name"], max_chars=15
    )
    actual = {
        (name.rpartition("/")[2], line_no, text)
        for name, line_no, text in records_df.collect()
    }
    unmerged_lines = {
        (name, *line)
        for name in files
        for line in enumerate(files[name].split("\n"), 1)
    }
    assert actual == unmerged_lines | {
        ("whole.csv", 1, '1,"a\n\nb"'),
        ("whole.csv", 4, "2,c"),
    }


def test_csv_import_reads_multiline_records_when_enabled(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "in", {"notes/1.csv": 'n;note\n1;"a\n2;b"\n3;"c\n4;d\n'}
    )
    import_csv_folder(
        spark, input_dir, f"{tmp_path}/out", separator=";", multiline=True
    )
    snapshot = latest(spark, f"{tmp_path}/out/tables")
    assert sorted(snapshot.read("notes.parquet").collect()) == [(1, "a\n2;b"), (4, "d")]
    assert [row[2:] for row in snapshot.read("quarantine").collect()] == [
        (4, '3;"c', "bad_quotes")
    ]
