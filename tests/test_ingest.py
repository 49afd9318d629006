"""Tests for text file ingestion. All input lines, valid or malformed, are synthetic."""

import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import assert_same_rows, collect_sorted_rows, write_tables
from traitforge.plans.ingest.files import import_clean_files
from traitforge.plans.risk.events import risk_input_audit
from traitforge.runtime import create_small_table
from traitforge.sources.delimited import read_scores, read_with_header, write_csv
from traitforge.sources.schemas import TABLE_SCHEMAS
from traitforge.sources.tables import SchemaError, read_table


def operation(uid="1", day="2", device=""):
    return f"{uid},{day},07:00:00,,1,os,07,,{device}" + "," * 11


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('a0 ,"\\#\r\n\té\x00', max_size=5)] * 2), min_size=40)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    df = create_small_table(
        spark, [*rows, (None, None), ("\r\n", "\r")], "a string, b string"
    )
    write_csv(df.select("b", "a"), path, quote_all=True)
    expected = [tuple(text or None for text in row) for row in df.collect()]
    assert_same_rows(
        read_with_header(spark, path, df.schema, line_breaks=True), expected
    )


def test_imports_exported_files_as_input_tables(spark, tmp_path):
    columns = TABLE_SCHEMAS["operation_log"].names[-2::-1]
    exports = {
        "operation_log_train.csv": ",".join([*columns, "extra"])
        + "\nwx4g"
        + "," * 19
        + "7,x\n",
        "risk_users_train.csv": "Tag,UID\n1,7\n",
        "risk_users_test.csv": "uid,tag\n8,0.5\n",
        "age_users_train.csv": "1,3\n",
        "age_users_test.csv": "2\n",
        "app_usage_0.csv": "1,a,5,1,2024-03-01\n",
        "app_usage_13.csv": "1,007,,1,2024-03-02\n",
        "device_apps.tsv": "d1\ta,b\n",
    }
    for name, text in exports.items():
        (tmp_path / name).write_text(text)
    output_dir = str(tmp_path / "tables")
    row_counts = dict(import_clean_files(spark, str(tmp_path), output_dir).collect())
    assert (
        dict(import_clean_files(spark, str(tmp_path), output_dir).collect())
        == row_counts
    )
    assert {
        name: collect_sorted_rows(read_table(spark, output_dir, name))
        for name in row_counts
    } == {
        "operation_log": [(7, *[None] * 18, "wx4g", "train")],
        "risk_users": [(7, "train", 1), (8, "test", None)],
        "age_users": [(1, 3), (2, None)],
        "app_usage": [
            (1, "007", None, 1, date(2024, 3, 2), 13),
            (1, "a", 5, 1, date(2024, 3, 1), 0),
        ],
        "device_apps": [("d1", "a,b")],
    }


def test_schema_error_lists_missing_and_mistyped_columns(spark, odd_dir, tmp_path):
    input_dir = write_tables(tmp_path, transaction_log=[], risk_users=[])
    operations_df = read_table(spark, odd_dir, "operation_log").drop("wifi")
    invalid_df = operations_df.withColumn("day_no", operations_df.day_no.cast("string"))
    invalid_df.write.parquet(f"{input_dir}/operation_log.parquet")
    with pytest.raises(
        SchemaError, match="day_no is string, not int; operation_log.wifi is miss"
    ):
        risk_input_audit(spark, input_dir)
    (tmp_path / "scores.csv").write_text("UID,Score\n1,0.5\n")
    with pytest.raises(SchemaError, match="lacks Tag"):
        read_scores(spark, f"{input_dir}/scores.csv")
