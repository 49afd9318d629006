"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, read_records, write_tables
from traitforge.catalog import read_expected_sql
from traitforge.streaming import jobs


def test_late_arriving_files_update_daily_totals(spark, odd_dir, tmp_path):
    usage_records = read_records(odd_dir, "app_usage")
    feed_dir = tmp_path / "feed"
    job = jobs.stream_usage_by_day
    feed_dir.mkdir()
    for batch_id, records in enumerate((usage_records[30:], usage_records[:30])):
        batch_dir = Path(
            write_tables(tmp_path / f"delivery{batch_id}", app_usage=records)
        )
        (feed_dir / f"{batch_id}.parquet").write_bytes(
            (batch_dir / "app_usage.parquet").read_bytes()
        )
        totals_df = job(spark, odd_dir, str(tmp_path / "out"), feed_dir=str(feed_dir))
        assert_matches_sql(
            totals_df, read_expected_sql(job), odd_dir if batch_id else str(batch_dir)
        )
