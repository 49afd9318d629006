"""Tests that saved results and merged tables are safe across interruptions and reruns."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import run_concurrently, collect_sorted_rows, write_tables
from traitforge import runtime
from traitforge.plans.demographics.apps import app_count_checkpoint
from traitforge.sources import store


def test_checkpoint_is_reused_until_refreshed(spark, tmp_path):
    old_input_dir = write_tables(
        tmp_path / "before", user_apps=[{"uid": 1, "apps": "a#b"}]
    )
    new_input_dir = write_tables(
        tmp_path / "after", user_apps=[{"uid": 1, "apps": ""}, {"uid": 2}]
    )
    output_dir = str(tmp_path / "out put")
    assert collect_sorted_rows(
        app_count_checkpoint(spark, old_input_dir, output_dir)
    ) == [(1, 2)]
    assert collect_sorted_rows(
        app_count_checkpoint(spark, new_input_dir, output_dir)
    ) == [(1, 2)]
    assert collect_sorted_rows(
        app_count_checkpoint(spark, new_input_dir, output_dir, refresh=True)
    ) == [(1, 1), (2, None)]
    assert collect_sorted_rows(
        app_count_checkpoint(spark, old_input_dir, output_dir)
    ) == [(1, 1), (2, None)]


def test_partially_written_version_is_ignored(spark, tmp_path):
    def simulate_interrupted_write():
        with pytest.raises(InterruptedError), store.new_version(
            spark, str(tmp_path)
        ) as version:
            version.write(spark.range(5))
            raise InterruptedError

    simulate_interrupted_write()
    with pytest.raises(FileNotFoundError):
        store.load_table(spark, str(tmp_path))
    assert (
        store.load_or_compute_table(
            spark, str(tmp_path), lambda: spark.range(1)
        ).count()
        == 1
    )
    simulate_interrupted_write()
    assert store.load_table(spark, str(tmp_path)).count() == 1


def test_scratch_tables_are_stored_in_checkpoint_dir_until_cleanup(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_scratch_tables", [])
    path = Path(
        runtime.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    runtime.cleanup_scratch(spark)
    assert not path.exists() and path.parent.parent.exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_table():
        return Path(
            runtime.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    before_scope = write_scratch_table()
    with runtime.own_scratch(spark) as cleanup:
        in_scope = write_scratch_table()
        other_thread = run_concurrently({"other thread": write_scratch_table})[
            "other thread"
        ].result()
    after_scope = write_scratch_table()
    cleanup()
    assert [
        path.exists() for path in (before_scope, in_scope, other_thread, after_scope)
    ] == [True, False, True, True]


def test_overlapping_writes_restore_shuffle_cleanup_conf(spark):
    original_value = spark.conf.get(runtime.SHUFFLE_CLEANUP_CONF)
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(runtime._shuffle_cleanup_enabled(spark))
    first.close()
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_CONF) == "true"
    second.close()
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
