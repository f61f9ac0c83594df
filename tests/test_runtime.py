"""Tests for scratch storage, session settings and concurrent execution."""

import time
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from gavel import runtime
from tests.builders import InjectedFailure, collect_column


def test_materialize_and_checkpoint_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    materialized_df = runtime.materialize(spark.range(3))
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert collect_column(runtime.checkpoint(spark.range(2)), "id") == [0, 1]
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = runtime.create_scratch_folder(spark)
    with pytest.raises(InjectedFailure), runtime.scratch_scope():
        (scoped_dir,) = runtime.run_concurrently(
            spark, lambda: runtime.create_scratch_folder(spark)
        )
        assert Path(scoped_dir).exists()
        raise InjectedFailure
    assert Path(unscoped_dir).exists() and not Path(scoped_dir).exists()


def test_library_is_shipped_to_workers_only_once(spark):
    for _ in range(2):
        runtime.ship_library(spark)
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    (archive_path,) = checkpoint_dir.glob(f"*/{runtime.WORKER_ARCHIVE}")
    with zipfile.ZipFile(archive_path) as archive:
        assert "gavel/sources/task_files.py" in archive.namelist()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


@pytest.mark.parametrize("previous", [None, "9"])
def test_session_setting_restores_previous_value(spark, previous):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxRecordsPerFile"
    if previous:
        session.conf.set(conf_key, previous)
    with runtime.session_setting(session, conf_key, 5):
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key, None) == previous


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def fail():
        raise InjectedFailure

    def finish_slowly():
        time.sleep(0.2)
        finished.append(True)

    assert runtime.run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(InjectedFailure):
        runtime.run_concurrently(spark, fail, finish_slowly)
    assert finished
