from types import SimpleNamespace

import pytest

from wavemart.operators.bounded import collect_if_small, collect_bounded, fits_broadcast
from wavemart.session import run_concurrently, default_settings
from wavemart.sources import scratch

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_stub_session(master, shared_folder=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_scratch_paths_are_under_configured_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert scratch.new_scratch_path(spark, "a") != scratch.new_scratch_path(spark, "a")
    (scratch_file,) = scratch.materialise(spark.range(0, 3, 1, 1), "rows").inputFiles()
    assert shared_folder in scratch_file


def test_shared_folder_is_required_unless_session_is_local(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    assert (
        scratch.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert scratch.get_shared_folder(make_stub_session("local[2]")).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn"))


def test_concurrent_jobs_preserve_order_and_job_group_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "monthly")
    try:
        jobs = [
            lambda: context.getLocalProperty("spark.jobGroup.id"),
            spark.range(3).count,
        ]
        assert run_concurrently(spark, jobs) == ["monthly", 3]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_default_settings_are_unset_on_exit_and_never_override_user_config(spark):
    with default_settings(spark, {MAX_WRITERS_KEY: "3"}):
        with default_settings(spark, {MAX_WRITERS_KEY: "3"}):
            pass
        assert spark.conf.get(MAX_WRITERS_KEY) == "3"
    assert spark.conf.get(MAX_WRITERS_KEY, None) is None
    spark.conf.set(MAX_WRITERS_KEY, "1")
    try:
        with default_settings(spark, {MAX_WRITERS_KEY: "3"}):
            assert spark.conf.get(MAX_WRITERS_KEY) == "1"
        assert spark.conf.get(MAX_WRITERS_KEY) == "1"
    finally:
        spark.conf.unset(MAX_WRITERS_KEY)


def test_size_checks_account_for_row_count_and_string_length(spark):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(6), 5) is None
    with pytest.raises(ValueError, match="at most 5 months"):
        collect_bounded(spark.range(6), 5, "months")
    assert fits_broadcast(spark.range(5).selectExpr("'a' AS key"), 1_000)
    assert not fits_broadcast(
        spark.range(5).selectExpr("repeat('a', 500) AS key"), 1_000
    )
