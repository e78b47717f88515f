"""Tests that user settings override defaults and intermediate results use the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickmark import session
from tickmark.plans import reports
from tickmark.sources import folders, scratch

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_defaults_preserve_explicit_settings_and_revert_on_exit(spark):
    with session.defaults(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", BROADCAST_THRESHOLD_KEY: "2MB"}
    ):
        assert session.get_shuffle_partitions(spark) == 8
        assert session.get_broadcast_threshold(spark) == 2 << 20
    assert session.get_broadcast_threshold(spark) == session.BROADCAST_BYTES


def test_shuffle_partitions_scale_with_input_in_multiples_of_core_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    cores = spark.sparkContext.defaultParallelism
    assert session.derive_shuffle_config(spark, [str(tmp_path)]) == {
        SHUFFLE_PARTITIONS_KEY: str(cores)
    }
    (tmp_path / "input").write_bytes(bytes(25 * cores))
    assert session.derive_shuffle_config(spark, [str(tmp_path)]) == {
        SHUFFLE_PARTITIONS_KEY: str(3 * cores)
    }


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
        )
    assert counts == [9]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_query_leaves_only_required_settings_in_session(spark, odd_books):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    reports.audit_run(new_session, odd_books)
    assert new_session.conf.getAll == conf_before | session.REQUIRED


def test_job_tunes_shuffle_partitions_unless_set_explicitly(spark, tmp_path):
    job = session.tuned(lambda spark, gl: session.get_shuffle_partitions(spark))
    new_session = spark.newSession()
    new_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert job(new_session, str(tmp_path)) == spark.sparkContext.defaultParallelism
    new_session.conf.set(SHUFFLE_PARTITIONS_KEY, "77")
    assert job(new_session, gl=str(tmp_path)) == 77


def test_cleanup_removes_only_intermediate_results_in_scope(spark, tmp_path):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.checkpoint(spark.range(3))
    paths_before = {*root.iterdir(), *root.glob("*/rdd-*")}
    with scratch.released(spark):
        session.run_concurrently(
            spark, lambda: scratch.checkpoint(scratch.table(existing_df))
        )
        assert len({*root.iterdir(), *root.glob("*/rdd-*")} - paths_before) == 2
    assert {
        *root.iterdir(),
        *root.glob("*/rdd-*"),
    } == paths_before and existing_df.count() == 3
    folders.remove_temp_folder(spark, str(tmp_path))
    assert tmp_path.exists()
