"""Test scratch tables, temporary Spark settings and concurrent actions."""

import contextlib
import tempfile
from types import SimpleNamespace

import pytest

from clickmill import runtime


@pytest.fixture
def shared_folder(configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    return tmp_path


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, shared_folder
):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        runtime.run_concurrently(spark, lambda: runtime.materialize(spark.range(3)))
        assert len(list(shared_folder.glob("clickmill/*"))) == 2
    assert len(list(shared_folder.glob("clickmill/*"))) == 1
    assert outer_df.count() == 3


def mock_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_folder(mock_session_without_checkpoint_dir(master), "step")


def test_local_mode_falls_back_to_temp_dir():
    scratch_dir = runtime.new_scratch_folder(
        mock_session_without_checkpoint_dir("local[2]"), "step"
    )
    assert scratch_dir.path.startswith(tempfile.gettempdir())


def test_source_of_unknown_size_is_not_small(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id int"
    )
    assert not runtime.is_small(unknown_size_df)
    assert runtime.is_small(runtime.materialize(unknown_size_df))


def test_temporary_settings_respect_session_config_and_are_unset_on_exit(spark):
    cost_key = "spark.sql.files.openCostInBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    with runtime.unless_set(spark, {cost_key: "1k", partitions_key: "99"}):
        assert (spark.conf.get(cost_key), spark.conf.get(partitions_key)) == ("1k", "8")
    assert (spark.conf.get(cost_key, None), spark.conf.get(partitions_key)) == (
        None,
        "8",
    )


def test_temporary_setting_persists_until_last_context_exits(spark):
    cost_key = "spark.sql.files.openCostInBytes"
    with contextlib.ExitStack() as stack:
        with runtime.unless_set(spark, {cost_key: "1k"}):
            stack.enter_context(runtime.unless_set(spark, {cost_key: "1k"}))
        assert spark.conf.get(cost_key, None) == "1k"
    assert spark.conf.get(cost_key, None) is None


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
