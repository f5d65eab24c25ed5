"""Tests for shared scratch storage and broadcast size checks."""

from unittest.mock import Mock

import pytest

from factorlake import session
from factorlake.sources.files import HadoopPath
from factorlake.workspace import Workspace


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = session.new_scratch_path(spark, "x")
    second = session.new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(cluster_spark, "x")


@pytest.mark.parametrize(("size", "hinted"), [(10, True), (11, False)])
def test_only_small_lookups_are_broadcast(spark, monkeypatch, capsys, size, hinted):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 240)
    session.broadcast_if_small(spark.range(size)).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_single_row_can_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 1000)
    assert session.is_broadcastable(
        spark.sql("select array(struct(repeat('x', 500))) as nested")
    )
    assert not session.is_broadcastable(
        spark.sql("select array_repeat(struct(repeat('x', 500)), 2) as nested")
    )


def test_workspace_deletes_intermediate_files_and_preserves_results_and_config(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark) as workspace:
        intermediate_df = workspace.table(spark.range(3))
        result = workspace.result(intermediate_df.filter("id > 0"))
        intermediate_files = intermediate_df.inputFiles()
    assert not any(HadoopPath(spark, file).exists() for file in intermediate_files)
    assert (result.count(), spark.conf.getAll) == (2, original_conf)
