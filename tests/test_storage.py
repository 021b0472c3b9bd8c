"""Test warehouse table storage and shared folder configuration."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebook.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_folder_path,
    get_shared_folder,
)
from tests.support import collect_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("area", "numbers")


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_rows(table.read()) == [(10,), (11,)]
    assert collect_rows(snapshot_df) == [(0,), (1,)]


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [(0,)]


def test_failed_audit_prevents_publish(spark, table):
    def failing_audit(staged_df):
        assert staged_df.count() == 5
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(5), audit=failing_audit)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_label_after_compaction(spark, table):
    table.append(spark.range(1), "first")
    table.append(spark.range(5, 6), "second")
    table.compact()
    assert collect_rows(table.append(spark.range(99), "second")) == [(5,)]
    assert collect_rows(table.read()) == [(0,), (5,)]
    assert (len(table.folders()), len(table.superseded_folders())) == (1, 2)


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.replace(spark.range(1), "../elsewhere")


def test_publish_is_idempotent_within_run(spark, warehouse):
    warehouse.publish("area", "numbers", spark.range(1))
    assert collect_rows(warehouse.publish("area", "numbers", spark.range(9))) == [(0,)]


def test_checkpoints_and_default_outputs_use_configured_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert shared_folder in checkpointed_rdd.getCheckpointFile().get()
    assert new_folder_path(spark).startswith(shared_folder)


def test_cluster_requires_configured_shared_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
