"""Scratch folders come from the session's shared checkpoint folder, a new one per call."""

from orewatch.session import CLUSTER_SETTINGS, checkpoint_root, scratch_dir


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/orewatch/x-") and b.startswith(root.rstrip("/"))


def test_cluster_settings_keep_adaptive_execution_and_bounded_broadcasts():
    assert CLUSTER_SETTINGS["spark.sql.adaptive.enabled"] == "true"
    assert CLUSTER_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert CLUSTER_SETTINGS["spark.sql.autoBroadcastJoinThreshold"].endswith("m")
