"""Where jobs keep what they create: under the session's checkpoint folder."""

from __future__ import annotations

from aerofeed.runtime import checkpoint_root, ensure_checkpoint_dir, new_location


def test_locations_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert ensure_checkpoint_dir(spark) == root
    assert spark.sparkContext.getCheckpointDir()
