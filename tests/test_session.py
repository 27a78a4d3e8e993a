"""Scratch folders come from the session's checkpoint setting and never repeat."""

from __future__ import annotations

from ratelens.session import checkpoint_root, path_exists, scratch_path


def test_scratch_paths_live_under_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/ratelens/job-")
    assert not path_exists(spark, first)
