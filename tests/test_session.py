"""The checkpoint folder comes from the session, and job folders under it are unique."""

from __future__ import annotations

from shelfwise.session import brief_shuffles, checkpointed, ensure_checkpoint_dir, scratch_path


def test_checkpoint_folder_is_the_sessions(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert ensure_checkpoint_dir(spark) == configured


def test_scratch_paths_are_unique_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "snapshot"), scratch_path(spark, "snapshot")
    root = ensure_checkpoint_dir(spark).rstrip("/")
    assert a != b and a.startswith(root + "/snapshot-") and b.startswith(root + "/snapshot-")


def test_checkpointed_rows_outlive_their_shuffle_and_the_setting_is_restored(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counts = spark.range(100).selectExpr("id % 7 as k").groupBy("k").count()
    stored = checkpointed(counts)
    assert sorted(stored.collect()) == sorted(counts.collect()) == sorted(checkpointed(counts).collect())
    with brief_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == before
