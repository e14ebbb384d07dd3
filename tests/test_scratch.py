"""Tests that intermediate data is written only to the configured checkpoint folder."""

from pathlib import Path

import pytest

from trendlens.sources import scratch


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    checkpoint_folder = spark.conf.get(
        scratch.CHECKPOINT_SETTING, None
    ) or scratch.get_checkpoint_folder(spark)
    first, second = (scratch.scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert Path(checkpoint_folder).name in Path(first).parts


def test_materialized_df_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "input.txt"
    source.write_text("before")
    materialized_df = scratch.materialize(spark.read.text(str(source)))
    source.write_text("after")
    assert materialized_df.first().value == "before"


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.trendlens.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_checkpoint_folder(spark)
