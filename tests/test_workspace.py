"""Test that intermediate tables use the shared directory, with no local fallback on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from proteotally.session import session_settings, clone_session
from proteotally.workspace import release_materialized, get_shared_dir, materialize


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    materialized_df = materialize(spark.range(3))
    user_df = spark.read.parquet(str(tmp_path / "own"))
    files = [Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()]
    release_materialized(materialized_df, user_df)
    assert not any(file.exists() for file in files)
    assert user_df.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(InterruptedError), session_settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key) for key in overrides] == ["8", "false"]


def test_cloned_session_inherits_shared_dir_from_reconfigured_parent(spark, tmp_path):
    settings = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.shuffle.partitions": "5",
    }
    parent = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, settings
    )

    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "3"})

    assert get_shared_dir(clone) == str(tmp_path)
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (parent, clone)] == [
        "5",
        "3",
    ]
