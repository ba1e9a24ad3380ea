from pathlib import Path
from urllib.parse import urlparse

import pytest

from tripmill import session


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: str(tmp_path)
    )
    assert Path(urlparse(session.new_scratch_path(spark, "step")).path).is_relative_to(
        tmp_path
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "step")


def test_only_scratch_files_created_in_scope_are_deleted_on_exit(spark):
    outer_df = session.materialize(spark.range(3))
    with session.short_lived_steps(spark):
        (scoped_df,) = session.run_concurrently(
            spark, lambda: session.materialize(spark.range(3))
        )
        files = [Path(urlparse(url).path) for url in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_config_overrides_do_not_leak_into_caller_session(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session.configured(spark, overrides):
        cloned_session = session.clone_session(
            spark, {"spark.sql.files.openCostInBytes": "1k"}
        )
    assert overrides.items() <= cloned_session.conf.getAll.items()
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_clone_session_succeeds_after_builder_sets_static_config(spark):
    type(spark).builder.config("spark.executor.memory", "3g").getOrCreate()
    assert session.clone_session(spark, {}).range(2).count() == 2
