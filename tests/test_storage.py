"""Tests for scratch storage and concurrent Spark actions."""

import tempfile
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_tuples
from tillbook import storage
from tillbook.session import run_concurrently
from tillbook.sinks.database import create_embedded_database
from tillbook.storage import materialize, create_scratch_folder


def session_without_shared_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_local_scratch_folder_and_embedded_database_are_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session_without_shared_folder("yarn"))
    with pytest.raises(ValueError, match="cannot reach"):
        create_embedded_database(session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir(spark, tmp_path, monkeypatch):
    folder_cls = storage.Folder
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(storage, "Folder", lambda _, path: folder_cls(spark, path))
    path = create_scratch_folder(session_without_shared_folder("local[2]"))
    assert [path] == [child.as_uri() for child in tmp_path.iterdir()]


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_large_highly_compressible_dataset_is_not_broadcast(spark):
    assert storage.store(spark.range(1000)).fits_broadcast()
    assert not storage.store(
        spark.range(600_000).selectExpr("0 AS same")
    ).fits_broadcast()


def test_discard_rejects_externally_created_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        storage.Folder(spark, str(tmp_path)).discard()
    assert tmp_path.exists()
