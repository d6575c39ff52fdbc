"""Tests for upserts, atomicity and compaction of the Parquet serving tables."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import add_parquet_file, get_physical_plan, collect_sorted_tuples
from tillbook.schema import TableSpec
from tillbook.session import temporary_settings
from tillbook.sinks import parquet
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.parquet import ParquetStore, ParquetTable
from tillbook.sinks.table import Batch

SPEC = TableSpec("prices", {"key": "string", "value": "int"}, keys=("key",))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path)).table(SPEC)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        padded = [(*row, 0)[:3] for row in values]
        return spark.createDataFrame(
            padded, "key string, value int, position bigint"
        ).coalesce(1)

    return build_df


def test_new_table_is_empty_with_declared_schema(table):
    assert table.is_new
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.last_written())
        == []
    )


def test_upsert_replaces_entire_rows_by_exact_key(spark, table, rows):
    table.upsert(rows(("a", 1), ("b", 2)))
    table.upsert(rows(("a", None), ("a ", 3), ("A", 4)))
    reopened = ParquetTable(spark, table.root, SPEC)
    assert collect_sorted_tuples(reopened.read()) == [
        ("A", 4),
        ("a", None),
        ("a ", 3),
        ("b", 2),
    ]
    assert collect_sorted_tuples(
        reopened.lookup(rows(("a", 0), ("a", 0), ("c", 0)).select("key"))
    ) == [("a", None)]


def test_upsert_uses_order_columns_within_writer_and_prefers_later_writer(table, rows):
    table.upsert(
        rows(("a", 1, 50), ("a", 2, 40), ("b", 3, 10)), Batch("first", 0), ["position"]
    )
    table.upsert(rows(("a", 4, 45), ("b", 5, 11)), Batch("first", 1), ["position"])
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 5)]
    table.upsert(rows(("a", 6, 0)), Batch("second", 0), ["position"])
    assert collect_sorted_tuples(table.read()) == [("a", 6), ("b", 5)]


def test_replayed_batch_is_skipped(table, rows):
    table.upsert(rows(("a", 1)), Batch("job", 0))
    table.upsert(rows(("a", 2)), Batch("job", 1))
    version = table.version
    table.upsert(rows(("a", 1)), Batch("job", 0))
    table.upsert(rows(("a", 2)), Batch("job", 1))
    assert (table.version, collect_sorted_tuples(table.read())) == (version, [("a", 2)])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.upsert(rows(("a", 1)))
    failing_col = (
        F.when(F.col("id") == 99, F.raise_error("cut off")).otherwise(7).alias("value")
    )
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(100).select(F.col("id").alias("key"), failing_col),
            Batch("job", 0),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert not table.has(Batch("job", 0))


def test_reads_have_snapshot_isolation(table, rows):
    table.upsert(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    table.compact()
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_adopt_reads_external_files_without_modifying_them(table, rows, tmp_path):
    source_dir = tmp_path / "source"
    add_parquet_file(
        source_dir, SPEC, [{"key": "a", "value": 1}, {"key": "b", "value": 2}]
    )
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.adopt(str(source_dir))
    table.upsert(rows(("b", 3, -5)), order=["position"])
    table.adopt(str(source_dir))
    assert collect_sorted_tuples(table.read(with_provenance=True)) == [
        ("a", 1, 0, None),
        ("b", 3, table.version, [-5]),
    ]
    table.compact()
    assert all(
        file.startswith(Path(table.root).as_uri()) for file in table.read().inputFiles()
    )
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


@pytest.mark.parametrize("broadcast_bytes", [0, 6000])
def test_compaction_preserves_upserts_and_deletes(
    table, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(parquet, "MAX_PARTS", 3)
    monkeypatch.setattr(parquet, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    expected = {str(key): key for key in range(1000)}
    table.replace(rows(*expected.items()))
    for batch_id in range(10):
        changes = {
            str(rng.randrange(990, 1010)): rng.choice([batch_id, -1]) for _ in range(8)
        }
        table.upsert_unique(
            rows(*changes.items()),
            Batch("job", batch_id),
            delete_where=F.col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    table.compact()
    assert dict(collect_sorted_tuples(table.read())) == expected
    assert "Exchange" not in get_physical_plan(table.read())


def test_read_uses_broadcast_anti_join_only_for_small_upserts(table, rows, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_BYTES", 6000)
    table.replace(rows(*[(str(key), key) for key in range(2000)]))
    table.upsert(rows(("7", -7)))
    assert "LeftAnti, BuildRight" in get_physical_plan(table.read())
    table.upsert(rows(*[(str(key), -key) for key in range(2000)]))
    assert "Broadcast" not in get_physical_plan(table.read())


def test_read_against_does_not_shuffle_stored_rows_for_small_upsert(spark, table, rows):
    table.replace(rows(*[(str(key), key) for key in range(2000)]))
    table.upsert(rows(("7", -7)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(table.read_against(1, ["value"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "LeftSemi, BuildRight" in plan and "LeftAnti, BuildRight" in plan


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_read_against_earlier_version_is_unaffected_by_compaction(
    table, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table.upsert(rows(("kept", 1), ("same", 2), ("changed", 0), ("back", 4)))
    table.upsert_unique(
        rows(("changed", 3), ("back", -1)), delete_where=F.col("value") < 0
    )
    version = table.version
    table.upsert(rows(("same", 2), ("changed", 30), ("back", 40), ("new", 50)))
    for _ in range(2):
        assert collect_sorted_tuples(
            table.read_against(version, ["value"]),
            "key",
            "before.value",
            "is_rewritten",
        ) == [
            ("back", None, True),
            ("changed", 3, True),
            ("kept", 1, False),
            ("new", None, True),
            ("same", 2, True),
        ]
        table.compact()


def test_lookup_broadcasts_keys_only_within_threshold(spark, table, rows, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(parquet, "MAX_BROADCAST_KEYS", 1)
    table.upsert(rows(("a", 1), ("b", 2)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            table.lookup(rows(("a", 0)).select("key"))
        )
        assert "Broadcast" not in get_physical_plan(
            table.lookup(rows(("a", 0), ("b", 0)).select("key"))
        )


def test_table_without_keys_keeps_duplicate_rows(spark, tmp_path, rows):
    log_table = ParquetTable(spark, str(tmp_path), TableSpec("log", SPEC.columns))
    for batch_id in (0, 1, 1):
        log_table.append(rows(("a", 1)), Batch("job", batch_id))
    assert collect_sorted_tuples(log_table.read()) == [("a", 1), ("a", 1)]


def test_commit_log_finds_latest_version_and_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 24):
        commit_log.commit(version, {"number": version})
        assert CommitLog(spark, str(tmp_path)).latest() == (
            version,
            {"number": version},
        )
    with pytest.raises(FileExistsError):
        commit_log.commit(23, {})
    assert commit_log.latest() == (23, {"number": 23})
