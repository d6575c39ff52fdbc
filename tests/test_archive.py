"""Tests for archiving across crashes, later cutoffs and both index types."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.support import (
    add_parquet_file,
    make_df,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.schema import DOCUMENTS, TRANSACTIONS
from tillbook.sinks.archive import (
    ARCHIVED_TRANSACTIONS,
    archive_before,
    locate_transactions,
)
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.index import FolderIndex
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.table import Batch

# This timestamp falls in a daylight saving gap in the test time zone.
CUTOFF = datetime(2024, 3, 31, 2, 30)
DATES = {
    1: datetime(2024, 3, 31, 2, 29, 59, 999999),
    2: datetime(2023, 1, 1),
    3: CUTOFF,
}
TEXTS = {1: '{ "a" : 1.50, "_source": "\\u00e9" }', 3: "{}", 4: '{"without": "a row"}'}
ARCHIVED = [
    (make_uuid(1), "archive", "archive", TEXTS[1]),
    (make_uuid(2), "archive", None, None),
    (make_uuid(3), "table", "index", TEXTS[3]),
]


def open_stores(spark, folder, index_factory=FolderIndex):
    store = ParquetStore(spark, str(folder / "tables"))
    index = index_factory(spark, str(folder / "index"))
    rows = [
        transaction(number, transaction_date=date) for number, date in DATES.items()
    ]
    store.table(TRANSACTIONS).replace(make_df(spark, rows, TRANSACTIONS))
    documents_df = spark.createDataFrame(
        [(make_uuid(number), text) for number, text in TEXTS.items()], DOCUMENTS.ddl
    )
    index.upsert_unique(
        documents_df.withColumn("place", F.lit(0)), Batch("setup", 0), ["place"]
    )
    return store.table(TRANSACTIONS), index, store.table(ARCHIVED_TRANSACTIONS)


def write_archive_fixture(folder, transaction_ids, documents):
    rows = [
        transaction(transaction_id=key, transaction_date=DATES[2])
        for key in transaction_ids
    ]
    add_parquet_file(folder / "stored_transactions.parquet", TRANSACTIONS, rows)
    add_parquet_file(
        folder / "stored_documents.parquet",
        DOCUMENTS,
        [dict(zip(DOCUMENTS.columns, row)) for row in documents],
    )
    return str(folder)


def collect_storage_locations(*stores):
    return collect_sorted_tuples(
        locate_transactions(*stores),
        "transaction_id",
        "row_place",
        "document_place",
        "document_json",
    )


@pytest.mark.parametrize("commits_before_the_crash", [1, 2])
def test_rerun_completes_interrupted_archive(
    spark, tmp_path, monkeypatch, commits_before_the_crash
):
    stores = open_stores(spark, tmp_path)
    original_commit = CommitLog.commit
    allowed_commits = iter(range(commits_before_the_crash))

    def commit_or_crash(log, version, entry):
        if next(allowed_commits, None) is None:
            raise OSError("made-up crash")
        original_commit(log, version, entry)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(CommitLog, "commit", commit_or_crash)
        archive_before(CUTOFF, *stores)
    archive_before(CUTOFF, *stores)
    assert collect_storage_locations(*stores) == ARCHIVED
    assert collect_sorted_tuples(stores[1].read(), "document_id") == [
        (make_uuid(3),),
        (make_uuid(4),),
    ]
