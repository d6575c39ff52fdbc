"""Tests for the streaming consumer across micro-batches, restarts, failures and replays."""

import os
import random
import threading
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    add_parquet_file,
    to_cents,
    make_message,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.operators.totals import DAY
from tillbook.plans import consumer as consumer_jobs
from tillbook.plans.messages import quarantine_messages
from tillbook.plans.outputs import serving_listing
from tillbook.schema import MESSAGES, SALES_PER_CATEGORY
from tillbook.sinks import parquet
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.index import FolderIndex
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.topics import ParquetTopic
from tillbook.streaming.consumer import ConsumerSinks, consume
from tillbook.streaming.revenue import stream_revenue_totals
from tillbook.streaming.runner import StreamRun, StopCondition

FIRST_BATCH = [make_message(5, transaction(1, total_sales=1.005)), make_message(6, "{")]
SECOND_BATCH = [
    make_message(2, transaction(1, total_sales=2.0), partition=1),
    make_message(7, transaction(2, total_sales=4.0)),
]
TOTALS_AFTER_BOTH_BATCHES = [
    ("sales_per_category", "kitchenware", 7.0),
    ("sales_per_day", "2025-01-15", 7.0),
    ("sales_per_month", "2025-01", 7.0),
    ("transactions", make_uuid(1), 1.005),
    ("transactions", make_uuid(2), 4.0),
]


class ConsumerHarness:
    """Test harness that runs the consumer against a Parquet topic, one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = ParquetTopic(str(folder / "topic"), files_per_batch=1)
        self.store = ParquetStore(spark, str(folder / "tables"))
        self.outputs = replace(
            ConsumerSinks.serving(self.store),
            index=FolderIndex(spark, str(folder / "index")),
        )

    def receive(self, *batches):
        for messages in batches:
            add_parquet_file(self.folder / "topic", MESSAGES, messages)
            # Files are read in modification time order, so keep the timestamps distinct.
            time.sleep(0.02)

    def run(self, until=StopCondition.DRAINED):
        return StreamRun(str(self.folder / "state"), until)

    def consume(self, until=StopCondition.DRAINED, strict=False):
        consume(self.spark, self.topic, self.outputs, self.run(until), strict=strict)

    def assert_both_files_are_served(self):
        assert (
            collect_sorted_tuples(serving_listing(self.store))
            == TOTALS_AFTER_BOTH_BATCHES
        )
        assert collect_sorted_tuples(
            self.outputs.quarantine.read(), "topic_offset", "message_value", "reason"
        ) == [(6, "{", "malformed")]
        assert collect_sorted_tuples(
            self.outputs.index.table.read(), "document_id"
        ) == [(make_uuid(1),), (make_uuid(2),)]


@pytest.fixture
def deployment(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def test_consumer_resumes_from_checkpoint(deployment):
    deployment.receive(FIRST_BATCH, SECOND_BATCH)
    deployment.consume(StopCondition.ONE_BATCH)
    assert collect_sorted_tuples(deployment.store.table(SALES_PER_CATEGORY).read()) == [
        ("kitchenware", 1.005)
    ]
    deployment.consume()
    deployment.assert_both_files_are_served()
    assert deployment.outputs.transactions.version == 2


def test_missing_topic_raises_file_not_found(deployment):
    with pytest.raises(FileNotFoundError, match="nothing to stream"):
        deployment.consume()


def test_restored_file_is_processed_regardless_of_age(deployment):
    deployment.receive(FIRST_BATCH)
    deployment.consume()
    existing_files = set((deployment.folder / "topic").iterdir())
    deployment.receive(SECOND_BATCH)
    (restored_file,) = set((deployment.folder / "topic").iterdir()) - existing_files
    os.utime(restored_file, (0, 0))
    deployment.consume()
    deployment.assert_both_files_are_served()


def test_single_batch_run_terminates_without_new_data(deployment):
    deployment.receive(FIRST_BATCH)
    deployment.consume()
    deployment.consume(StopCondition.ONE_BATCH)
    assert deployment.outputs.transactions.version == 1


@pytest.mark.parametrize("commits_before_the_crash", [0, 2, 4, 6])
def test_crash_between_sink_commits_does_not_double_count(
    deployment, monkeypatch, commits_before_the_crash
):
    deployment.receive(FIRST_BATCH)
    deployment.consume()
    deployment.receive(SECOND_BATCH)
    original_commit = CommitLog.commit
    allowed_commits = threading.Semaphore(commits_before_the_crash)

    def commit_or_crash(log, version, entry):
        if not allowed_commits.acquire(blocking=False):
            raise OSError("made-up crash")
        original_commit(log, version, entry)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(CommitLog, "commit", commit_or_crash)
        deployment.consume()
    assert serving_listing(deployment.store).count() >= 4
    deployment.consume()
    deployment.assert_both_files_are_served()


def test_running_consumer_processes_new_messages_until_stopped(spark, deployment):
    deployment.receive(FIRST_BATCH)
    consumer_thread = threading.Thread(
        target=deployment.consume, args=[StopCondition.STOPPED]
    )
    consumer_thread.start()
    try:
        deployment.receive(SECOND_BATCH)
        deadline = time.monotonic() + 120
        while not any(
            query.lastProgress and query.lastProgress.batchId
            for query in spark.streams.active
        ):
            assert consumer_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
        consumer_thread.join()
    deployment.assert_both_files_are_served()


def test_strict_mode_fails_before_writing_batch_with_invalid_message(deployment):
    deployment.receive(SECOND_BATCH, FIRST_BATCH)
    with pytest.raises(
        StreamingQueryException, match="message 0:6 rejected: malformed"
    ):
        deployment.consume(strict=True)
    assert collect_sorted_tuples(deployment.store.table(SALES_PER_CATEGORY).read()) == [
        ("kitchenware", 6.0)
    ]


def test_decoded_records_are_printed_when_enabled(deployment, spark_output):
    deployment.receive(FIRST_BATCH)
    deployment.outputs = ConsumerSinks(
        deployment.outputs.quarantine, print_records=True
    )
    deployment.consume()
    assert (
        f'{{"transactionId":"{make_uuid(1)}","productId":"sku-1",'
        in spark_output.read_text()
    )


def test_revenue_stream_resumes_and_accepts_late_data(spark, deployment):
    late_message = make_message(
        8, transaction(3, total_sales=0.004, transaction_date=datetime(2000, 1, 1))
    )
    for messages in (FIRST_BATCH, SECOND_BATCH, [late_message]):
        deployment.receive(messages)
        table = stream_revenue_totals(
            spark, deployment.topic, DAY, deployment.store, deployment.run()
        )
    assert collect_sorted_tuples(table.read()) == [
        (date(2000, 1, 1), 0.004),
        (date(2025, 1, 15), 7.0),
    ]
    assert collect_sorted_tuples(table.last_written()) == [(date(2000, 1, 1), 0.004)]


def test_batch_with_one_file_per_core_is_read_once(spark, deployment, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    original_finish = StreamRun._finish
    input_row_counts = []

    def finish_and_count(run, query):
        original_finish(run, query)
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )

    monkeypatch.setattr(StreamRun, "_finish", finish_and_count)
    deployment.topic = replace(deployment.topic, files_per_batch=None)
    deployment.receive(
        *[[make_message(number, transaction(number))] for number in range(num_cores)]
    )
    deployment.consume()
    assert input_row_counts == [num_cores]


def test_long_run_leaves_no_empty_or_orphaned_parts_or_temp_dirs(
    spark, deployment, small_slices, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_PARTS", 1)
    monkeypatch.setattr(parquet, "READER_SECONDS", 0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    deployment.outputs = replace(
        deployment.outputs, round_each_addition=True, index=None
    )
    offsets = [range(60), [60], [61], [62]]
    deployment.receive(
        *[
            [make_message(offset, transaction(offset)) for offset in batch]
            for batch in offsets
        ]
    )
    deployment.consume()
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert all(
        pq.read_table(part).num_rows for part in deployment.folder.rglob("data-*")
    )
    # The last two versions each retain a compacted part and the part from their latest write.
    assert len(list(Path(deployment.outputs.transactions.root).glob("data-*"))) == 4
    assert deployment.outputs.transactions.read().count() == 63


def test_batch_outcome_counts_are_logged(deployment, caplog):
    deployment.receive(FIRST_BATCH)
    deployment.outputs = ConsumerSinks(deployment.outputs.quarantine)
    with caplog.at_level("INFO", logger="tillbook"):
        deployment.consume()
    assert "batch 0: 1 malformed, 1 served" in caplog.messages


def test_restart_job_stops_first_run_before_topic_is_drained(
    spark, data_root, monkeypatch
):
    row_counts = []

    def consume_and_count(spark, topic, sinks, run):
        consume(spark, topic, sinks, run)
        row_counts.append(sinks.transactions.read().count())

    monkeypatch.setattr(consumer_jobs, "consume", consume_and_count)
    consumer_jobs.sales_stream_restart(spark, str(data_root / "sf0.001"))
    assert 0 < row_counts[0] < row_counts[1]


def test_replay_is_idempotent(spark, hostile_dir, tmp_path):
    first, second = (
        collect_sorted_tuples(
            consumer_jobs.sales_replay_job(spark, hostile_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert second == [
        (*row, "kept" if action == "kept" else "overwritten") for *row, action in first
    ]


def test_quarantine_rerun_does_not_create_duplicates(spark, hostile_dir, tmp_path):
    first, second = (
        collect_sorted_tuples(quarantine_messages(spark, hostile_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first and first == second
