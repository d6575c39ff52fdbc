"""The streaming tables over typed records, across batches, restarts and repeated batches."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain_python
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_df,
    read_table,
    make_record,
    count_input_and_shuffle_rows,
    run_sql,
    collect_sorted_tuples,
)
from tillbook.plans import live, live_sql
from tillbook.schema import RECORDS
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.files import stream_parquet
from tillbook.streaming import frequent
from tillbook.streaming.changelog import keep_sales_changelog
from tillbook.streaming.charts import keep_leaderboard, keep_sliding_sales
from tillbook.streaming.corrections import keep_deduplicated_sales, keep_net_sales
from tillbook.streaming.runner import StreamRun
from tillbook.streaming.sessions import keep_sessions

NOON = datetime(2025, 1, 15, 12)
INTERNAL_COLUMNS = ("total_cents", "first_day", "last_day")
ORDER_INDEPENDENT_JOBS = {
    keep_deduplicated_sales: live_sql.STREAM_DEDUPLICATED_SALES,
    keep_net_sales: live_sql.STREAM_NET_SALES,
    keep_sliding_sales: live_sql.STREAM_SLIDING_SALES,
    keep_leaderboard: live_sql.STREAM_TOP_PRODUCTS,
    keep_sessions: live_sql.STREAM_CUSTOMER_SESSIONS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds records to a feed, then starts a job on it from its saved state and returns its table."""

    def run(job, *records, **options):
        if records:
            add_parquet_file(tmp_path / "feed", RECORDS, records)
        stream = stream_parquet(spark, str(tmp_path / "feed"), RECORDS)
        store = ParquetStore(spark, str(tmp_path / "tables"))
        return (
            job(stream, store, StreamRun(str(tmp_path / "state")), **options)
            .read()
            .drop(*INTERNAL_COLUMNS)
        )

    return run


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_unordered_batches_give_the_result_of_a_single_one(
    spark, hostile_dir, tmp_path, job
):
    stream = stream_parquet(
        spark, f"{hostile_dir}/{RECORDS.name}.parquet", RECORDS, files_per_batch=1
    )
    table = job(
        stream,
        ParquetStore(spark, str(tmp_path / "tables")),
        StreamRun(str(tmp_path / "state")),
    )
    assert table.version == 3
    assert_same_rows(
        table.read().drop(*INTERNAL_COLUMNS).toArrow(),
        run_sql(hostile_dir, ORDER_INDEPENDENT_JOBS[job]),
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (keep_deduplicated_sales, "revenue", [25.0]),
        (keep_net_sales, "revenue", [5.0]),
        (keep_sliding_sales, "revenue", [25.0] * 4),
        (keep_leaderboard, "revenue", [25.0]),
        (keep_sessions, "revenue", [25.0]),
        (keep_sales_changelog, "total_sales", [20.0] * 3 + [25.0] * 3),
        (frequent.keep_frequency_summary, "counter", [2] * 6),
    ],
)
def test_a_batch_that_crashes_after_its_first_write_is_counted_once(
    deliver, monkeypatch, job, column, expected
):
    deliver(job, make_record(1, 1))
    commit = CommitLog.commit

    def commit_and_crash(log, version, entry):
        commit(log, version, entry)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(CommitLog, "commit", commit_and_crash)
        deliver(job, make_record(2, 1, total_sales=5.0))
    assert [
        value for (value,) in collect_sorted_tuples(deliver(job), column)
    ] == expected


def test_repeats_are_recognised_after_a_restart(deliver):
    deliver(
        keep_deduplicated_sales,
        make_record(1, 1, product_price=0.0, currency=None),
        make_record(2, 2),
    )
    later = [
        make_record(3, 1, product_price=-0.0, currency=None),
        make_record(4, 1, product_price=0.0, currency="null"),
    ]
    assert collect_sorted_tuples(
        deliver(keep_deduplicated_sales, *later, make_record(5, 2))
    ) == [(date(2025, 1, 15), 3, 60.0)]


def test_a_correction_moves_its_transaction_and_an_emptied_key_goes(deliver):
    deliver(keep_net_sales, make_record(5, 1))
    moved = make_record(
        6,
        1,
        product_category="toys",
        transaction_date=datetime(2025, 2, 1),
        total_sales=7.0,
    )
    assert collect_sorted_tuples(deliver(keep_net_sales, moved)) == [
        ("toys", 2025, 2, 1, 7.0)
    ]
    assert collect_sorted_tuples(deliver(keep_net_sales, make_record(4, 1))) == [
        ("toys", 2025, 2, 1, 7.0)
    ]
    assert collect_sorted_tuples(deliver(keep_net_sales, make_record(7, 1))) == [
        ("kitchenware", 2025, 1, 1, 20.0)
    ]


def test_a_displaced_product_leaves_the_board_and_a_refund_brings_it_back(deliver):
    def board(arrival, product, amount):
        sale = make_record(arrival, product_id=product, total_sales=amount)
        return collect_sorted_tuples(
            deliver(keep_leaderboard, sale, places=1), "product_id", "revenue"
        )

    assert board(1, "a", 10.0) == [("a", 10.0)]
    assert board(2, "b", 11.0) == [("b", 11.0)]
    assert board(3, "b", -1.0) == [("a", 10.0)]


def test_a_late_record_unites_sessions_or_moves_a_start(deliver):
    def sessions(*minutes):
        records = [
            make_record(minute + 100, transaction_date=minutes_after_noon(minute))
            for minute in minutes
        ]
        return collect_sorted_tuples(
            deliver(keep_sessions, *records),
            "session_start",
            "session_end",
            "record_count",
        )

    assert sessions(0, 60, 91) == [
        (minutes_after_noon(0), minutes_after_noon(0), 1),
        (minutes_after_noon(60), minutes_after_noon(60), 1),
        (minutes_after_noon(91), minutes_after_noon(91), 1),
    ]
    assert sessions(30) == [
        (minutes_after_noon(0), minutes_after_noon(60), 3),
        (minutes_after_noon(91), minutes_after_noon(91), 1),
    ]
    assert sessions(-30, 10) == [
        (minutes_after_noon(-30), minutes_after_noon(60), 5),
        (minutes_after_noon(91), minutes_after_noon(91), 1),
    ]


def test_the_changelog_has_every_intermediate_total_once(spark, data_dir, tmp_path):
    expected = sorted(plain_python.iter_changelog(read_table(data_dir, RECORDS.name)))
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                live.stream_sales_changelog(spark, data_dir, str(tmp_path))
            )
            == expected
        )


@pytest.mark.parametrize(
    "job",
    [keep_net_sales, keep_sessions, keep_leaderboard],
    ids=lambda job: job.__name__,
)
def test_a_batch_costs_about_the_same_after_ten_times_the_history(spark, tmp_path, job):
    def cost_after(history):
        folder = tmp_path / str(history)
        past = make_df(spark, [make_record(0)]).withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(history)))
        )
        changes = {
            "arrival_seq": "-1L * n",
            "transaction_id": "md5(string(n))",
            "product_id": "string(n)",
        }
        changes["transaction_date"] = "transaction_date - make_dt_interval(2, n)"
        past.withColumns(
            {name: F.expr(value) for name, value in changes.items()}
        ).write.parquet(str(folder / "feed"))

        def deliver_fifty(first, amount):
            add_parquet_file(
                folder / "feed",
                RECORDS,
                [make_record(first + n, n, total_sales=amount) for n in range(50)],
            )
            stream = stream_parquet(
                spark, str(folder / "feed"), RECORDS, files_per_batch=1
            )
            job(
                stream,
                ParquetStore(spark, str(folder / "tables")),
                StreamRun(str(folder / "state")),
            )

        deliver_fifty(0, 9.0)
        return count_input_and_shuffle_rows(
            spark, folder, lambda: deliver_fifty(50, -1.0)
        )

    assert cost_after(20_000) < 1.2 * cost_after(2000)


def assert_within_error_bounds(report, records):
    for field in frequent.TRACKED_FIELDS:
        counts = Counter(row[field] for row in records if row[field] is not None)
        total = counts.total()
        estimates = {
            value: (estimate, size)
            for name, value, estimate, size in report
            if name == field
        }
        assert {
            value for value, count in counts.items() if 200 * count >= total
        } <= set(estimates)
        for value, (estimate, size) in estimates.items():
            assert size == total
            assert 250 * counts[value] >= total
            assert 1000 * abs(estimate - counts[value]) <= total


def test_frequent_keys_are_within_their_bounds(spark, data_dir):
    report = collect_sorted_tuples(live.stream_approx_frequent_keys(spark, data_dir))
    assert_within_error_bounds(report, read_table(data_dir, RECORDS.name))


def test_the_summary_stays_small_and_right_when_a_key_comes_early_late_or_thinly(
    deliver,
):
    source, records = random.Random(10), []
    for special in (["early"] * 81, [], ["thin"] * 4, ["late"] * 81):
        customers = [*special, *["thin"] * 19, *["below"] * 15]
        customers += [
            f"rare-{source.randrange(3000)}" for _ in range(4000 - len(customers))
        ]
        batch = [
            make_record(len(records) + n, customer_id=customer)
            for n, customer in enumerate(customers)
        ]
        records += batch
        summary = deliver(frequent.keep_frequency_summary, *batch)
        assert (
            summary.where("field_name = 'customer_id'").count() <= frequent.MAX_COUNTERS
        )
    assert_within_error_bounds(
        collect_sorted_tuples(frequent.get_frequent_values(summary)), records
    )
