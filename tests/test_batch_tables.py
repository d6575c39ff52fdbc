"""Tests for the tables that batch jobs write to their output folder."""

from tests.support import read_table, collect_sorted_tuples
from tillbook.plans import records, revenue
from tillbook.plans.outputs import OutputFolder
from tillbook.schema import FIELDS, QUARANTINED_RECORDS, RECORDS


def test_validation_routes_each_record_unchanged_to_exactly_one_table(
    spark, hostile_dir, tmp_path
):
    for _ in range(2):
        errors = collect_sorted_tuples(
            records.validate_records(spark, hostile_dir, str(tmp_path))
        )
    store = OutputFolder(spark, str(tmp_path)).tables
    valid = collect_sorted_tuples(store.table(records.VALID_RECORDS).read())
    quarantined = collect_sorted_tuples(
        store.table(QUARANTINED_RECORDS).read().drop("faults")
    )
    assert {row[0] for row in quarantined} == {row[0] for row in errors}
    assert sorted(valid + quarantined) == sorted(
        tuple(row.values()) for row in read_table(hostile_dir, RECORDS.name)
    )


def test_merge_is_idempotent(spark, hostile_dir, tmp_path):
    first_df, second_df = (
        records.merge_transactions(spark, hostile_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_tuples(first_df, *FIELDS) == collect_sorted_tuples(
        second_df, *FIELDS
    )
    assert set(collect_sorted_tuples(second_df, "action")) == {
        ("kept",),
        ("unchanged",),
    }

    quarantined_df = (
        OutputFolder(spark, str(tmp_path)).tables.table(QUARANTINED_RECORDS).read()
    )
    errors_df = records.validate_records(spark, hostile_dir)
    assert collect_sorted_tuples(quarantined_df, "arrival_seq") == sorted(
        set(collect_sorted_tuples(errors_df, "arrival_seq"))
    )


def test_jobs_populate_serving_tables_in_shared_output_folder(
    spark, hostile_dir, tmp_path
):
    jobs = {
        "transactions": records.transactions_latest,
        "sales_per_category": revenue.sales_per_category,
        "sales_per_day": revenue.sales_per_day,
        "sales_per_month": revenue.sales_per_month,
    }
    results = {
        name: job(spark, hostile_dir, str(tmp_path)).drop("arrival_seq")
        for name, job in jobs.items()
    }
    tables = OutputFolder(spark, str(tmp_path)).tables.tables()
    assert {
        name: collect_sorted_tuples(table.read()) for name, table in tables.items()
    } == {name: collect_sorted_tuples(df) for name, df in results.items()}
