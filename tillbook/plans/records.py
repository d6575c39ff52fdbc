"""Batch jobs that validate, deduplicate and track changes in the typed feed ``transaction_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import reconcile, record_audits, versions
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.validate import find_invalid_records, filter_loadable
from tillbook.plans.outputs import OutputFolder
from tillbook.schema import (
    FIELDS,
    QUARANTINED_RECORDS,
    RECORDS,
    TRANSACTIONS,
    TableSpec,
)
from tillbook.session import run_concurrently
from tillbook.sources.tables import STORED_TRANSACTIONS, InputReader

VALID_RECORDS = TableSpec("sound_records", RECORDS.columns, RECORDS.keys)


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the records into valid and quarantine tables, and return every constraint violation."""
    records = InputReader(spark, data_dir).records()
    tables = OutputFolder(spark, output_dir).tables
    quarantine = tables.table(QUARANTINED_RECORDS)
    run_concurrently(
        spark,
        lambda: tables.table(VALID_RECORDS).upsert(filter_loadable(records)),
        lambda: quarantine.upsert(find_invalid_records(records).hint("rebalance")),
    )
    return quarantine.read().select("arrival_seq", F.inline("faults"))


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose reported total does not match price times quantity."""
    return record_audits.find_line_total_mismatches(
        InputReader(spark, data_dir).records()
    )


def transactions_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the transactions table from the latest loadable record for each id."""
    table = OutputFolder(spark, output_dir).tables.table(TRANSACTIONS)
    records = filter_loadable(InputReader(spark, data_dir).records())
    table.replace(
        latest_per_key(records, TRANSACTIONS.keys, ["arrival_seq"]),
        order=["arrival_seq"],
    )
    return table.read(with_provenance=True).select(
        *FIELDS, F.col("order_values")[0].alias("arrival_seq")
    )


def merge_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the loadable records into the stored transactions and quarantine the rest.

    Returns the merged table with an ``action`` per row: inserted, updated, unchanged (the incoming record is
    identical) or kept (no incoming record).
    """
    inputs = InputReader(spark, data_dir)
    tables = OutputFolder(spark, output_dir).tables
    table = tables.table(TRANSACTIONS)
    table.adopt(inputs.path(STORED_TRANSACTIONS))
    version_before = table.version
    run_concurrently(
        spark,
        lambda: table.upsert(filter_loadable(inputs.records()), order=["arrival_seq"]),
        lambda: tables.table(QUARANTINED_RECORDS).upsert(
            find_invalid_records(inputs.records()).hint("rebalance")
        ),
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(~F.col("is_rewritten"), "kept")
        .when(F.col("before") == F.struct(*FIELDS), "unchanged")
        .otherwise("updated")
    )
    return table.read_against(version_before, FIELDS).select(
        *FIELDS, action.alias("action")
    )


def transaction_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered record as an insert, update or duplicate of its transaction."""
    return versions.build_change_feed(InputReader(spark, data_dir).records())


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction version that the upsert overwrites, with its validity period."""
    return versions.build_version_history(InputReader(spark, data_dir).records())


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue as of month end with its restated value."""
    return versions.compute_monthly_restatements(InputReader(spark, data_dir).records())


def build_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record arrival delays per day to show how long each daily total keeps changing."""
    return record_audits.summarize_late_arrivals(InputReader(spark, data_dir).records())


def reconcile_totals_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals, which count every delivery, with the table, which keeps the latest record per id."""
    return reconcile.reconcile_delivery_totals(InputReader(spark, data_dir).records())
