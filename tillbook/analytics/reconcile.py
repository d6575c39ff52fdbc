"""Reconciliation checks between the served outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.compare import differing_fields
from tillbook.functions.money import to_cents
from tillbook.operators.decode import decode_documents
from tillbook.operators.encode import transaction_json
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.shaping import spread
from tillbook.operators.totals import (
    TARGET_KEYS,
    aggregate_all_grains,
    with_bigint_cents,
)
from tillbook.operators.validate import filter_complete
from tillbook.schema import FIELDS


def reconcile_delivery_totals(records: DataFrame) -> DataFrame:
    """Per revenue key, compare all deliveries (as counted in the totals) with only the latest delivery per id."""

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        totals = with_bigint_cents(aggregate_all_grains(df)).select(
            *TARGET_KEYS, "record_count", "total_cents"
        )
        return totals.toDF(*TARGET_KEYS, f"{prefix}_count", f"{prefix}_cents")

    deliveries = filter_complete(records)
    latest = latest_per_key(deliveries, ["transaction_id"], ["arrival_seq"])
    joined = aggregate_totals(deliveries, "delivered").join(
        aggregate_totals(latest, "current"), list(TARGET_KEYS), "left"
    )
    return joined.fillna(0).withColumn(
        "excess_cents", F.col("delivered_cents") - F.col("current_cents")
    )


def reconcile_served_totals(
    stored_totals: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare each revenue key's stored total with the total recomputed from served ``transactions``, in cents.

    ``status`` is equal, different, missing_total or no_transactions. A transaction without a category counts
    toward its day and month only.
    """
    served = stored_totals.select(*TARGET_KEYS, to_cents().alias("stored_cents"))
    recomputed = with_bigint_cents(aggregate_all_grains(transactions)).where(
        "row_key IS NOT NULL"
    )
    difference = F.zeroifnull("stored_cents") - F.zeroifnull("total_cents")
    status = (
        F.when(F.isnull("stored_cents"), "missing_total")
        .when(F.isnull("total_cents"), "no_transactions")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return served.join(recomputed, list(TARGET_KEYS), "full").select(
        *TARGET_KEYS,
        "stored_cents",
        F.zeroifnull("record_count").alias("transaction_count"),
        F.zeroifnull("total_cents").alias("table_cents"),
        difference.alias("excess_cents"),
        status.alias("status"),
    )


def reconcile_index(transactions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ids that are missing from the index or the table, or whose document and row differ in any field."""
    return _find_mismatches(transactions, documents).drop("row")


def build_index_corrections(transactions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the documents needed to sync the index with the table. A null ``document_json`` marks a deletion."""
    mismatches = _find_mismatches(transactions, documents).select(
        F.col("transaction_id").alias("document_id"), "row.*"
    )
    return mismatches.select(
        "document_id",
        F.when(F.isnotnull("transaction_id"), transaction_json()).alias(
            "document_json"
        ),
    )


def _find_mismatches(transactions: DataFrame, documents: DataFrame) -> DataFrame:
    table_rows = transactions.select("transaction_id", F.struct(*FIELDS).alias("row"))
    index_rows = decode_documents(spread(documents)).select(
        F.col("document_id").alias("transaction_id"),
        F.struct(*FIELDS).alias("document"),
    )
    status = F.when(F.isnull("document"), "missing_in_index").when(
        F.isnull("row"), "missing_in_table"
    )
    diff_cols = F.when(
        status.isNull(), differing_fields(F.col("row"), F.col("document"), FIELDS)
    )
    compared = table_rows.join(index_rows, "transaction_id", "full").select(
        "transaction_id",
        status.otherwise("different").alias("status"),
        diff_cols.alias("differing_columns"),
        "row",
    )
    return compared.where(~F.col("differing_columns").eqNullSafe(""))
