"""Serialise typed transactions to JSON messages and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_total
from tillbook.functions.wallclock import format_time
from tillbook.schema import FIELDS, to_json_key


def transaction_json() -> Column:
    """Serialise the twelve fields as a single-line JSON object with camelCase keys in schema order, including nulls."""
    values = {field: F.col(field) for field in FIELDS} | {
        "transaction_date": format_time("transaction_date")
    }
    members = [value.alias(to_json_key(field)) for field, value in values.items()]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def with_message(checkouts: DataFrame) -> DataFrame:
    """Add each checkout's ``total_sales``, ``message_key`` and ``message_value``.

    This is the only place where the total is computed; downstream stages pass it through unchanged.
    """
    return checkouts.withColumn("total_sales", line_total()).withColumns(
        {"message_key": F.col("transaction_id"), "message_value": transaction_json()}
    )


def encode_documents(
    transactions: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one search document per transaction, followed by ``extra_columns``."""
    return transactions.select(
        F.col("transaction_id").alias("document_id"),
        transaction_json().alias("document_json"),
        *extra_columns,
    )


def with_amount_and_date(df: DataFrame, json_column: Column | str) -> DataFrame:
    """Add ``total_sales`` and ``date_text``, parsed from the serialised JSON as a consumer would read them."""
    parsed = F.from_json(json_column, "totalSales double, transactionDate string")
    return df.withColumn("_written", parsed).select(
        *df.columns,
        F.col("_written.totalSales").alias("total_sales"),
        F.col("_written.transactionDate").alias("date_text"),
    )


def with_assigned_ids(checkouts: DataFrame) -> DataFrame:
    """Assign a random version-4 UUID to each checkout without an ID, and flag it in ``id_assigned``.

    The IDs are non-deterministic across evaluations, so materialize the result before using it.
    """
    return checkouts.withColumn("id_assigned", F.isnull("transaction_id")).withColumn(
        "transaction_id", F.coalesce("transaction_id", F.uuid())
    )
