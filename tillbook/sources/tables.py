"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet`` under one data directory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.totals import CATEGORY, DAY, MONTH, Grain
from tillbook.schema import (
    CHECKOUTS,
    DOCUMENTS,
    MESSAGES,
    RECORDS,
    SALES_PER_CATEGORY,
    SALES_PER_DAY,
    SALES_PER_MONTH,
    TRANSACTIONS,
    TableSpec,
)
from tillbook.sources.files import stream_parquet
from tillbook.sources.topics import ParquetTopic

PARTNER_MESSAGES = replace(MESSAGES, name="partner_messages")
STORED_TRANSACTIONS = replace(TRANSACTIONS, name="stored_transactions")
STORED_DOCUMENTS = replace(DOCUMENTS, name="stored_documents")
STORED_CATEGORY_TOTALS = replace(SALES_PER_CATEGORY, name="stored_category_totals")
STORED_DAY_TOTALS = replace(SALES_PER_DAY, name="stored_day_totals")
STORED_MONTH_TOTALS = TableSpec(
    "stored_month_totals",
    {"sales_year": "int", "sales_month": "int", "total_sales": "double"},
)


@dataclass(frozen=True)
class InputReader:
    """Reads the tables in ``data_dir`` with explicit schemas."""

    spark: SparkSession
    data_dir: str

    def path(self, spec: TableSpec) -> str:
        """Return the path of the table for ``spec``."""
        return f"{str(self.data_dir).rstrip('/')}/{spec.name}.parquet"

    def messages(self) -> DataFrame:
        """Read the raw topic, one row per message."""
        return self._read(MESSAGES)

    def partner_messages(self) -> DataFrame:
        """Read the raw topic written by partner shops, whose amounts have sub-cent precision."""
        return self._read(PARTNER_MESSAGES)

    def topic(self) -> ParquetTopic:
        """Return the raw topic as a streaming source."""
        return ParquetTopic(self.path(MESSAGES))

    def records(self) -> DataFrame:
        """Read the typed, unvalidated feed, one row per delivery."""
        return self._read(RECORDS)

    def record_stream(self) -> DataFrame:
        """Stream the typed feed file by file, with no ordering guarantee."""
        return stream_parquet(self.spark, self.path(RECORDS), RECORDS)

    def checkouts(self) -> DataFrame:
        """Read the checkouts pending publication."""
        return self._read(CHECKOUTS)

    def transactions(self) -> DataFrame:
        """Read the transactions serving table, one row per id."""
        return self._read(STORED_TRANSACTIONS)

    def documents(self) -> DataFrame:
        """Read the search documents serving table, one row per id."""
        return self._read(STORED_DOCUMENTS)

    def revenue_tables(self) -> list[tuple[Grain, DataFrame]]:
        """Read the three revenue serving tables as (grain, DataFrame) pairs."""
        monthly_df = self._read(STORED_MONTH_TOTALS).toDF(*SALES_PER_MONTH.columns)
        return [
            (CATEGORY, self._read(STORED_CATEGORY_TOTALS)),
            (DAY, self._read(STORED_DAY_TOTALS)),
            (MONTH, monthly_df),
        ]

    def revenue_listing(self) -> DataFrame:
        """Union the three revenue serving tables into ``target``, ``row_key`` and ``total_sales`` columns."""
        return reduce(
            DataFrame.union, [grain.listing(df) for grain, df in self.revenue_tables()]
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))
