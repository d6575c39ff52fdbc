"""Jobs over the search index ``stored_documents``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import documents, reconcile
from tillbook.plans.outputs import OutputFolder
from tillbook.sinks.index import FolderIndex
from tillbook.sources.tables import STORED_DOCUMENTS, InputReader

SAVED_SEARCHES = ("kettle", "Folding Lamp", "café tea", "travel luggage")


def reconcile_index_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that differ between the search index and the transactions table."""
    inputs = InputReader(spark, data_dir)
    return reconcile.reconcile_index(inputs.transactions(), inputs.documents())


def repair_document_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the search index with the transactions table, writing only the differences.

    Upserts missing and stale documents from the table and deletes orphaned documents. Returns the index
    with a ``repaired`` flag on the documents written by this run.
    """
    inputs = InputReader(spark, data_dir)
    index = FolderIndex(spark, OutputFolder(spark, output_dir).index_dir).table
    index.adopt(inputs.path(STORED_DOCUMENTS))
    version_before = index.version
    corrections = reconcile.build_index_corrections(inputs.transactions(), index.read())
    index.upsert_unique(corrections, delete_where=F.isnull("document_json"))
    is_repaired = (F.col("table_version") > version_before).alias("repaired")
    return index.read(with_provenance=True).select(
        "document_id", "document_json", is_repaired
    )


def hourly_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document count and revenue per hour, including hours with no documents."""
    return documents.compute_hourly_histogram(InputReader(spark, data_dir).documents())


def search_documents(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Run keyword searches over the indexed transactions and return all hits, newest first."""
    return documents.search(InputReader(spark, data_dir).documents(), searches)
