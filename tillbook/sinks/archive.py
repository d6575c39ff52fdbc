"""Move old transactions and their documents from the serving stores to an archive.

The archive is written and verified first, then the documents are deleted, and finally the rows. Any row still in the
serving table is reprocessed, so a run interrupted at any point is completed by the next one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.operators.lookups import LookupTable
from tillbook.schema import FIELD_TYPES, FIELDS, TableSpec
from tillbook.sinks.index import DocumentIndex
from tillbook.sinks.parquet import ParquetTable
from tillbook.sinks.verify import require_copies, with_checksum
from tillbook.storage import materialize

ARCHIVED_TRANSACTIONS = TableSpec(
    "archived_transactions",
    {**FIELD_TYPES, "document_json": "string"},
    keys=("transaction_id",),
)
_ID_COLUMN = "transaction_id"


def archive_before(
    cutoff: datetime, table: ParquetTable, index: DocumentIndex, archive: ParquetTable
) -> None:
    """Archive transactions dated before ``cutoff`` (wall-clock time), along with any matching documents."""
    expired_df = table.read().where(
        F.col("transaction_date") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )
    expired_ids = LookupTable(expired_df.select(_ID_COLUMN))
    if expired_ids.rows.isEmpty():
        return

    def filter_expired(df: DataFrame) -> DataFrame:
        # Every store has one row per id, so skew detection can be skipped.
        return expired_ids.join(
            df,
            [_ID_COLUMN],
            "left_semi",
            salt=_ID_COLUMN,
            like=expired_ids.rows.limit(0),
        )

    # After an interrupted run, a document may exist only in the archive.
    archived_docs_df = filter_expired(archive.read()).select(
        _ID_COLUMN, F.col("document_json").alias("saved_json")
    )
    joined_docs_df = filter_expired(_read_documents(index)).join(
        archived_docs_df, _ID_COLUMN, "full"
    )
    # Materialize only the documents: search results can change between reads, while a table version is immutable.
    documents_df = materialize(
        joined_docs_df.select(
            _ID_COLUMN, F.coalesce("document_json", "saved_json").alias("document_json")
        )
    )
    to_archive_df = expired_df.join(documents_df, _ID_COLUMN, "left")
    checksum = Observation()
    archive.upsert(with_checksum(to_archive_df, checksum))
    require_copies(to_archive_df, archive.last_written(), _ID_COLUMN, checksum)
    index.delete(
        documents_df.where(F.isnotnull("document_json")).select(
            F.col(_ID_COLUMN).alias("document_id")
        )
    )
    table.delete(expired_ids.rows)


def locate_transactions(
    table: ParquetTable, index: DocumentIndex, archive: ParquetTable
) -> DataFrame:
    """Return all transactions with their storage locations (``row_place``, ``document_place``) and documents."""

    def with_locations(
        df: DataFrame, row_location: str, document_location: str
    ) -> DataFrame:
        document_location_col = F.when(
            F.isnotnull("document_json"), document_location
        ).alias("document_place")
        return df.select(
            *FIELDS,
            F.lit(row_location).alias("row_place"),
            document_location_col,
            "document_json",
        )

    serving_df = table.read().join(_read_documents(index), _ID_COLUMN, "left")
    return with_locations(serving_df, "table", "index").union(
        with_locations(archive.read(), "archive", "archive")
    )


def _read_documents(index: DocumentIndex) -> DataFrame:
    return index.read().select(F.col("document_id").alias(_ID_COLUMN), "document_json")
