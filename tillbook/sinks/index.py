"""Search index sinks that store one full JSON document per transaction id, in Parquet or a search cluster."""

from __future__ import annotations

import http.client
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import latest_per_key
from tillbook.schema import DOCUMENTS, INDEX_NAME
from tillbook.session import register_pickle_by_value
from tillbook.sinks import retry, search_cluster
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.search_cluster import SearchCluster
from tillbook.sinks.table import Batch

register_pickle_by_value(retry, search_cluster, sys.modules[__name__])

DOCUMENTS_PER_REQUEST = 20
# Config key for the Authorization header value. Spark redacts settings with "token" in their name from its logs.
TOKEN_CONF_KEY = "spark.tillbook.index.token"
# Keeps external versions derived from the order columns above the cluster's auto-incremented versions.
_BASE_VERSION = 2**32
_TIE_BREAKER_RANGE = 2**16
# The cluster's default limit on slices per scroll.
_MAX_READERS = 1024


class DocumentIndex(ABC):
    """A document store keyed by id, with columns ``document_id`` and ``document_json``."""

    def upsert(
        self, documents_df: DataFrame, batch: Batch, order: Sequence[str]
    ) -> None:
        """Upsert documents, keeping the latest per id by ``order`` across this and all earlier batches."""
        self.upsert_unique(
            latest_per_key(documents_df, DOCUMENTS.keys, order), batch, order
        )

    @abstractmethod
    def upsert_unique(
        self, documents_df: DataFrame, batch: Batch, order: Sequence[str]
    ) -> None:
        """Like ``upsert``, but assumes unique ids to avoid the deduplication shuffle. Idempotent."""

    @abstractmethod
    def delete(self, ids_df: DataFrame) -> None:
        """Delete documents by ``document_id``. The ids must be distinct; missing documents are ignored."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all documents, with an ``is_upserted`` flag that is false for those loaded from another source."""


class FolderIndex(DocumentIndex):
    """An index stored as a Parquet table under ``root``, readable by the search and chart jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = ParquetStore(spark, root).table(DOCUMENTS)

    def upsert_unique(
        self, documents_df: DataFrame, batch: Batch, order: Sequence[str]
    ) -> None:
        self.table.upsert_unique(documents_df, batch, order)

    def delete(self, ids_df: DataFrame) -> None:
        self.table.delete(ids_df)

    def read(self) -> DataFrame:
        is_upserted = (F.col("table_version") > 0).alias("is_upserted")
        return self.table.read(with_provenance=True).select(
            *DOCUMENTS.columns, is_upserted
        )


class HttpIndex(DocumentIndex):
    """An Elasticsearch or OpenSearch index, written and read from the executors.

    The first two ``order`` columns, such as offset and partition, form the document's external version. The cluster
    ignores lower versions and accepts equal ones, so a replay overwrites. ``headers`` may include credentials.
    ``connect`` is a connection factory that takes a host, for example to use a custom TLS context.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        *,
        headers: Mapping[str, str] | None = None,
        documents_per_request: int = DOCUMENTS_PER_REQUEST,
        retries: retry.Retry = retry.Retry(),
        connect: Callable[[str], http.client.HTTPConnection] | None = None,
    ):
        self._spark = spark
        self._cluster = SearchCluster(
            url, dict(headers or {}), documents_per_request, retries, connect
        )

    def upsert_unique(
        self, documents_df: DataFrame, batch: Batch, order: Sequence[str]
    ) -> None:
        tie_breaker = (
            F.least(order[1], F.lit(_TIE_BREAKER_RANGE - 1)) if len(order) > 1 else 0
        )
        version = F.col(order[0]) * _TIE_BREAKER_RANGE + tie_breaker + _BASE_VERSION
        action = _build_bulk_action(
            "index",
            version.alias("version"),
            F.lit("external_gte").alias("version_type"),
        )
        self._send(
            documents_df.select(
                F.concat(action, "document_json", F.lit("\n")).alias("lines")
            )
        )

    def delete(self, ids_df: DataFrame) -> None:
        self._send(ids_df.select(_build_bulk_action("delete").alias("lines")))

    def read(self) -> DataFrame:
        cluster = self._cluster
        num_slices = min(self._spark.sparkContext.defaultParallelism, _MAX_READERS)
        column_names = [*DOCUMENTS.columns, "version"]
        cluster.refresh(INDEX_NAME)

        def scroll_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slice_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                for page in cluster.scroll(INDEX_NAME, slice_id, num_slices):
                    yield pa.record_batch(list(map(pa.array, zip(*page))), column_names)

        documents_df = self._spark.range(
            num_slices, numPartitions=num_slices
        ).mapInArrow(scroll_slices, f"{DOCUMENTS.ddl}, version bigint")
        return documents_df.select(
            *DOCUMENTS.columns, (F.col("version") >= _BASE_VERSION).alias("is_upserted")
        )

    def _send(self, actions_df: DataFrame) -> None:
        cluster = self._cluster

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cluster.apply(batch["lines"].to_pylist())
                yield batch[:0]

        actions_df.mapInArrow(send_batches, actions_df.schema).write.format(
            "noop"
        ).mode("append").save()


def open_index(
    spark: SparkSession, destination: str, seed_path: str | None = None
) -> DocumentIndex:
    """Open the index at ``destination``, either an ``http://`` or ``https://`` URL or a directory.

    A new directory is seeded with a copy of the documents at ``seed_path``. A cluster is used as is.
    """
    if destination.startswith(("http://", "https://")):
        token = spark.conf.get(TOKEN_CONF_KEY, None)
        return HttpIndex(
            spark, destination, headers={"Authorization": token} if token else None
        )
    index = FolderIndex(spark, destination)
    if seed_path is not None:
        index.table.adopt(seed_path)
    return index


def _build_bulk_action(op_type: str, *options: Column) -> Column:
    metadata = F.struct(
        F.lit(INDEX_NAME).alias("_index"), F.col("document_id").alias("_id"), *options
    )
    return F.concat(F.to_json(F.struct(metadata.alias(op_type))), F.lit("\n"))
