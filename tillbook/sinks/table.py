"""Storage-independent interfaces for the serving tables used by jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from tillbook.schema import TableSpec


class Batch(NamedTuple):
    """Idempotency key used to detect a replayed write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class Table(Protocol):
    """A table with one row per key."""

    spec: TableSpec

    def upsert(self, rows: DataFrame, batch: Batch, order: Sequence[str] = ()) -> None:
        """Insert or replace entire rows by key, unless ``batch`` is already committed.

        For each key, the row ranked highest by the bigint ``order`` columns is kept across all of a writer's batches.
        Without ``order``, ``rows`` must have unique keys. Retrying an interrupted write completes it.
        """

    def upsert_unique(
        self, rows: DataFrame, batch: Batch, order: Sequence[str] = ()
    ) -> None:
        """Upsert rows whose keys are known to be unique, avoiding the deduplication shuffle."""

    def read(self) -> DataFrame:
        """Return the table's rows."""


class Store(Protocol):
    """A storage backend for tables."""

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating an empty one if it does not exist."""
