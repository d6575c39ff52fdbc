"""Detect out-of-order batches in streams whose results depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.table import Batch

_HIGH_WATER_MARKS = TableSpec(
    "reached_places",
    {"lane": "array<bigint>", "place": "array<bigint>"},
    keys=("lane",),
)


class OrderGuard:
    """Track a stream's high-water mark over the bigint columns in ``order``.

    If ``partition_cols`` is given, such as the topic partition, ordering is checked separately per partition.
    """

    def __init__(
        self,
        state: ParquetStore,
        order: Sequence[str],
        partition_cols: Sequence[str] = (),
    ):
        self._reached = state.table(_HIGH_WATER_MARKS)
        self._order, self._within = order, partition_cols

    def admit(self, batch_df: DataFrame, batch: Batch) -> None:
        """Advance the high-water marks, failing if any row is at or below its partition's previous mark."""
        partition_key = F.array(*self._within).cast("array<bigint>").alias("lane")
        positions_df = batch_df.select(
            partition_key, F.array(*self._order).alias("new")
        )
        by_partition = positions_df.unionByName(
            self._reached.read(), allowMissingColumns=True
        ).groupBy("lane")
        bounds_df = by_partition.agg(
            F.max("place").alias("reached"),
            F.min("new").alias("first"),
            F.max("new").alias("last"),
        )
        error_message = F.format_string(
            f"batch {batch.number} goes backwards in ({', '.join(self._order)}): %s has come after %s",
            *(F.col(name).cast("string") for name in ("first", "reached")),
        )
        order_check = F.when(
            F.col("first") <= F.col("reached"), F.raise_error(error_message)
        )
        self._reached.replace(
            bounds_df.withColumn(
                "place", order_check.otherwise(F.greatest("reached", "last"))
            ),
            batch,
        )
