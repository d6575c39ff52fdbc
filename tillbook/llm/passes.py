"""Helpers for full-table passes: mapping over Arrow batches, summing arrays and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.columns import limit_arrow_batch_size, iter_bounded_slices
from tillbook.llm.ragged import pack_lists, unpack_lists
from tillbook.session import temporary_settings
from tillbook.storage import materialize

_SUMS_PER_ROW = 32
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SliceMapper = Callable[..., Iterable[dict[str, pa.Array | np.ndarray]]]


def map_slices(df: DataFrame, map_fn: SliceMapper, schema: str) -> DataFrame:
    """Apply ``map_fn`` to slices of ``df``. It takes one Arrow array per column and yields dicts of output columns.

    Slices are bounded by the size of the first column.
    """
    return df.mapInArrow(make_partition_mapper(df.sparkSession, map_fn, schema), schema)


def make_partition_mapper(
    spark: SparkSession, map_fn: SliceMapper, schema: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that ``map_slices`` runs on each partition."""
    limit_arrow_batch_size(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch.column(0)):
                for columns in map_fn(*batch[row_slice].columns):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return map_partition


def sum_slices(
    df: DataFrame, count_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the length-``size`` arrays that ``count_fn`` produces for the slices of ``df``.

    Each task computes a partial sum and Spark aggregates them, so only the final array is collected to the driver.
    """
    limit_arrow_batch_size(df.sparkSession)
    shape = (-(-size // _SUMS_PER_ROW), _SUMS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_bounded_slices(batch.column(0)):
                partial_sums.ravel()[:size] += count_fn(*batch[row_slice].columns)
        nonzero_rows = np.flatnonzero(partial_sums.any(axis=1))
        values = pack_lists(
            partial_sums[nonzero_rows].ravel(),
            np.arange(len(nonzero_rows) + 1) * _SUMS_PER_ROW,
        )
        yield pa.RecordBatch.from_pydict({"row": nonzero_rows, "values": values})

    sum_expr = F.array(
        *(F.sum(F.col("values")[i]) for i in range(_SUMS_PER_ROW))
    ).alias("values")
    collected = (
        df.mapInArrow(sum_partition, "row long, values array<double>")
        .groupBy("row")
        .agg(sum_expr)
        .toArrow()
    )
    total = np.zeros(shape)
    values, _ = unpack_lists(collected["values"].combine_chunks())
    total[collected["row"].to_numpy()] = values.reshape(-1, _SUMS_PER_ROW)
    return total.ravel()[:size]


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately instead of at garbage collection."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
