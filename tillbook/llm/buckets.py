"""Bucketed shuffle for grouping large numbers of narrow rows by key when NumPy both produces and consumes them.

For rows of just a few numbers, Spark's per-row overhead in shuffles, sorts and Python transfers far outweighs the cost
of the data. Keys are therefore assigned to buckets, and batches of a bucket's rows are packed into single columnar rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegralType, LongType, StructType

from tillbook.llm.ragged import pack_bytes, pack_lists, unpack_bytes

# These bound per-task memory. Larger inputs use more packing steps and more buckets.
ROWS_PER_STEP = 2**18
ROWS_PER_BUCKET = 2**19
_MIN_BUCKETS_PER_TASK = 16
_BUCKET_COLUMN = "_bucket"

Batches = Iterator[pa.RecordBatch]
KeyFunction = Callable[[pa.RecordBatch], np.ndarray]


class BucketedRows:
    """The output of ``rows.mapInArrow(map_func, schema)``, packed into enough buckets for ``expected_rows``.

    The output must not contain nulls. ``keys`` must return hashes, and hot keys must be salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        map_func: Callable[[Batches], Batches],
        schema: str,
        keys: KeyFunction,
        expected_rows: float,
    ):
        num_tasks = max(
            rows.rdd.getNumPartitions(),
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_buckets = max(
            _MIN_BUCKETS_PER_TASK * num_tasks, int(expected_rows / ROWS_PER_BUCKET)
        )
        row_schema = StructType.fromDDL(schema)
        packed_schema = StructType().add(_BUCKET_COLUMN, LongType())
        for field in row_schema:
            is_integer = isinstance(field.dataType, IntegralType)
            packed_schema.add(
                field.name, BinaryType() if is_integer else ArrayType(field.dataType)
            )
        self.packed = rows.mapInArrow(
            lambda batches: _pack(keys, num_buckets, map_func(batches)), packed_schema
        )
        self._unpack = partial(_unpack, keys, to_arrow_schema(row_schema))

    def map_by_key(
        self, map_func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Apply ``map_func`` to the unpacked rows. All rows with the same key are contiguous within a single batch."""
        unpack = self._unpack
        sorted_buckets = self.packed.repartition(_BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN
        )
        return sorted_buckets.mapInArrow(
            lambda batches: map_func(unpack(batches)), schema
        )


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal keys."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]])
    )


def _pack(keys: KeyFunction, num_buckets: int, batches: Batches) -> Batches:
    for batch in _coalesce_batches(batches):
        bucket_ids = (keys(batch) % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = find_run_offsets(bucket_ids[order])
        packed_columns = {
            _BUCKET_COLUMN: bucket_ids[order[offsets[:-1]]].astype(np.int64)
        }
        for name, values in zip(batch.schema.names, batch.columns):
            if pa.types.is_integer(values.type):
                packed_columns[name] = pack_bytes(values.to_numpy()[order], offsets)
            else:
                packed_columns[name] = pack_lists(values.take(order), offsets)
        yield pa.RecordBatch.from_pydict(packed_columns)


def _unpack(keys: KeyFunction, schema: pa.Schema, batches: Batches) -> Batches:
    def unpack_column(packed: pa.Array, dtype: pa.DataType) -> pa.Array | np.ndarray:
        return (
            unpack_bytes(packed)[0].view(dtype.to_pandas_dtype())
            if pa.types.is_integer(dtype)
            else packed.flatten()
        )

    for batch in _align_batches_to_buckets(batches):
        rows = pa.RecordBatch.from_arrays(
            [unpack_column(batch[field.name], field.type) for field in schema],
            schema=schema,
        )
        yield rows.take(np.argsort(keys(rows)))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_STEP:
            coalesced_batch = pa.concat_batches(pending)
            pending = []
            num_rows = 0
            yield coalesced_batch
    if num_rows:
        yield pa.concat_batches(pending)


def _align_batches_to_buckets(batches: Batches) -> Batches:
    pending = []
    for batch in filter(len, batches):
        if last_bucket_start := find_run_offsets(batch[_BUCKET_COLUMN].to_numpy())[-2]:
            pending.append(batch[:last_bucket_start])
        if pending and pending[-1][_BUCKET_COLUMN][-1] != batch[_BUCKET_COLUMN][-1]:
            aligned_batch = pa.concat_batches(pending)
            pending = []
            yield aligned_batch
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)
