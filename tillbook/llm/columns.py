"""Add columns computed from text with NumPy, processing the input in size-bounded slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# NumPy's working memory is tens of times the slice size.
SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str) -> Column:
    """Convert a column to valid UTF-8 strings, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct to ``rows`` as a top-level column."""
    temp_col = make_temp_column_name()
    rows = rows.withColumn(temp_col, fields)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., dict[str, pa.Array | np.ndarray]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` to ``rows`` by calling ``compute`` on the ``inputs`` as Arrow arrays.

    Only the inputs are sent to Python. The first must be a string, binary or list column; its size determines slicing.
    """
    limit_arrow_batch_size(rows.sparkSession)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_bounded_slices(arrays[0]):
                columns = compute(*(array[row_slice] for array in arrays))
                yield pa.RecordBatch.from_pydict(columns).to_struct_array()

    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for every filter on its result.
    return with_struct_fields(
        rows, F.arrow_udf(apply, schema).asNondeterministic()(*inputs)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already configures a byte limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def iter_bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of an array, each smaller than twice ``SLICE_BYTES`` or containing a single value."""
    pending = [slice(0, len(values))] if len(values) else []
    while pending:
        row_slice = pending.pop()
        if (
            row_slice.stop - row_slice.start == 1
            or values[row_slice].nbytes < 2 * SLICE_BYTES
        ):
            yield row_slice
        else:
            midpoint = (row_slice.start + row_slice.stop) // 2
            pending += [
                slice(midpoint, row_slice.stop),
                slice(row_slice.start, midpoint),
            ]
