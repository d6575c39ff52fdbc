"""Running totals that are rounded to cents after every addition.

A key's total starts as its first, unrounded amount, and each subsequent amount updates it to
``floor((total + amount) * 100 + 0.5) / 100`` in double precision. With half cents the result depends on row order
and on the exact running total, so a plain sum cannot be used, yet a single key may be too large for one task.
The bit-exact result is computed in parallel:

1. Large keys are split into slices. A prefix sum of cents estimates each slice's opening total (``entry``), the
   total in cents after its first row.
2. Each slice computes its closing total for all opening totals within ``reach`` of the estimate (``fold_math``).
3. Totals are propagated per key through these summaries, one row per slice, giving the actual opening totals.
4. A slice whose actual opening total is out of range is summarised again from that value. This is rare, and every
   iteration resolves at least the first such slice of each key.

Each slice is streamed to Python one sorted batch at a time, so memory use does not depend on its size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import to_cents_double
from tillbook.operators import fold_math
from tillbook.operators.lookups import broadcast_left_join
from tillbook.operators.slices import SLICE, SlicedFrame, is_split, slice_groups
from tillbook.session import register_pickle_by_value
from tillbook.storage import materialize

register_pickle_by_value(fold_math, sys.modules[__name__])

_ARRIVAL_ORDER = ("arrival_seq",)
# A slice's opening total and maximum change. Both are null for an unsplit key, and entry also for a key's first slice.
_INITIAL_STATE_COLUMNS = ("entry", "travel")
_SUMMARY_SCHEMA = (
    "record_count bigint, first_amount double, guess double, travel double, closings array<double>, reach double, "
    "total_sales double"
)
_BatchIterator = Iterator[pa.RecordBatch]


def fold_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = _ARRIVAL_ORDER
) -> DataFrame:
    """Return ``record_count`` and the final ``total_sales`` per key, adding rows in ``order`` with nulls first."""
    sliced = _slice_amounts(df, keys, order)
    if sliced.any_split:
        estimated_df = materialize(
            _summarise_slices(sliced, sliced.rows, _estimate_opening_totals(sliced))
        )
        resolved_df = _resolve_slice_totals(sliced, estimated_df.where(is_split()))
        summaries = estimated_df.where(~is_split()).unionByName(
            resolved_df.select(*estimated_df.columns)
        )
    else:
        summaries = _summarise_slices(sliced, sliced.rows, entries=None)
    return summaries.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"),
        F.max_by("total_sales", SLICE).alias("total_sales"),
    )


def fold_steps(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = _ARRIVAL_ORDER
) -> DataFrame:
    """Return each row's ``keys`` and ``order`` columns with the key's running ``total_sales``, including that row."""
    sliced = _slice_amounts(df, keys, order)
    entries = None
    if sliced.any_split:
        entries = _resolve_slice_totals(
            sliced,
            _summarise_slices(
                sliced, sliced.split_rows, _estimate_opening_totals(sliced)
            ),
        )
    return _apply_per_slice(
        sliced, sliced.rows, entries, _fold_slice, sliced.unsliced().schema
    )


def _slice_amounts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedFrame:
    return slice_groups(df.select(*keys, *order, "total_sales"), keys, order)


def _filter_to_slices(
    sliced: SlicedFrame, df: DataFrame, slices: DataFrame
) -> DataFrame:
    selected_slices = slices.select(*sliced.slice_keys, F.lit(True).alias("is_chosen"))
    return (
        broadcast_left_join(df, selected_slices, sliced.slice_keys)
        .where("is_chosen")
        .drop("is_chosen")
    )


def _apply_per_slice(
    sliced: SlicedFrame,
    df: DataFrame,
    entries: DataFrame | None,
    slice_fn: Callable[[_BatchIterator], _BatchIterator],
    schema: StructType,
) -> DataFrame:
    """Apply ``slice_fn`` to each slice of ``df``, passing sorted batches that include ``_INITIAL_STATE_COLUMNS``."""
    keys = list(sliced.slice_keys)
    output_columns = schema.names
    if entries is None:
        df = df.withColumns(
            dict.fromkeys(_INITIAL_STATE_COLUMNS, F.lit(None).cast("double"))
        )
    else:
        df = broadcast_left_join(
            df, entries.select(*keys, *_INITIAL_STATE_COLUMNS), keys
        )

    def process_partition(batches: _BatchIterator) -> _BatchIterator:
        chunks = (chunk for batch in batches for chunk in _split_by_key(batch, keys))
        for _, slice_chunks in groupby(
            chunks, lambda chunk: [chunk[key][0].as_py() for key in keys]
        ):
            yield from (
                result.select(output_columns) for result in slice_fn(slice_chunks)
            )

    amounts = df.select(*keys, *sliced.order, "total_sales", *_INITIAL_STATE_COLUMNS)
    return (
        amounts.repartition(SLICE)
        .sortWithinPartitions(*keys, *sliced.order)
        .mapInArrow(process_partition, schema)
    )


def _summarise_slices(
    sliced: SlicedFrame, df: DataFrame, entries: DataFrame | None
) -> DataFrame:
    schema = StructType(
        [*df.select(*sliced.slice_keys).schema, *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    return _apply_per_slice(sliced, df, entries, _summarise_slice, schema)


def _estimate_opening_totals(sliced: SlicedFrame) -> DataFrame:
    """Estimate the opening total of each slice of a split key by summing the key's cents through its first row."""
    slice_sums = sliced.split_rows.groupBy(*sliced.slice_keys).agg(
        F.sum(to_cents_double()).alias("cents"),
        F.min_by(to_cents_double(), sliced.place).alias("first_cents"),
        F.sum(100 * F.abs("total_sales") + 1).alias("travel"),
    )
    preceding_window = sliced.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    return slice_sums.withColumn(
        "entry", F.sum("cents").over(preceding_window) + F.col("first_cents")
    )


def _resolve_slice_totals(sliced: SlicedFrame, summaries: DataFrame) -> DataFrame:
    """Return the ``summaries`` of the split keys, each with its exact ``entry`` and closing ``total_sales``."""
    schema = StructType(
        [*summaries.schema, *StructType.fromDDL("entry double, exact boolean")]
    )
    df = sliced.split_rows
    for iteration in count():
        propagated_df = materialize(
            summaries.groupBy(*sliced.keys).applyInArrow(_propagate_totals, schema)
        )
        inexact_df = propagated_df.where(~F.col("exact"))
        if inexact_df.isEmpty():
            return propagated_df
        if iteration == 1:
            # A total that is inexact twice tends to need more retries, so materialize the unresolved slices.
            is_unresolved = F.bool_or(~F.col("exact")).over(sliced.across_slices())
            df = materialize(
                _filter_to_slices(
                    sliced,
                    df,
                    propagated_df.withColumn("is_open", is_unresolved).where("is_open"),
                )
            )
        recomputed_df = _summarise_slices(
            sliced, _filter_to_slices(sliced, df, inexact_df), inexact_df
        )
        summaries = (
            propagated_df.where("exact")
            .select(*recomputed_df.columns)
            .unionByName(recomputed_df)
        )


def _split_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> _BatchIterator:
    """Split a batch into runs of consecutive rows with equal ``keys``."""
    codes = np.stack(
        [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
    )
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    return (batch[start:end] for start, end in pairwise([*starts, batch.num_rows]))


def _fold_slice(chunks: _BatchIterator) -> _BatchIterator:
    """Yield one slice's batches with ``total_sales`` replaced by the running total."""
    total = None
    for chunk in chunks:
        amounts = chunk["total_sales"].to_numpy()
        opening_cents = (
            chunk["entry"][0].as_py()
            if total is None
            else fold_math.add(total, amounts[0])
        )
        totals = fold_math.running_totals(amounts, opening_cents)
        total = totals[-1]
        yield chunk.drop_columns("total_sales").append_column(
            "total_sales", pa.array(totals)
        )


def _summarise_slice(chunks: _BatchIterator) -> _BatchIterator:
    """Yield a summary of one slice's candidate closing totals for opening totals near the estimate.

    A key's first slice needs no candidates, as its total is computed directly.
    """
    first_chunk = next(chunks)
    guess, max_change, first_amount = (
        first_chunk[name][0].as_py()
        for name in (*_INITIAL_STATE_COLUMNS, "total_sales")
    )
    row_counts = [1]

    def iter_remaining_amounts() -> Iterator[np.ndarray]:
        for chunk in filter(len, chain([first_chunk[1:]], chunks)):
            row_counts.append(len(chunk))
            yield chunk["total_sales"].to_numpy()

    closings, reach, total = [], 0.0, first_amount
    if guess is None:
        for amounts in iter_remaining_amounts():
            total = fold_math.running_totals(amounts, fold_math.add(total, amounts[0]))[
                -1
            ]
    else:
        (closings, reach), total = (
            fold_math.compute_candidate_closings(
                iter_remaining_amounts(), guess, max_change
            ),
            None,
        )
    summary = {
        "record_count": pa.array([sum(row_counts)], pa.int64()),
        "first_amount": first_chunk["total_sales"][:1],
        "guess": first_chunk["entry"][:1],
        "closings": pa.array([closings], pa.list_(pa.float64())),
        "reach": pa.array([reach], pa.float64()),
        "total_sales": pa.array([total], pa.float64()),
    }
    yield pa.record_batch(
        dict(zip(first_chunk.column_names, first_chunk[:1].columns)) | summary
    )


def _propagate_totals(summaries: pa.Table) -> pa.Table:
    """Propagate one key's running total through its slice summaries in order."""
    summaries = summaries.sort_by(SLICE)
    first, *remaining = summaries.to_pylist()
    totals = [first["total_sales"]]
    entries = [None]
    exact_flags = [True]
    for summary in remaining:
        opening_cents = float(fold_math.add(totals[-1], summary["first_amount"]))
        closing_cents, is_exact = fold_math.resolve_closing_cents(
            opening_cents, summary["guess"], summary["closings"], summary["reach"]
        )
        totals.append(closing_cents / 100)
        entries.append(opening_cents)
        exact_flags.append(is_exact)
    return (
        summaries.drop_columns("total_sales")
        .append_column("total_sales", pa.array(totals, pa.float64()))
        .append_column("entry", pa.array(entries, pa.float64()))
        .append_column("exact", pa.array(exact_flags))
    )
