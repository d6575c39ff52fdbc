"""A reproducible shuffle of a table into shards, in built-in expressions.

The rows are numbered from 0 to n - 1, and a keyed Feistel network permutes the numbers. The network acts on a grid of
a little over n cells; a number that lands beyond n is sent through it again until it is back in range, which is known
as cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Shard and slot are the remainder
and the quotient of the permuted number, so both follow from the row number, n and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.once import evaluate_once
from tillbook.llm.columns import make_temp_column_name, with_struct_fields
from tillbook.operators.ordered import RowNumber, over_groups

_FEISTEL_STEPS = 6


def assign_shards(
    rows: DataFrame, shards: int, *, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots run from 0 without gaps, and shards differ by one row at most.

    Rows are numbered by ``order_by``, nulls first, and ties by a hash of their content, so the result does not depend
    on how the input is laid out. Every row gets a place of its own, repeated ones too, whatever its text. ``rows`` is
    evaluated several times, so store it first if it is costly.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    whole = F.struct("*")
    keyed = rows.select(
        whole.alias("row"),
        F.col(order_by).alias("id"),
        F.xxhash64(whole.cast("string")).alias("tie"),
    )
    numbered = over_groups(keyed, [], ["id", "tie"], number=RowNumber())
    name = make_temp_column_name()

    def place(position: Column) -> Column:
        shard = (position % shards).cast("int")
        return F.struct(
            F.col(name).alias("row_number"),
            shard.alias("shard"),
            _div(position, shards).alias("slot"),
        )

    placed = evaluate_once(permute(F.col(name), max(rows.count(), 1), seed), place)
    return with_struct_fields(
        numbered.select("row.*", (F.col("number") - 1).alias(name)), placed
    ).drop(name)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder with one subfolder per shard, whose files hold the slots in the order of their names.

    Many tasks share the writing of each shard.
    """
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def permute(number: Column, count: int, seed: int) -> Column:
    """Where the permutation of 0 to ``count - 1`` that ``seed`` selects sends ``number``."""
    side = math.isqrt(count - 1) + 1
    spare_cells = side * side - count

    def feistel_step(cell: Column, step: Column) -> Column:
        left, right = _div(cell, side), cell % side
        return (
            right * side
            + (left + F.pmod(F.xxhash64(F.lit(seed).cast("long"), step, right), side))
            % side
        )

    def encipher(cell: Column) -> Column:
        return F.aggregate(F.lit(list(range(_FEISTEL_STEPS))), cell, feistel_step)

    def walk(cell: Column) -> Column:
        # A walk visits no cell twice, so the number of spare cells bounds its length.
        steps = F.array_repeat(F.lit(0), F.when(cell < count, 0).otherwise(spare_cells))
        return F.aggregate(
            steps, cell, lambda at, _: F.when(at < count, at).otherwise(encipher(at))
        )

    return evaluate_once(encipher(number.cast("long")), walk)


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
