"""Validate typed records against the serving table constraints."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import MAX_TEXT_LENGTH, REQUIRED_FIELDS, TEXT_FIELDS


def filter_complete(records_df: DataFrame) -> DataFrame:
    """Return the records with a non-null id, category and date. Only these count toward revenue."""
    return records_df.where(_is_complete())


def filter_loadable(records_df: DataFrame) -> DataFrame:
    """Return the complete records whose text fields are within the transactions table's length limit."""
    return records_df.where(_is_loadable())


def find_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that cannot be loaded, with all columns plus one ``faults`` entry per invalid column."""
    missing_errors = [
        F.when(
            F.isnull(field), _fault_struct(field, "missing", F.lit(None).cast("int"))
        )
        for field in REQUIRED_FIELDS
    ]
    length_errors = [
        F.when(
            ~_is_within_max_length(field),
            _fault_struct(field, "too_long", F.length(field)),
        )
        for field in TEXT_FIELDS
    ]
    return records_df.where(~_is_loadable()).withColumn(
        "faults", F.array_compact(F.array(*missing_errors, *length_errors))
    )


def _is_complete() -> Column:
    return reduce(
        operator.and_, (F.col(field).isNotNull() for field in REQUIRED_FIELDS)
    )


def _is_loadable() -> Column:
    return reduce(
        operator.and_,
        (_is_within_max_length(field) for field in TEXT_FIELDS),
        _is_complete(),
    )


def _is_within_max_length(field: str) -> Column:
    return F.isnull(field) | (F.length(field) <= MAX_TEXT_LENGTH)


def _fault_struct(field: str, problem: str, text_length: Column) -> Column:
    return F.struct(
        F.lit(field).alias("column_name"),
        F.lit(problem).alias("problem"),
        text_length.alias("text_length"),
    )
