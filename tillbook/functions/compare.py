"""Field-by-field comparison of two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",", *[F.when(~left[field].eqNullSafe(right[field]), field) for field in fields]
    )
