"""Evaluate an expensive expression once per row, no matter how often it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, preventing Catalyst from re-evaluating ``expr`` in every branch that references it."""
    return F.get(F.transform(F.array(expr), func), 0)
