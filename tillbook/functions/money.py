"""Column expressions for monetary amounts and conversion to and from cents.

Ties round toward positive infinity, and rounding applies to the floating-point product ``amount * 100``:
1.005 becomes 100 cents and -0.125 becomes -12. Spark's ``round`` gives a different result in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str = "total_sales") -> Column:
    """Convert an amount to whole cents as a bigint, so sums are exact regardless of order."""
    return F.floor(_to_column(amount) * 100.0 + 0.5)


def to_cents_double(amount: Column | str = "total_sales") -> Column:
    """Convert an amount to whole cents as a double, for values that may overflow a bigint."""
    shifted = _to_column(amount) * 100.0 + 0.5
    return F.when(
        F.abs(shifted) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(shifted).cast("double")
    ).otherwise(shifted)


def from_cents(total_cents: Column | str) -> Column:
    """Convert cents to a currency amount."""
    return _to_column(total_cents) / 100.0


def revenue(amount: Column | str = "total_sales") -> Column:
    """Sum the amounts after rounding each to cents. The aggregate is 0 if there are none."""
    return from_cents(F.coalesce(F.sum(to_cents(amount)), F.lit(0)))


def line_total() -> Column:
    """Return unit price times quantity, without rounding."""
    return F.col("product_price") * F.col("product_quantity")
