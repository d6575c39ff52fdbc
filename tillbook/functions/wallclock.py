"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` convert these through the session time zone,
which shifts timestamps that fall in a daylight saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_ISO_MINUTE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
# Producers may omit the seconds and append a Z, which is dropped without time zone conversion.
MESSAGE_TIME_PATTERN = (
    rf"\A{_ISO_MINUTE_PATTERN}(?::[0-9]{{2}}(?:\.[0-9]{{1,9}})?)?Z?\z"
)
DOCUMENT_TIME_PATTERN = rf"\A{_ISO_MINUTE_PATTERN}:[0-9]{{2}}(?:\.[0-9]+)?\z"


def parse_time(text: Column, pattern: str) -> Column:
    """Parse an ISO timestamp, truncated to microseconds; null if it is invalid or does not match ``pattern``."""
    return F.when(
        text.rlike(pattern), F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    )


def format_time(time_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` plus any fractional seconds, without trailing zeros."""
    return F.replace(F.col(time_col).cast("string"), F.lit(" "), F.lit("T"))


def truncate_to_day(time_col: str = "transaction_date") -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(time_col).cast("date")


def truncate_to_month(time_col: str = "transaction_date") -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(time_col), "month")


def year_and_month(time_col: str = "transaction_date") -> list[Column]:
    """Return ``year`` and ``month`` (1 to 12) columns for a timestamp or date."""
    return [
        F.year(truncate_to_day(time_col)).alias("year"),
        F.month(truncate_to_day(time_col)).alias("month"),
    ]


def to_epoch_micros(time_col: str = "transaction_date") -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours."""
    return (
        (F.col(time_col) - _epoch()).cast("decimal(18, 6)") * MICROS_PER_SECOND
    ).cast("bigint")


def to_epoch_hour(time_col: str = "transaction_date") -> Column:
    """Return wall-clock hours since the Unix epoch, rounded down."""
    return 24 * F.unix_date(truncate_to_day(time_col)) + F.hour(time_col)


def from_epoch_hour(hour_col: str) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return _epoch() + F.make_dt_interval(hours=hour_col)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
