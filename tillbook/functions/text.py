"""Word tokenization for product text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_distinct_words(*texts: Column | str) -> Column:
    """Return the distinct lowercased words (maximal runs of letters and digits) in the texts, ignoring nulls."""
    words = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(words, F.lower))
