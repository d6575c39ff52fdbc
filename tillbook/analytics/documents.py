"""Aggregations and keyword search over search index documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, to_cents_double
from tillbook.functions.text import extract_distinct_words
from tillbook.functions.wallclock import to_epoch_hour, from_epoch_hour, to_epoch_micros
from tillbook.operators.decode import decode_documents
from tillbook.operators.ordered import RowNumber, over_groups
from tillbook.operators.shaping import spread, with_column_evaluated_once
from tillbook.storage import materialize

_HOURS_PER_ROW = 24 * 365


def compute_hourly_histogram(documents: DataFrame) -> DataFrame:
    """Return the document count and revenue for every clock hour from the first dated document to the last."""
    decoded = decode_documents(spread(documents), ["transaction_date", "total_sales"])
    hourly_totals = materialize(
        decoded.where("transaction_date IS NOT NULL")
        .groupBy(to_epoch_hour().alias("hour"))
        .agg(
            F.count("*").alias("document_count"),
            from_cents(F.sum(to_cents_double())).alias("revenue"),
        )
    )
    # Generate the hours in chunks, since one outlier date would make a single array very large.
    hour_spine = (
        hourly_totals.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "first", F.explode(F.sequence("first", "last", F.lit(_HOURS_PER_ROW)))
        )
        .withColumn("last", F.least("last", F.col("first") + _HOURS_PER_ROW - 1))
        .select(F.explode(F.sequence("first", "last")).alias("hour"))
    )
    filled = hour_spine.join(hourly_totals, "hour", "left").fillna(0)
    return filled.select(
        from_epoch_hour("hour").alias("hour_start"), "document_count", "revenue"
    )


def search(documents: DataFrame, queries: Sequence[str]) -> DataFrame:
    """For each query, return the documents containing all its terms across name, brand and category.

    Matching is case-insensitive and accent-sensitive. Hits rank newest first, null dates last, then by id.
    """
    text_cols = ["product_name", "product_brand", "product_category"]
    decoded = decode_documents(spread(documents), [*text_cols, "transaction_date"])
    query_terms = documents.sparkSession.range(1).select(
        F.array(*[extract_distinct_words(F.lit(query)) for query in queries])
    )
    match_exprs = [
        F.when(F.size(F.array_except(F.lit(terms), "words")) == 0, query)
        for query, terms in dict(zip(queries, query_terms.first()[0])).items()
    ]
    hits = with_column_evaluated_once(
        decoded, "words", extract_distinct_words(*text_cols)
    ).select(
        F.explode(F.array(*match_exprs)).alias("search_text"),
        "document_id",
        "product_name",
        F.isnull("transaction_date").alias("is_undated"),
        (-to_epoch_micros()).alias("age"),
    )
    ranked = over_groups(
        materialize(hits.where("search_text IS NOT NULL")),
        ["search_text"],
        ["is_undated", "age", "document_id"],
        hit_rank=RowNumber(),
    )
    return ranked.drop("is_undated", "age")
