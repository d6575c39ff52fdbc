"""Sessionize a stream of customer purchases in which any record may arrive late.

Spark's session windows require a watermark, or else emit every session with every batch. Here the sessions
table serves as the state store. Each batch is pre-aggregated to one interval per customer and time bucket
(30 minutes by default), then merged only with stored sessions for the same customer and day. This limits skew:
even for a hot customer key, the rows sent to its task are bounded by the number of buckets in those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import MICROS_PER_MINUTE, to_epoch_micros
from tillbook.operators.validate import filter_complete
from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetStore, ParquetTable
from tillbook.sinks.table import Batch
from tillbook.storage import cached
from tillbook.streaming.days import build_date_overlap_filter
from tillbook.streaming.runner import StreamRun

CUSTOMER_SESSIONS = TableSpec(
    "customer_sessions",
    {
        "customer_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "record_count": "bigint",
        "total_cents": "bigint",
        "revenue": "double",
        # Spark can skip Parquet pages when filtering on dates, but not on timestamp_ntz columns.
        "first_day": "date",
        "last_day": "date",
    },
    keys=("customer_id", "session_start"),
)


def keep_sessions(
    records: DataFrame, store: ParquetStore, run: StreamRun, max_gap_minutes: int = 30
) -> ParquetTable:
    """Maintain a table of customer sessions, grouping consecutive purchases at most ``max_gap_minutes`` apart.

    A late record may extend a session or merge two; any superseded rows are deleted.
    """
    table = store.table(CUSTOMER_SESSIONS, sorted_by="first_day")
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_build_session_spans(batch_df, max_gap_micros)) as incoming_df:
            stored_df = _find_candidate_sessions(
                table, incoming_df, max_gap_minutes
            ).select(*incoming_df.columns)
            spans_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
                stored_df.withColumn("is_stored", F.lit(True))
            )
            table.upsert_unique(
                _compute_session_changes(spans_df, max_gap_micros),
                batch,
                delete_where=F.col("is_obsolete"),
            )

    purchases_df = filter_complete(records).where(F.col("customer_id").isNotNull())
    run.execute(
        purchases_df.select("customer_id", "transaction_date", "total_sales"),
        write_batch,
    )
    return table


def _build_session_spans(purchases_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Aggregate purchases into one span per customer and gap-sized time bucket, which always fits in one session."""
    bucket_start = to_epoch_micros() - F.pmod(to_epoch_micros(), F.lit(max_gap_micros))
    spans_df = purchases_df.groupBy("customer_id", bucket_start.alias("stretch")).agg(
        F.min("transaction_date").alias("session_start"),
        F.max("transaction_date").alias("session_end"),
        F.count("*").alias("record_count"),
        F.sum(to_cents()).alias("total_cents"),
    )
    return spans_df.drop("stretch")


def _find_candidate_sessions(
    table: ParquetTable, incoming_df: DataFrame, max_gap_minutes: int
) -> DataFrame:
    """Return stored sessions that share a customer and day with an incoming span padded by the maximum gap."""

    def explode_days(margin_minutes: int) -> Column:
        margin = F.make_dt_interval(mins=F.lit(margin_minutes))
        first_day = F.to_date(F.col("session_start") - margin)
        last_day = F.to_date(F.col("session_end") + margin)
        return F.explode(F.sequence(first_day, last_day)).alias("day")

    keys_df = incoming_df.select("customer_id", explode_days(max_gap_minutes))
    date_filter = build_date_overlap_filter(
        keys_df.select("day"), "first_day", "last_day"
    )
    stored_df = table.lookup(incoming_df.select("customer_id"), date_filter)
    return (
        stored_df.select("*", explode_days(0))
        .join(keys_df, keys_df.columns, "left_semi")
        .drop("day")
        .distinct()
    )


def _compute_session_changes(spans_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return new and updated sessions to upsert, plus superseded stored sessions flagged for deletion."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "is_stored")
    max_prior_end = F.max(to_epoch_micros("session_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = to_epoch_micros("session_start") - max_prior_end <= max_gap_micros
    boundary = F.when(is_within_gap, None).otherwise(F.col("session_start"))
    sessionized_df = spans_df.withColumn("opening", boundary).withColumn(
        "opened", F.max("opening").over(window)
    )

    is_superseded = F.col("is_stored") & (F.col("session_start") != F.col("opened"))
    flagged_df = sessionized_df.withColumn(
        "is_obsolete",
        F.explode(
            F.when(is_superseded, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    session_start = F.when(F.col("is_obsolete"), F.col("session_start")).otherwise(
        F.col("opened")
    )
    sessions_df = flagged_df.groupBy(
        "customer_id", session_start.alias("session_start"), "is_obsolete"
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("record_count").alias("record_count"),
        F.sum("total_cents").alias("total_cents"),
        F.every("is_stored").alias("is_untouched"),
    )
    changed_df = sessions_df.where(F.col("is_obsolete") | ~F.col("is_untouched"))
    date_columns = {
        "first_day": F.to_date("session_start"),
        "last_day": F.to_date("session_end"),
    }
    return changed_df.withColumns(
        {"revenue": from_cents("total_cents"), **date_columns}
    )
