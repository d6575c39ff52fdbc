"""Serving tables for live charts. No watermark is set, so late records are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents, revenue
from tillbook.functions.wallclock import truncate_to_day
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.validate import filter_complete
from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetTable
from tillbook.sinks.table import Batch, Store, Table
from tillbook.storage import cached
from tillbook.streaming.days import build_date_overlap_filter
from tillbook.streaming.runner import StreamRun

SLIDING_SALES = TableSpec(
    "sliding_sales",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "category": "string",
        "record_count": "bigint",
        "revenue": "double",
    },
    keys=("window_start", "category"),
)
LEADERBOARD = TableSpec(
    "product_leaderboard",
    {
        "transaction_date": "date",
        "sales_rank": "int",
        "product_id": "string",
        "revenue": "double",
    },
    keys=("transaction_date", "sales_rank"),
)
_DAILY_PRODUCT_SALES = TableSpec(
    "product_days",
    {
        "transaction_date": "date",
        "product_id": "string",
        "total_cents": "bigint",
        "last_change": "bigint",
    },
    keys=("transaction_date", "product_id"),
)


def keep_sliding_sales(
    records: DataFrame,
    store: Store,
    run: StreamRun,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> Table:
    """Maintain revenue per category in wall-clock windows of duration ``length`` that slide by ``step``."""
    table = store.table(SLIDING_SALES)
    windowed_df = (
        filter_complete(records)
        .groupBy(
            F.window("transaction_date", length, step),
            F.col("product_category").alias("category"),
        )
        .agg(F.count("*").alias("record_count"), revenue().alias("revenue"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    run.execute_aggregation(windowed_df.drop("window"), table.upsert, large_state=True)
    return table


def keep_leaderboard(
    records: DataFrame, store: Store, run: StreamRun, places: int = 10
) -> Table:
    """Maintain the top ``places`` products by revenue for each day, breaking ties by ascending product id.

    Only the current leaders and the products updated by the batch are ranked, unless a leader's revenue has
    decreased. A displaced product could then re-enter, so the whole day is re-ranked from a state table sorted
    by day. The leaderboard is keyed by day and rank, so an upsert replaces the previous product at that rank.
    """
    leaderboard = store.table(LEADERBOARD)
    daily_sales = run.state(records.sparkSession).table(
        _DAILY_PRODUCT_SALES, sorted_by="transaction_date"
    )
    keys = list(_DAILY_PRODUCT_SALES.keys)

    def select_revenue(totals_df: DataFrame) -> DataFrame:
        return totals_df.select(*keys, from_cents("total_cents").alias("revenue"))

    def write_batch(sales_df: DataFrame, batch: Batch) -> None:
        if not daily_sales.has(batch):
            _update_daily_product_sales(daily_sales, sales_df, batch)
        updated_df = daily_sales.last_written()
        leaders_df = (
            leaderboard.read()
            .where(_build_transaction_date_filter(updated_df))
            .drop("sales_rank")
        )
        needs_rerank = _build_transaction_date_filter(
            leaders_df.join(updated_df.where("last_change < 0"), keys, "left_semi")
        )
        incremental_df = select_revenue(updated_df).unionByName(
            leaders_df.join(updated_df, keys, "left_anti")
        )
        candidates_df = incremental_df.where(~needs_rerank).union(
            select_revenue(daily_sales.read().where(needs_rerank))
        )
        order_by = [F.desc("revenue"), "product_id"]
        leaderboard.upsert(
            top_n_per_group(
                candidates_df, ["transaction_date"], order_by, places, "sales_rank"
            ),
            batch,
        )

    valid_df = filter_complete(records).where(F.col("product_id").isNotNull())
    run.execute(
        valid_df.select(
            truncate_to_day().alias("transaction_date"), "product_id", "total_sales"
        ),
        write_batch,
    )
    return leaderboard


def _update_daily_product_sales(
    daily_sales: ParquetTable, sales_df: DataFrame, batch: Batch
) -> None:
    keys = list(_DAILY_PRODUCT_SALES.keys)
    with cached(
        sales_df.groupBy(*keys).agg(F.sum(to_cents()).alias("last_change"))
    ) as deltas_df:
        existing_df = daily_sales.lookup(
            deltas_df.select(*keys), _build_transaction_date_filter(deltas_df)
        ).drop("last_change")
        total = F.coalesce("total_cents", F.lit(0)) + F.col("last_change")
        daily_sales.upsert(
            deltas_df.join(existing_df, keys, "left").withColumn("total_cents", total),
            batch,
        )


def _build_transaction_date_filter(df: DataFrame) -> Column:
    return build_date_overlap_filter(df.select("transaction_date"), "transaction_date")
