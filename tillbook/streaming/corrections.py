"""Streaming revenue aggregations that handle duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import truncate_to_day, year_and_month
from tillbook.operators.encode import transaction_json
from tillbook.operators.validate import filter_complete
from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetStore, ParquetTable
from tillbook.sinks.table import Batch
from tillbook.storage import cached
from tillbook.streaming.days import build_date_overlap_filter
from tillbook.streaming.runner import StreamRun

_REVENUE_COLUMNS = {"total_cents": "bigint", "revenue": "double"}
_CATEGORY_MONTH_COLUMNS = {"category": "string", "year": "int", "month": "int"}

DEDUPLICATED_SALES = TableSpec(
    "deduplicated_sales",
    {"transaction_date": "date", "record_count": "bigint", **_REVENUE_COLUMNS},
    keys=("transaction_date",),
)
NET_SALES = TableSpec(
    "net_sales",
    {**_CATEGORY_MONTH_COLUMNS, "transaction_count": "bigint", **_REVENUE_COLUMNS},
    keys=tuple(_CATEGORY_MONTH_COLUMNS),
)
_CORRECTED_VERSIONS = TableSpec(
    "corrected_versions",
    {
        "transaction_id": "string",
        "first_day": "date",
        "counted": "struct<category: string, year: int, month: int, total_cents: bigint>",
    },
    keys=("transaction_id",),
)


def keep_deduplicated_sales(
    records: DataFrame, store: ParquetStore, run: StreamRun
) -> ParquetTable:
    """Maintain daily revenue, deduplicating records on all twelve fields.

    The state store holds a SHA-256 digest of every record seen, with the timestamps of the first and last
    batch that contained it; a record is new if these are equal. Unlike ``dropDuplicates``, this uses partial
    aggregation to combine large numbers of duplicates before the shuffle.
    """
    table = store.table(DEDUPLICATED_SALES)
    # Add zero to normalize -0.0 to 0.0; the two are equal but serialize differently.
    normalized_df = filter_complete(records).withColumns(
        {name: F.col(name) + 0.0 for name in ("product_price", "total_sales")}
    )
    hashed_df = normalized_df.select(
        F.unhex(F.sha2(transaction_json(), 256)).alias("digest"),
        truncate_to_day().alias("transaction_date"),
        to_cents().alias("total_cents"),
        F.current_timestamp().alias("batch_time"),
    )
    deduplicated_df = hashed_df.groupBy(
        "digest", "transaction_date", "total_cents"
    ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        _increment_totals(
            table,
            "record_count",
            batch_df.where("is_new").withColumn("record_count", F.lit(1)),
            batch,
        )

    run.execute_aggregation(
        deduplicated_df.drop("digest"), write_batch, large_state=True
    )
    return table


def keep_net_sales(
    records: DataFrame, store: ParquetStore, run: StreamRun
) -> ParquetTable:
    """Maintain revenue per category and month, counting only the last version received of each transaction.

    A newer version retracts the previous one from its group and is added to its own. Groups with no remaining
    transactions are deleted.

    Spark's keyed state holds two versions per id: the latest, and the one in effect after its first batch.
    Both are aggregates, so hot ids are partially aggregated before the shuffle. Only the few ids corrected by a
    later batch need a row in a state table, and only previously seen ids are looked up there, filtered by day.
    Batch timestamps identify the first batch, so the system clock must not move backwards between batches.
    """
    table = store.table(NET_SALES)
    corrected_versions = run.state(records.sparkSession).table(
        _CORRECTED_VERSIONS, sorted_by="first_day"
    )

    def build_delta(version_col: str, sign: int) -> Column:
        return F.struct(
            *[F.col(f"{version_col}.{name}") for name in _CATEGORY_MONTH_COLUMNS],
            F.lit(sign).alias("transaction_count"),
            (sign * F.col(f"{version_col}.total_cents")).alias("total_cents"),
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = batch_df.where("NOT is_new")
        existing_df = corrected_versions.lookup(
            updates_df.select("transaction_id"),
            build_date_overlap_filter(updates_df.select("first_day"), "first_day"),
        )
        joined_df = updates_df.join(
            existing_df.select("transaction_id", F.col("counted").alias("old")),
            "transaction_id",
            "left",
        )
        with cached(
            joined_df.withColumn("old", F.coalesce("old", "first_counted")).where(
                "old != counted"
            )
        ) as changed_df:
            corrections_df = changed_df.select(
                F.inline(F.array(build_delta("counted", 1), build_delta("old", -1)))
            )
            inserts_df = batch_df.where("is_new").select(
                F.inline(F.array(build_delta("counted", 1)))
            )
            # Write the totals first: a replayed batch must still find the versions it replaces.
            _increment_totals(
                table, "transaction_count", inserts_df.union(corrections_df), batch
            )
            corrected_versions.upsert(changed_df, batch)

    contribution = F.struct(
        F.col("product_category").alias("category"),
        *year_and_month(),
        to_cents().alias("total_cents"),
    )
    versions_df = filter_complete(records).withColumns(
        {
            "counted": contribution,
            "day": truncate_to_day(),
            "batch_time": F.current_timestamp(),
        }
    )
    initial_version = F.min(
        F.struct(
            "batch_time",
            F.bitwise_not("arrival_seq").alias("earliness"),
            "day",
            "counted",
        )
    )
    latest_df = versions_df.groupBy("transaction_id").agg(
        F.max_by("counted", "arrival_seq").alias("counted"),
        initial_version["counted"].alias("first_counted"),
        initial_version["day"].alias("first_day"),
        (initial_version["batch_time"] == F.max("batch_time")).alias("is_new"),
    )
    run.execute_aggregation(latest_df, write_batch, large_state=True)
    return table


def _increment_totals(
    table: ParquetTable, count_col: str, deltas_df: DataFrame, batch: Batch
) -> None:
    """Add the ``count_col`` and ``total_cents`` deltas to each key's existing totals and upsert the new totals."""
    keys = table.spec.keys
    sum_exprs = [
        F.sum(count_col).alias(count_col),
        F.sum("total_cents").alias("total_cents"),
    ]
    with cached(deltas_df.groupBy(*keys).agg(*sum_exprs)) as net_deltas_df:
        existing_df = table.lookup(net_deltas_df.select(*keys)).drop("revenue")
        totals_df = (
            net_deltas_df.unionByName(existing_df).groupBy(*keys).agg(*sum_exprs)
        )
        revenue_df = totals_df.withColumn("revenue", from_cents("total_cents"))
        table.upsert_unique(revenue_df, batch, delete_where=F.col(count_col) == 0)
