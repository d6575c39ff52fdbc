"""Changelog of running revenue totals for a stream of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.fold import fold_steps
from tillbook.operators.totals import TARGET_KEYS, explode_by_grain
from tillbook.operators.validate import filter_complete
from tillbook.schema import REQUIRED_FIELDS, TableSpec
from tillbook.sinks.parquet import ParquetStore, ParquetTable
from tillbook.sinks.table import Batch
from tillbook.streaming.ordering import OrderGuard
from tillbook.streaming.runner import StreamRun

REQUIRED_COLUMNS = ("arrival_seq", *REQUIRED_FIELDS, "total_sales")
_TOTAL_COLUMNS = {"target": "string", "row_key": "string", "total_sales": "double"}
SALES_CHANGELOG = TableSpec(
    "sales_changelog", {"arrival_seq": "bigint", **_TOTAL_COLUMNS}
)
_CLOSING_TOTALS = TableSpec("closing_totals", _TOTAL_COLUMNS, TARGET_KEYS)


def keep_sales_changelog(
    records: DataFrame, store: ParquetStore, run: StreamRun
) -> ParquetTable:
    """Append the running category, day and month totals for each complete record, and return the changelog.

    Totals are rounded to cents after every addition. Each batch is accumulated in ``arrival_seq`` order onto
    the previous batch's closing totals, so an out-of-order batch raises an error. The totals are stored in a
    table because keyed state would send all rows of a hot key to a single task.
    """
    changelog = store.table(SALES_CHANGELOG)
    state = run.state(records.sparkSession)
    closing_totals = state.table(_CLOSING_TOTALS)
    order_guard = OrderGuard(state, ["arrival_seq"])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        order_guard.admit(batch_df, batch)
        if not changelog.has(batch):
            # Seed each key with its previous total, which sorts first because its arrival_seq is null.
            amounts_df = explode_by_grain(
                batch_df, "arrival_seq", "total_sales"
            ).unionByName(closing_totals.read(), allowMissingColumns=True)
            changelog.append(
                fold_steps(amounts_df, TARGET_KEYS).where(
                    F.col("arrival_seq").isNotNull()
                ),
                batch,
            )
        last_total = F.max_by("total_sales", "arrival_seq").alias("total_sales")
        closing_totals.upsert(
            changelog.last_written().groupBy(*TARGET_KEYS).agg(last_total), batch
        )

    run.execute(filter_complete(records).select(*REQUIRED_COLUMNS), write_batch)
    return changelog
