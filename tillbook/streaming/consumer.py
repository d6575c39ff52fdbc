"""Main streaming job: read the topic once and update all serving tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.decode import (
    filter_accepted,
    fail_on_rejected,
    validate_messages,
    filter_rejected,
)
from tillbook.operators.encode import encode_documents, transaction_json
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.shaping import get_parallelism, has_few_tasks
from tillbook.operators.totals import REVENUE_FIELDS
from tillbook.schema import FIELDS, QUARANTINED_MESSAGES, TRANSACTIONS
from tillbook.session import run_concurrently
from tillbook.sinks.index import DocumentIndex
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.revenue import FoldedRevenueTables, RevenueTables
from tillbook.sinks.table import Batch, Store, Table
from tillbook.sources.topics import Topic
from tillbook.storage import computed
from tillbook.streaming.ordering import OrderGuard
from tillbook.streaming.runner import StreamRun

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsumerSinks:
    """Sinks the consumer writes to. All except the quarantine table are optional."""

    quarantine: Table
    transactions: Table | None = None
    # Store for the three revenue tables.
    revenue: Store | None = None
    # Rounds the totals after every addition, in topic order, instead of summing rounded amounts.
    # When enabled, an out-of-order batch fails the run.
    round_each_addition: bool = False
    index: DocumentIndex | None = None
    # Prints every decoded record to the executor logs.
    print_records: bool = False

    @classmethod
    def serving(
        cls, parquet_store: ParquetStore, database: Store | None = None
    ) -> ConsumerSinks:
        """Use ``parquet_store`` for the quarantine and, unless ``database`` is given, the four serving tables."""
        serving_store = database or parquet_store
        return cls(
            parquet_store.table(QUARANTINED_MESSAGES),
            serving_store.table(TRANSACTIONS),
            revenue=serving_store,
        )

    @property
    def needed_fields(self) -> tuple[str, ...]:
        """The fields that must be decoded for the configured sinks."""
        only_revenue = (
            self.transactions is None and self.index is None and not self.print_records
        )
        return REVENUE_FIELDS if only_revenue else FIELDS


def consume(
    spark: SparkSession,
    topic: Topic,
    outputs: ConsumerSinks,
    run: StreamRun,
    *,
    strict: bool = False,
) -> None:
    """Consume messages from ``topic`` and write them to ``outputs`` until the run ends.

    The transactions table and the index receive the latest message per id. The revenue tables count every
    message and never expire a key. Rejected messages are quarantined or, if ``strict``, fail the run before
    any of their batch is written. Writes are idempotent: each sink skips batches it has already committed,
    so a restart after a failure at any point never double-counts a message.
    """
    state = run.state(spark)
    revenue_tables = _build_revenue_tables(outputs, state, topic.order)
    order_guard = (
        OrderGuard(state, topic.order, topic.ordered_within)
        if outputs.round_each_addition
        else None
    )
    stream_df = topic.read_stream(spark)
    repartition_first_batch = topic.has_few_splits(spark)

    def build_write_actions(
        validated_df: DataFrame, batch: Batch
    ) -> list[Callable[[], None]]:
        transactions = filter_accepted(validated_df)
        actions = [
            partial(
                outputs.quarantine.upsert,
                filter_rejected(validated_df).hint("rebalance"),
                batch,
            )
        ]
        if outputs.transactions is not None or outputs.index is not None:
            actions.append(
                partial(
                    _upsert_latest_transactions,
                    transactions,
                    outputs,
                    batch,
                    topic.order,
                )
            )
        if revenue_tables is not None:
            actions.append(partial(revenue_tables.add, transactions, batch))
        if outputs.print_records:
            actions.append(partial(_print_records, transactions))
        return actions

    def write_batch(messages_df: DataFrame, batch: Batch) -> None:
        nonlocal repartition_first_batch
        with_offsets_df = topic.locate(messages_df, batch.number)
        if repartition_first_batch or has_few_tasks(messages_df):
            with_offsets_df = with_offsets_df.repartition(
                get_parallelism(with_offsets_df)
            )
        repartition_first_batch = False
        validated_df = validate_messages(with_offsets_df, outputs.needed_fields)
        if strict:
            validated_df = fail_on_rejected(validated_df)
        with computed(_clear_valid_payloads(validated_df)) as cached_df:
            if order_guard is not None:
                order_guard.admit(cached_df, batch)
            run_concurrently(spark, *build_write_actions(cached_df, batch))
            _log_counts(cached_df, batch)

    run.execute(stream_df, write_batch)


def _build_revenue_tables(
    outputs: ConsumerSinks, state: ParquetStore, order: Sequence[str]
) -> RevenueTables | FoldedRevenueTables | None:
    if outputs.revenue is None:
        return None
    if outputs.round_each_addition:
        return FoldedRevenueTables(outputs.revenue, state, order)
    return RevenueTables(outputs.revenue, state)


def _upsert_latest_transactions(
    transactions: DataFrame, outputs: ConsumerSinks, batch: Batch, order: Sequence[str]
) -> None:
    """Upsert the latest transaction per id into the table and the index, using one shuffle for both."""
    latest_df = latest_per_key(
        transactions.select(*FIELDS, *order), TRANSACTIONS.keys, order
    )
    sink_inputs = [
        (outputs.transactions, latest_df),
        (outputs.index, encode_documents(latest_df, *order)),
    ]
    actions = [
        partial(sink.upsert_unique, df, batch, order)
        for sink, df in sink_inputs
        if sink is not None
    ]
    with computed(latest_df) if len(actions) > 1 else nullcontext():
        run_concurrently(latest_df.sparkSession, *actions)


def _clear_valid_payloads(validated_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid messages: they dominate row size and only the quarantine needs them."""
    is_rejected = F.col("reason").isNotNull()
    return validated_df.withColumns(
        {
            name: F.when(is_rejected, F.col(name))
            for name in ("message_key", "message_value")
        }
    )


def _print_records(transactions: DataFrame) -> None:
    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            print("\n".join(batch["line"].to_pylist()), flush=True)
            yield batch[:0]

    lines_df = transactions.select(transaction_json().alias("line"))
    lines_df.mapInArrow(print_batches, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _log_counts(validated_df: DataFrame, batch: Batch) -> None:
    if _LOG.isEnabledFor(logging.INFO):
        counts = (
            validated_df.groupBy(F.coalesce("reason", F.lit("served")))
            .count()
            .collect()
        )
        _LOG.info(
            "batch %d: %s",
            batch.number,
            ", ".join(f"{count} {status}" for status, count in sorted(counts)),
        )
