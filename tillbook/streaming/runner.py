"""Start a streaming query and wait for it to terminate."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import temporary_settings
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.table import Batch
from tillbook.storage import cached, scratch_scope

BatchWriter = Callable[[DataFrame, Batch], None]

_BATCH_CACHE_CONF = {
    # Batches are cached only briefly, so compression would cost more than all the reads combined.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce a small cached batch into fewer partitions, and therefore fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
_GROUPS_PER_TASK = 100_000


class StopCondition(Enum):
    """The condition that ends a streaming run."""

    STOPPED = "stopped"
    DRAINED = "drained"
    ONE_BATCH = "one-batch"


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job.

    ``state_dir`` holds all persistent job state: the checkpoint, Spark's state store and the job's state tables.
    Reusing the directory resumes the previous run; a new directory starts from scratch.
    """

    state_dir: str
    until: StopCondition = StopCondition.DRAINED
    interval: str = "200 milliseconds"

    def state(self, spark: SparkSession) -> ParquetStore:
        """Return the store for the job's state tables."""
        return ParquetStore(spark, f"{self.state_dir}/tables")

    def execute(self, stream_df: DataFrame, batch_writer: BatchWriter) -> None:
        """Pass each micro-batch of a stateless stream to ``batch_writer``, blocking until the run ends.

        After a failure, the last batch is replayed with the same batch identifier.
        """
        self._finish(
            self._start(
                stream_df,
                batch_writer,
                "append",
                _filter_unset_conf(stream_df.sparkSession, _BATCH_CACHE_CONF),
            )
        )

    def execute_aggregation(
        self,
        aggregated_df: DataFrame,
        batch_writer: BatchWriter,
        large_state: bool = False,
    ) -> None:
        """Like ``execute``, but for a streaming aggregation: each batch contains the updated groups.

        Set ``large_state`` if state grows with the data; it is then kept in RocksDB unless the session configures
        a state store provider. Otherwise only a few partitions are used, as each is checkpointed on every batch.
        """

        def evaluate_and_write(updated_df: DataFrame, batch: Batch) -> None:
            # State is only committed if the whole batch is evaluated, even when ``batch_writer`` skips it. The output
            # of a sort-based aggregation can only be cached after its ordering is dropped, which the coalesce does.
            with cached(
                updated_df.coalesce(updated_df.rdd.getNumPartitions())
            ) as cached_df:
                batch_writer(
                    cached_df.coalesce(1 + cached_df.count() // _GROUPS_PER_TASK), batch
                )

        spark = aggregated_df.sparkSession
        state_conf = (
            _filter_unset_conf(spark, _ROCKSDB_STATE_CONF)
            if large_state
            else _SMALL_STATE_CONF
        )
        self._finish(
            self._start(
                aggregated_df,
                evaluate_and_write,
                "update",
                _filter_unset_conf(spark, _BATCH_CACHE_CONF) | state_conf,
            )
        )

    def _start(
        self,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        mode: str,
        conf: dict[str, str],
    ) -> StreamingQuery:
        writer_name = self.state(stream_df.sparkSession).writer_name()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_writer(batch_df, Batch(writer_name, batch_id))

        # A query retains the configuration it was started with.
        with temporary_settings(stream_df.sparkSession, conf):
            return (
                stream_df.writeStream.outputMode(mode)
                .option("checkpointLocation", f"{self.state_dir}/checkpoint")
                .trigger(**self._trigger())
                .foreachBatch(write_batch)
                .start()
            )

    def _trigger(self) -> dict[str, object]:
        if self.until is StopCondition.DRAINED:
            return {"availableNow": True}
        # Trigger.Once ignores the source's batch size limit. With an effectively infinite interval,
        # the first batch starts immediately and a second is never triggered.
        return {
            "processingTime": (
                self.interval if self.until is StopCondition.STOPPED else "100000 days"
            )
        }

    def _finish(self, query: StreamingQuery) -> None:
        try:
            if self.until is StopCondition.ONE_BATCH:
                while query.lastProgress is None and not query.awaitTermination(0.05):
                    pass
            else:
                query.awaitTermination()
        finally:
            query.stop()


def _filter_unset_conf(spark: SparkSession, conf: dict[str, str]) -> dict[str, str]:
    return {
        key: value for key, value in conf.items() if spark.conf.get(key, None) is None
    }
