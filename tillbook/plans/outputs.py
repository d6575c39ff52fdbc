"""Output directory layout and helpers for reporting job results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import TRANSACTIONS
from tillbook.session import run_concurrently
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.revenue import revenue_listing
from tillbook.sinks.table import Store
from tillbook.sources.tables import InputReader
from tillbook.storage import create_scratch_folder
from tillbook.streaming.runner import StreamRun, StopCondition


class OutputFolder:
    """Directory layout for job output. Rerunning a job on the same directory resumes from its saved state."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.root = (
            create_scratch_folder(spark)
            if output_dir is None
            else str(output_dir).rstrip("/")
        )
        self.tables = ParquetStore(spark, f"{self.root}/tables")
        self.index_dir = f"{self.root}/index"

    def topic_dir(self, name: str) -> str:
        """Return the directory for a topic or feed created by a job."""
        return f"{self.root}/topics/{name}"

    def run(
        self, job_name: str, until: StopCondition = StopCondition.DRAINED
    ) -> StreamRun:
        """Return a ``StreamRun`` that uses the state directory of ``job_name``."""
        return StreamRun(f"{self.root}/state/{job_name}", until)

    def state(self, job_name: str) -> ParquetStore:
        """Return the store that holds the state tables of ``job_name``."""
        return self.run(job_name).state(self.tables.spark)


def listing(df: DataFrame, target: str, key_col: str, *extra_cols: str) -> DataFrame:
    """Project ``df`` to the ``revenue_listing`` schema (``target``, ``row_key``, ``total_sales``) plus extras."""
    return df.select(
        F.lit(target).alias("target"),
        F.col(key_col).alias("row_key"),
        "total_sales",
        *extra_cols,
    )


def serving_listing(store: Store) -> DataFrame:
    """Return the union of the transactions table and the three revenue tables in ``listing`` format."""
    transactions = listing(
        store.table(TRANSACTIONS).read(), TRANSACTIONS.name, "transaction_id"
    )
    return transactions.union(revenue_listing(store))


def copy_revenue_tables(inputs: InputReader, store: ParquetStore) -> None:
    """Seed any new revenue tables in ``store`` with the stored totals."""
    tables = [(store.table(grain.table), df) for grain, df in inputs.revenue_tables()]
    run_concurrently(
        inputs.spark,
        *[partial(table.replace, df) for table, df in tables if table.is_new],
    )
