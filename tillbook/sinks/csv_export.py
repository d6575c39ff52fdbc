"""CSV export of transactions, partitioned by year and month."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.wallclock import year_and_month
from tillbook.schema import FIELDS, TRANSACTIONS
from tillbook.sinks.commit_log import CommitLog

# RFC 4180 quoting. An empty field is null and "" is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files cannot be split across tasks, so cap the file size.
_ROWS_PER_FILE = 1_000_000


class CsvExport:
    """CSV exports stored under ``root`` as ``export-<id>/year=<year>/month=<month>``.

    The latest commit in ``_commits`` maps each month partition to its current export.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._log = CommitLog(spark, root)

    def write(self, transactions_df: DataFrame) -> None:
        """Atomically overwrite the month partitions in ``transactions_df``, leaving the others unchanged."""
        version, export_by_partition = self._log.latest()
        export_id = f"export-{uuid.uuid4().hex}"
        observation = Observation()
        partition_path = F.concat(F.lit("year="), "year", F.lit("/month="), "month")
        (
            transactions_df.select(*FIELDS, *year_and_month())
            # Unlike repartition, rebalance splits a skewed month across multiple tasks.
            .hint("rebalance", "year", "month")
            .observe(observation, F.collect_set(partition_path).alias("months"))
            .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
            .partitionBy("year", "month")
            .csv(f"{self._root}/{export_id}")
        )
        self._log.commit(
            version + 1,
            export_by_partition
            | dict.fromkeys(sorted(observation.get["months"]), export_id),
        )

    def read(self) -> DataFrame:
        """Read the current rows of all partitions exactly as exported, with ``year`` and ``month``."""
        schema = f"{TRANSACTIONS.ddl}, year int, month int"
        export_by_partition = self._log.latest()[1]

        def read_export(export_id: str) -> DataFrame:
            base_path = f"{self._root}/{export_id}"
            # With Spark's default nullValue, empty strings would also be read as null.
            reader = self._spark.read.options(
                **_CSV_OPTIONS, multiLine=True, nullValue=export_id, basePath=base_path
            )
            partitions = [
                partition
                for partition, current_id in export_by_partition.items()
                if current_id == export_id
            ]
            return reader.csv(
                [f"{base_path}/{partition}" for partition in partitions], schema=schema
            )

        empty_df = self._spark.createDataFrame([], schema).limit(0)
        return reduce(
            DataFrame.union,
            map(read_export, sorted(set(export_by_partition.values()))),
            empty_df,
        )
