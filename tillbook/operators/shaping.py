"""Helpers that tune how Spark executes a query plan without changing its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_FILE = 100_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a regular column's expression into every filter that it pushes down. It cannot push a
    filter below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave at least half of them idle."""
    return df.repartition(get_parallelism(df)) if is_skewed(df) else df


def limit_output_partitions(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition shuffled data to ``num_files`` partitions if it would write several times as many files."""
    has_excess_partitions = 4 * num_files < int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(max(num_files, 1)) if has_excess_partitions else df


def estimate_file_count(stored_df: DataFrame) -> int:
    """Estimate the number of output files for a narrow table with about as many rows as ``stored_df``."""
    return stored_df.count() // _MIN_ROWS_PER_FILE + 1


def has_few_tasks(df: DataFrame) -> bool:
    """Check whether a scan has tasks for at most half of the cores, without reading any rows."""
    return 2 * df.rdd.getNumPartitions() <= get_parallelism(df)


def is_skewed(df: DataFrame) -> bool:
    """Check whether a Parquet scan has rows for at most half of the cores, without reading any columns."""
    num_tasks = df.rdd.getNumPartitions()
    if num_tasks <= get_parallelism(df) < 2 * num_tasks and 2 * len(
        df.inputFiles()
    ) <= get_parallelism(df):
        # Spark divides a small input into one split per core, but each Parquet row group goes to only one split.
        num_tasks = df.select(F.spark_partition_id()).distinct().count()
    return 2 * num_tasks <= get_parallelism(df)


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark session."""
    return df.sparkSession.sparkContext.defaultParallelism
