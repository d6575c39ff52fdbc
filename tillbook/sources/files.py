"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.schema import TableSpec
from tillbook.storage import Folder

# Per-core micro-batch size limit. It bounds how much of a backlog is reprocessed after a failure.
BATCH_BYTES_PER_CORE = 128 * 2**20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that starts at the oldest file and limits batches by file count if given, otherwise by bytes."""
    # By default, Spark skips files whose timestamp is more than a week older than that of the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))


def stream_parquet(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a Parquet directory as files arrive, or from a single Parquet file."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source only accepts a single file as a glob pattern.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(spec.ddl)
        .parquet(glob_pattern)
    )
