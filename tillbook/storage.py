"""Directory utilities for any Hadoop-compatible file system, and scratch storage for a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
# Maximum ``Folder.weight`` for a broadcast join. This also limits a broadcast to 2**19 rows.
MAX_BROADCAST_BYTES = 16 * 2**20
_MIN_BYTES_PER_ROW = 32
_ROW_COUNT_THRESHOLD_BYTES = MAX_BROADCAST_BYTES
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


class Folder:
    """Manage a folder and its small metadata files through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._is_own = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the files and subfolders."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def weight(self) -> int:
        """Estimate a Parquet folder's data size: the larger of its disk and minimum in-memory size, or 0 if empty.

        Rows can be highly compressed, so for small folders the row count is read from the Parquet footers.
        """
        size_bytes = self.size()
        if size_bytes > _ROW_COUNT_THRESHOLD_BYTES:
            return size_bytes
        to_input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus
        open_reader = getattr(
            self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open
        options = (
            getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(self._files.getConf())
            .build()
        )
        row_count = 0
        for status in self._files.listStatus(self._root):
            if status.getPath().getName().endswith(".parquet"):
                with closing(
                    open_reader(to_input_file(status, self._files.getConf()), options)
                ) as reader:
                    row_count += reader.getRecordCount()
        return max(size_bytes, row_count * _MIN_BYTES_PER_ROW) if row_count else 0

    def read_text(self, name: str) -> str:
        """Return the contents of a text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Commit a staged file or subfolder by renaming it to ``name``, which must not already exist."""
        if self.holds(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"{self._child(name).toString()} was created by another writer"
            )

    def create(self) -> None:
        """Create the folder, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self._root.toString())
        self._files.mkdirs(self._root)
        self._is_own = True

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the folder recursively. It must have been created by this instance."""
        if not self._is_own:
            raise PermissionError(f"{self._root.toString()} was not created here")
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._files.makeQualified(self._root).toString()

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that all executors can access until the application exits, and return its path.

    It is created under the shared directory set by ``spark.checkpoint.dir``. That setting is optional only
    in local mode, which falls back to the system temporary directory.
    """
    return _allocate_scratch_path(spark)[1]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long-running jobs do not fill scratch storage."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


class MaterializedData(NamedTuple):
    """A DataFrame backed by scratch storage, and its estimated size in bytes (``Folder.weight``)."""

    rows: DataFrame
    size: int

    def fits_broadcast(self) -> bool:
        """Return whether the data is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_BYTES


def store(rows: DataFrame) -> MaterializedData:
    """Materialize ``rows`` and return the result with its estimated size."""
    folder, materialized_df = _write_scratch(rows)
    return MaterializedData(materialized_df, folder.weight())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to truncate lineage and survive executor loss."""
    return _write_scratch(rows)[1]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, so that concurrent actions do not recompute them."""
    with cached(rows):
        rows.count()
        yield rows


def _allocate_scratch_path(spark: SparkSession) -> tuple[Folder, str]:
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that the whole cluster shares"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    path = f"{base_dir.rstrip('/')}/tillbook-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create_temporary()
    return folder, path


def _write_scratch(rows: DataFrame) -> tuple[Folder, DataFrame]:
    folder, path = _allocate_scratch_path(rows.sparkSession)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    rows.write.parquet(path, mode="append")
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(path)
