"""Serving tables in a relational database.

Spark's JDBC writer cannot upsert, so the executors insert each batch into a dedicated staging table in
parallel. The database then merges it into the serving table in chunks, each in a short transaction that is
retried on failure. The final transaction marks the batch as written.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import latest_per_key
from tillbook.schema import TableSpec
from tillbook.sinks.dialects import CHUNK, POSITION_COLUMNS, Target, dialect_for
from tillbook.sinks.retry import Result, Retry
from tillbook.sinks.table import Batch
from tillbook.storage import Folder

_CREATE_WRITTEN_BATCHES = """
    CREATE TABLE written_batches (
        table_name VARCHAR(255) NOT NULL,
        writer VARCHAR(255) NOT NULL,
        batch_number BIGINT NOT NULL,
        PRIMARY KEY (table_name, writer)
    )
"""
_WRITER_MARKER_CLAUSE = "FROM written_batches WHERE table_name = ? AND writer = ?"
_WRITE_ERRORS = (Py4JJavaError, PySparkException)
_JDBC_CONF_PREFIX = "spark.tillbook.jdbc"


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection, batching and concurrency settings."""

    url: str
    driver: str
    user: str
    password: str = field(repr=False)
    rows_per_write: int = 1000
    max_connections: int = 16
    retry: Retry = Retry()
    column_types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseSettings | None:
        """The settings ``spark.tillbook.jdbc.*``; None if no address is set.

        ``url``, ``driver``, ``user`` and ``password`` are required. ``rowsPerWrite``, ``maxConnections`` and
        ``idType``, the SQL type of the transaction id in new tables, are optional.
        """

        def get_option(name: str) -> str | None:
            return spark.conf.get(f"{_JDBC_CONF_PREFIX}.{name}", None)

        if get_option("url") is None:
            return None
        return cls(
            *[
                spark.conf.get(f"{_JDBC_CONF_PREFIX}.{name}")
                for name in ("url", "driver", "user", "password")
            ],
            rows_per_write=int(get_option("rowsPerWrite") or cls.rows_per_write),
            max_connections=int(get_option("maxConnections") or cls.max_connections),
            column_types=(
                {"transaction_id": get_option("idType")} if get_option("idType") else {}
            ),
        )

    @property
    def properties(self) -> dict[str, str]:
        """Connection properties for Spark's JDBC source."""
        return {"driver": self.driver, "user": self.user, "password": self.password}


def create_embedded_database(spark: SparkSession) -> DatabaseSettings:
    """Set up an empty embedded Derby database for trial runs. It opens no port and requires local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "executors cannot reach an embedded database; pass the settings of a shared one"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    temp_dir = f"{tempfile.gettempdir()}/tillbook-{uuid.uuid4().hex}"
    Folder(spark, f"file://{temp_dir}").create_temporary()
    url = f"jdbc:derby:{temp_dir}/database;create=true"
    return DatabaseSettings(
        url, "org.apache.derby.iapi.jdbc.AutoloadedDriver", user="APP", password=""
    )


class Database:
    """A JDBC-backed ``Store`` whose tables have primary keys."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self.dialect = dialect_for(settings.url, settings.column_types)
        self.turn_to_write = (
            nullcontext() if self.dialect.takes_concurrent_writes else threading.Lock()
        )
        # Register the driver so DriverManager can find one supplied via --jars or --packages.
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            settings.driver
        )
        self._create_if_missing("written_batches", _CREATE_WRITTEN_BATCHES)

    def table(self, spec: TableSpec) -> DatabaseTable:
        """Return the table for ``spec``, creating it if it does not exist."""
        self._create_if_missing(spec.name, self.dialect.create_table(spec))
        return DatabaseTable(
            self,
            Target(
                spec, self.run(lambda transaction: transaction.column_types(spec.name))
            ),
        )

    def run(self, operation: Callable[[Transaction], Result]) -> Result:
        """Run ``operation`` in a transaction, retrying in a new one on failure."""

        def attempt() -> Result:
            with self.transaction() as transaction:
                return operation(transaction)

        return self.settings.retry.run(attempt, _WRITE_ERRORS)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds and rolls back otherwise."""
        settings = self.settings
        driver_manager = self.spark._jvm.java.sql.DriverManager
        with closing(
            driver_manager.getConnection(settings.url, settings.user, settings.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _create_if_missing(self, table_name: str, ddl: str) -> None:
        self.run(
            lambda transaction: transaction.column_types(table_name)
            or transaction.execute(ddl)
        )


@dataclass(frozen=True)
class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    connection: JavaObject

    def execute(self, sql: str, *parameters: str | int) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeUpdate()

    def finds(self, sql: str, *parameters: str | int) -> bool:
        """Check whether a query returns any rows."""
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeQuery().next()

    def numbers(self, sql: str) -> list[int]:
        """Run a query that selects one integer column and return its values."""
        with closing(self._prepare(sql, ())) as statement:
            result_set = statement.executeQuery()
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def column_types(self, table_name: str) -> dict[str, str]:
        """Return the column types of a table in the current schema, or an empty dict if it does not exist."""
        metadata = self.connection.getMetaData()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        with closing(
            metadata.getColumns(None, self.connection.getSchema(), stored_name, None)
        ) as result_set:
            return {
                result_set.getString("COLUMN_NAME"): result_set.getString("TYPE_NAME")
                for _ in iter(result_set.next, False)
            }

    def _prepare(self, sql: str, parameters: Sequence[str | int]) -> JavaObject:
        statement = self.connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        return statement


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC-backed ``Table``. For writes with an ``order``, a side table tracks each key's latest position."""

    database: Database
    target: Target

    @property
    def spec(self) -> TableSpec:
        """The table's name, columns and primary key."""
        return self.target.spec

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, order: Sequence[str] = ()
    ) -> None:
        """See ``Table.upsert``."""
        self.upsert_unique(
            latest_per_key(df, self.spec.keys, order) if order else df, batch, order
        )

    def upsert_unique(
        self, df: DataFrame, batch: Batch | None = None, order: Sequence[str] = ()
    ) -> None:
        """See ``Table.upsert_unique``. Each statement writes at most ``rows_per_write`` rows."""
        with self.database.turn_to_write:
            self._write(df, batch, order)

    def read(self) -> DataFrame:
        """Read the table. Transactions are read in parallel, partitioned by id range."""
        settings = self.database.settings
        df = self.database.spark.read.jdbc(
            settings.url,
            f"({self.database.dialect.select(self.target)}) served",
            predicates=(
                _build_id_range_predicates(settings.max_connections)
                if self.spec.keys == ("transaction_id",)
                else None
            ),
            properties=settings.properties
            | {"fetchsize": str(settings.rows_per_write)},
        )
        return df.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in self.spec.columns.items()
            )
        )

    def _write(self, df: DataFrame, batch: Batch | None, order: Sequence[str]) -> None:
        database = self.database
        batch_written_sql = f"SELECT 1 {_WRITER_MARKER_CLAUSE} AND batch_number >= ?"
        if batch and database.run(
            lambda transaction: transaction.finds(
                batch_written_sql, self.spec.name, *batch
            )
        ):
            return
        # Stage timestamps as strings to avoid time zone conversion.
        timestamp_cols = {
            name: F.col(name).cast("string")
            for name, data_type in df.dtypes
            if data_type == "timestamp_ntz"
        }
        metadata_cols = {
            CHUNK: F.expr(
                f"monotonically_increasing_id() div {database.settings.rows_per_write}"
            )
        }
        positions_target = None
        if batch and order:
            columns = {
                key: self.spec.columns[key] for key in self.spec.keys
            } | POSITION_COLUMNS
            positions_target = database.table(
                TableSpec(f"{self.spec.name}_positions", columns, self.spec.keys)
            ).target
            metadata_cols |= {
                "writer": F.lit(batch.writer),
                "position": _encode_sort_key(order),
            }
        staging_df = df.withColumns(timestamp_cols | metadata_cols).select(
            *self.spec.columns, *metadata_cols
        )
        staging_table = database.settings.retry.run(
            lambda: self._stage(staging_df), _WRITE_ERRORS
        )
        try:
            self._merge(staging_table, positions_target, batch)
        finally:
            self._drop(staging_table)

    def _stage(self, df: DataFrame) -> str:
        settings = self.database.settings
        staging_table = f"staging_{uuid.uuid4().hex}"
        try:
            writer = df.write.options(
                batchsize=settings.rows_per_write,
                numPartitions=settings.max_connections,
            )
            writer.jdbc(settings.url, staging_table, properties=settings.properties)
            with self.database.transaction() as transaction:
                for statement in self.database.dialect.prepare(staging_table):
                    transaction.execute(statement)
        except BaseException:
            self._drop(staging_table)
            raise
        return staging_table

    def _merge(
        self, staging_table: str, positions_target: Target | None, batch: Batch | None
    ) -> None:
        database = self.database
        dialect = self.database.dialect
        statements = dialect.merge([self.target], staging_table)
        if positions_target:
            statements = [
                dialect.drop_overtaken(positions_target, staging_table),
                *dialect.merge([self.target, positions_target], staging_table),
            ]

        def merge_chunks(
            chunk_ids: Sequence[int],
            batch_marker: Batch | None,
            transaction: Transaction,
        ) -> None:
            for chunk_id in chunk_ids:
                for statement in statements:
                    transaction.execute(statement, *[chunk_id] * statement.count("?"))
            if batch_marker:
                transaction.execute(
                    f"DELETE {_WRITER_MARKER_CLAUSE}",
                    self.spec.name,
                    batch_marker.writer,
                )
                transaction.execute(
                    "INSERT INTO written_batches VALUES (?, ?, ?)",
                    self.spec.name,
                    *batch_marker,
                )

        all_chunk_ids = database.run(
            lambda transaction: transaction.numbers(
                f'SELECT DISTINCT "{CHUNK}" FROM {staging_table}'
            )
        )
        with ThreadPoolExecutor(
            database.settings.max_connections if dialect.takes_concurrent_writes else 1
        ) as pool:
            list(
                pool.map(
                    database.run,
                    [
                        partial(merge_chunks, [chunk_id], None)
                        for chunk_id in all_chunk_ids[:-1]
                    ],
                )
            )
        database.run(partial(merge_chunks, all_chunk_ids[-1:], batch))

    def _drop(self, staging_table: str) -> None:
        def drop_if_exists(table_name: str, transaction: Transaction) -> None:
            if transaction.column_types(table_name):
                transaction.execute(f"DROP TABLE {table_name}")

        for name in self.database.dialect.staging_tables(staging_table):
            self.database.run(partial(drop_if_exists, name))


def _encode_sort_key(order: Sequence[str]) -> Column:
    """Encode bigint columns as a single string that preserves their sort order."""
    return F.concat(
        *(
            F.expr(f"lpad(string(CAST({name} AS decimal(20)) + {2**63}BD), 20, '0')")
            for name in order
        )
    )


def _build_id_range_predicates(num_partitions: int) -> list[str] | None:
    """Build ``num_partitions`` primary key range predicates that cover all ids and split random UUIDs evenly."""
    if num_partitions < 2:
        return None
    bounds = [
        f"'{i * 2**32 // num_partitions:08x}-0000-0000-0000-000000000000'"
        for i in range(1, num_partitions)
    ]
    key = '"transaction_id"'
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{key} < {bounds[0]}", *inner_predicates, f"{key} >= {bounds[-1]}"]
