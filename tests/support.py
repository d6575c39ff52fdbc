"""Test data builders and helpers for comparing results."""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import FIELDS, RECORDS, TableSpec, to_json_key

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_uuid(number: int) -> str:
    return str(uuid.UUID(int=number))


def transaction(number: int = 1, **overrides: object) -> dict:
    """Build a sample transaction with optional field overrides."""
    return {
        "transaction_id": make_uuid(number),
        "product_id": "sku-1",
        "product_name": "copper kettle",
        "product_category": "kitchenware",
        "product_price": 10.0,
        "product_quantity": 2,
        "total_sales": 20.0,
        "product_brand": "Hearth",
        "currency": "EUR",
        "customer_id": "customer-1",
        "transaction_date": datetime(2025, 1, 15, 12, 0),
        "payment_method": "card",
        **overrides,
    }


def make_record(
    arrival_seq: int, number: int | None = None, **overrides: object
) -> dict:
    """Build an ingested record for transaction ``number``, which defaults to ``arrival_seq``."""
    fields = transaction(arrival_seq if number is None else number, **overrides)
    return {
        "arrival_seq": arrival_seq,
        "received_at": datetime(2025, 1, 15, 12, 0, 1),
        **fields,
    }


def as_json(fields: Mapping[str, object]) -> str:
    return json.dumps(
        {to_json_key(name): fields[name] for name in FIELDS}, default=datetime.isoformat
    )


def make_message(offset: int, value: Mapping | str | None, partition: int = 0) -> dict:
    """Build a topic message from a transaction or a raw payload."""
    is_transaction = isinstance(value, Mapping)
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "broker_time": datetime(2025, 1, 15, 12, 0, 1),
        "message_key": value["transaction_id"] if is_transaction else None,
        "message_value": as_json(value) if is_transaction else value,
    }


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], spec: TableSpec = RECORDS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def add_parquet_file(folder: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f"_{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(spec, rows), temp_path)
    temp_path.rename(folder / f"part{temp_path.name}.parquet")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(tuple(row.values()) for row in collect_dicts(selected_df))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_cents(amount: float) -> int:
    return math.floor(amount * 100 + 0.5)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, approx_columns: Iterable[str] = ()
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only ``approx_columns`` are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    approx_names = [name for name in actual.column_names if name in approx_columns]
    exact_names = [name for name in actual.column_names if name not in approx_names]
    actual_rows, expected_rows = (
        sort_nulls_first(
            tuple(row.values())
            for row in table.select(exact_names + approx_names).to_pylist()
        )
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row[: len(exact_names)] == expected_row[: len(exact_names)]
        for left, right in zip(
            actual_row[len(exact_names) :], expected_row[len(exact_names) :]
        ):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-10, abs_tol=1e-7
            ), actual_row


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the IDs of all persisted RDDs."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def count_input_and_shuffle_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows ``action`` reads from files or writes to a shuffle, using an event log in ``log_dir``."""
    counts = re.findall(
        r'"(?:Records Read|Shuffle Records Written)":(\d+)',
        _capture_event_log(spark, log_dir, action),
    )
    return sum(map(int, counts))


def count_input_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows ``action`` reads from files, using an event log in ``log_dir``."""
    return sum(
        map(
            int,
            re.findall(
                r'"Records Read":(\d+)', _capture_event_log(spark, log_dir, action)
            ),
        )
    )


def _capture_event_log(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> str:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return (log_dir / "events").read_text()
