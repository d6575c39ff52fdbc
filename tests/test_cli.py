"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tests.support import (
    add_parquet_file,
    make_message,
    transaction,
    collect_sorted_tuples,
)
from tillbook.cli import main
from tillbook.plans import catalog
from tillbook.schema import CHECKOUTS, MESSAGES, TRANSACTIONS
from tillbook.session import temporary_settings
from tillbook.sinks.database import create_embedded_database
from tillbook.sinks.parquet import ParquetStore


@pytest.fixture
def tillbook(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_publish_consume_query_and_compact(spark, tillbook, tmp_path):
    add_parquet_file(
        tmp_path / "checkouts",
        CHECKOUTS,
        [transaction(1), transaction(2), transaction(transaction_id=None)],
    )
    path_args = ["--topic", tmp_path / "topic", "--output", tmp_path / "out"]
    table_args = ["--tables", tmp_path / "out" / "tables"]
    summary_sql = "SELECT count(*) || ' for ' || (SELECT total_sales FROM sales_per_month) FROM transactions"

    assert "not sent: 1" in tillbook(
        "publish", "--checkouts", tmp_path / "checkouts", *path_args
    )
    for name in ("consumer", "replay"):
        tillbook("consume", *path_args, "--until", "drained", "--name", name)
        assert "2 for 40.0" in tillbook("query", *table_args, summary_sql)

    table = ParquetStore(spark, str(table_args[1])).table(TRANSACTIONS)
    (first_write_file,) = set(table.read().inputFiles()) - set(
        table.last_written().inputFiles()
    )
    (superseded_part,) = tillbook("compact", *table_args, "transactions").split()
    assert superseded_part in first_write_file
    assert "2 for 40.0" in tillbook("query", *table_args, summary_sql)


def test_consume_and_query_use_jdbc_database_from_session_config(
    spark, tillbook, tmp_path
):
    add_parquet_file(
        tmp_path / "topic",
        MESSAGES,
        [make_message(0, transaction(product_name="from the database"))],
    )
    database = create_embedded_database(spark)
    jdbc_conf = {
        f"spark.tillbook.jdbc.{name}": value
        for name, value in database.properties.items()
    }
    with temporary_settings(
        spark, jdbc_conf | {"spark.tillbook.jdbc.url": database.url}
    ):
        tillbook(
            "consume",
            "--topic",
            tmp_path / "topic",
            "--output",
            tmp_path,
            "--until",
            "drained",
        )
        assert "from the database" in tillbook(
            "query", "--tables", tmp_path / "tables", "SELECT * FROM transactions"
        )
    assert not (tmp_path / "tables" / "transactions").exists()


@pytest.mark.parametrize("job", ["sales_per_month", "amount_histogram"])
def test_run_command_saves_job_result(spark, tillbook, hostile_dir, tmp_path, job):
    tillbook(
        "run",
        job,
        "--data",
        hostile_dir,
        "--output",
        tmp_path / "out",
        "--save",
        tmp_path / "saved",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "saved"))
    ) == collect_sorted_tuples(catalog.JOBS[job](spark, hostile_dir))


def test_jobs_command_lists_all_jobs_with_descriptions(tillbook):
    descriptions = dict(
        line.split(maxsplit=1) for line in tillbook("jobs").splitlines()
    )
    assert descriptions.keys() == catalog.JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())
