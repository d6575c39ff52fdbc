"""Publish and consume sales transactions, run jobs on them, and maintain the serving tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillbook.plans import catalog
from tillbook.plans.outputs import OutputFolder
from tillbook.schema import CHECKOUTS, SERVING_TABLES
from tillbook.session import build_session
from tillbook.sinks.database import Database, DatabaseSettings
from tillbook.sinks.index import open_index
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.files import stream_parquet
from tillbook.sources.topics import open_topic
from tillbook.streaming.consumer import ConsumerSinks, consume
from tillbook.streaming.producer import DELIVERIES, UNSENT_CHECKOUTS, publish_stream
from tillbook.streaming.runner import StreamRun, StopCondition

_TOPIC_HELP = "kafka://SERVERS[/NAME], lines:FOLDER or a Parquet folder"
_TABLES_HELP = "a folder of served tables, such as OUTPUT/tables or OUTPUT/index"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log what becomes of each batch of messages",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_stream_command(
        name: str, handler, default_stop: StopCondition
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("--topic", required=True, help=_TOPIC_HELP)
        subparser.add_argument(
            "--kafka",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Kafka option",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for tables, reports and progress",
        )
        subparser.add_argument(
            "--until",
            choices=[stop.value for stop in StopCondition],
            default=default_stop.value,
        )
        subparser.add_argument(
            "--interval",
            default=StreamRun.interval,
            help="the least time between batches",
        )
        subparser.add_argument(
            "--name", default=name, help="a new name starts again from the beginning"
        )
        return subparser

    consume_parser = add_stream_command("consume", _consume, StopCondition.STOPPED)
    consume_parser.add_argument(
        "--index", help="an http(s) address or a folder; by default OUTPUT/index"
    )
    consume_parser.add_argument(
        "--strict", action="store_true", help="end with an error at a rejected message"
    )
    consume_parser.add_argument(
        "--round-each-addition",
        action="store_true",
        help="round totals after every message",
    )
    consume_parser.add_argument(
        "--print",
        action="store_true",
        help="print decoded records to the executors' logs",
    )

    publish_parser = add_stream_command("publish", _publish, StopCondition.DRAINED)
    publish_parser.add_argument(
        "--checkouts",
        required=True,
        help="a Parquet file, or a folder that files arrive in",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder for the tables that the job keeps"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the job's result, as Parquet"
    )

    add_command("jobs", _list_jobs)

    query_parser = add_command("query", _query)
    query_parser.add_argument("--tables", required=True, help=_TABLES_HELP)
    query_parser.add_argument("sql")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("--tables", required=True, help=_TABLES_HELP)
    compact_parser.add_argument("table")
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, _pairs(options.conf))


def _pairs(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)


def _build_stream_run(options: argparse.Namespace, output: OutputFolder) -> StreamRun:
    return replace(
        output.run(options.name, StopCondition(options.until)),
        interval=options.interval,
    )


def _get_database(spark: SparkSession) -> Database | None:
    settings = DatabaseSettings.from_session(spark)
    return Database(spark, settings) if settings else None


def _consume(options: argparse.Namespace) -> None:
    """Keep the serving tables, in the database of spark.tillbook.jdbc.* if set, and the index current."""
    spark = _create_session(options)
    output = OutputFolder(spark, options.output)
    sinks = replace(
        ConsumerSinks.serving(output.tables, _get_database(spark)),
        round_each_addition=options.round_each_addition,
        index=open_index(spark, options.index or output.index_dir),
        print_records=options.print,
    )
    topic = open_topic(options.topic, _pairs(options.kafka))
    consume(
        spark, topic, sinks, _build_stream_run(options, output), strict=options.strict
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish new checkouts and print a cumulative delivery report."""
    spark = _create_session(options)
    output = OutputFolder(spark, options.output)
    topic = open_topic(options.topic, _pairs(options.kafka))
    checkouts = stream_parquet(spark, options.checkouts, CHECKOUTS)
    publish_stream(checkouts, topic, output.tables, _build_stream_run(options, output))
    output.tables.table(DELIVERIES).read().orderBy("location", "first_offset").show(
        options.rows, truncate=False
    )
    print(f"not sent: {output.tables.table(UNSENT_CHECKOUTS).read().count()}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job and show or save its result."""
    job_kwargs = (
        {"output_dir": options.output} if catalog.writes_tables(options.job) else {}
    )
    result = catalog.JOBS[options.job](
        _create_session(options), options.data, **job_kwargs
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name in catalog.JOBS:
        print(f"{name:30} {catalog.get_job_description(name)}")


def _query(options: argparse.Namespace) -> None:
    """Run Spark SQL on the served tables, those in the database of spark.tillbook.jdbc.* included."""
    spark = _create_session(options)
    tables = ParquetStore(spark, options.tables).tables()
    database = _get_database(spark)
    if database:
        tables |= {spec.name: database.table(spec) for spec in SERVING_TABLES}
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
    spark.sql(options.sql).show(options.rows, truncate=False)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table into one part and list the superseded folders. The table must have no active writers."""
    table = ParquetStore(_create_session(options), options.tables).tables()[
        options.table
    ]
    table.compact()
    print(*table.superseded_folders(), sep="\n")
