"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from punctuality.cli import arguments as shared
from punctuality.cli.arguments import (
    Command,
    Job,
    build_database,
    option,
    required_option,
    build_topic,
)
from punctuality.jobs import incremental
from punctuality.jobs.publish import publish_files, publish_past_alerts
from punctuality.jobs.serve import StatsOutput, backfill, reject_table
from punctuality.operators.alert_history import calibrate_thresholds
from punctuality.operators.serving_rows import REPORT_ROWS, latest_report
from punctuality.plans.catalogue import discover_queries
from punctuality.settings import AlertRule, WriteMode
from punctuality.sinks.console import show
from punctuality.sinks.serving import ServingTable
from punctuality.sources.airport_file import read_airport_file
from punctuality.sources.archive import read_table
from punctuality.sources.flight_files import FlightFiles
from punctuality.sources.topics import FLIGHTS_TOPIC
from punctuality.streaming.alerts import threshold_table

_PREVIEW_ROWS = 20

_EVENTS_ARG = required_option("--events", help="Parquet file or folder of typed events")
_LOAD_ARGS = (
    _EVENTS_ARG,
    required_option(
        "--load", help="name of this load; a name that the table knows is skipped"
    ),
    shared.OUTPUT_ARG,
)


def publish(given: Namespace) -> Job:
    """Bulk-load a folder of flight CSV files into a topic, one keyed message per line."""
    topic = build_topic(given.brokers, given.topic)
    return lambda spark: publish_files(
        FlightFiles(spark, given.folder, given.header_length), topic, given.report
    )


def backfill_alerts(given: Namespace) -> Job:
    """Publish alerts for historical events to a topic, so that a new consumer has the alert history."""
    topic = build_topic(given.brokers, given.alert_topic)
    rule = AlertRule(given.band, given.threshold)

    def job(spark: SparkSession) -> None:
        airports = read_airport_file(spark, given.airports, given.airports_header)
        publish_past_alerts(_read_events(spark, given), airports, rule, topic)

    return job


def report(given: Namespace) -> Job:
    """Print the latest rows of the serving table."""
    database = build_database(given)

    def job(spark: SparkSession) -> None:
        latest_days = ServingTable(spark, database, given.table).read_latest_days(
            given.rows
        )
        show(
            latest_report(latest_days, given.rows),
            "Latest daily statistics",
            given.rows,
        )

    return job


def backfill_serving_table(given: Namespace) -> Job:
    """Compute daily statistics from a folder of flight CSV files and merge them into the serving table."""
    database = build_database(given)

    def job(spark: SparkSession) -> None:
        serving_table = ServingTable(spark, database, given.table)
        rejects = reject_table(spark, given.rejects)
        airports = read_airport_file(spark, given.airports, given.airports_header)
        files = FlightFiles(spark, given.folder, given.header_length)
        backfill(
            files,
            airports,
            StatsOutput(serving_table, rejects, WriteMode(given.write_mode)),
            given.load,
            given.report,
        )

    return job


def restate_stats(given: Namespace) -> Job:
    """Merge new events into the daily statistics table, rewriting only the affected date partitions."""

    def job(spark: SparkSession) -> None:
        airports = read_airport_file(spark, given.airports, given.airports_header)
        table = incremental.daily_stats_table(spark, given.output)
        _print_load_status(
            incremental.upsert_daily_stats(
                table, _read_events(spark, given), airports, given.load
            ),
            given,
        )

    return job


def merge_flights(given: Namespace) -> Job:
    """Upsert new events into a table with one current row per flight."""

    def job(spark: SparkSession) -> None:
        table = incremental.flight_table(spark, given.output)
        _print_load_status(
            incremental.upsert_flights(table, _read_events(spark, given), given.load),
            given,
        )

    return job


def store_thresholds(given: Namespace) -> Job:
    """Calibrate each airport's alert threshold from historical events, and store it for adaptive-alerts."""

    def job(spark: SparkSession) -> None:
        thresholds = calibrate_thresholds(_read_events(spark, given), given.band)
        _print_load_status(
            threshold_table(spark, given.output).upsert(thresholds, given.load), given
        )

    return job


def run_query(given: Namespace) -> Job:
    """Run a predefined query on an archive, and write its result or print the first rows."""
    query = discover_queries()[given.name]

    def job(spark: SparkSession) -> None:
        result = query(spark, given.archive)
        if given.output is None:
            show(result, given.name, _PREVIEW_ROWS)
        else:
            result.write.parquet(given.output)

    return job


def _read_events(spark: SparkSession, given: Namespace) -> DataFrame:
    return read_table(spark, given.events, "flight_events")


def _print_load_status(applied: bool, given: Namespace) -> None:
    print(
        f"Load {given.load} {'is applied' if applied else 'had been applied before'} to {given.output}"
    )


_TOPIC_ARG = option(
    "--topic", default=FLIGHTS_TOPIC, help="topic to publish to (default: %(default)s)"
)
_REPORT_ROWS_ARG = option(
    "--rows", type=int, default=REPORT_ROWS, help="rows to print (default: %(default)s)"
)
_BACKFILL_ARGS = (
    *shared.FLIGHT_FILES_ARGS,
    *shared.AIRPORTS_ARGS,
    *shared.DATABASE_ARGS,
    shared.WRITE_MODE_ARG,
    required_option(
        "--rejects", help="folder for the rows that the serving table cannot hold"
    ),
    required_option(
        "--load",
        help="name of this backfill; a repeat under the same name records no reject twice",
    ),
)
_BACKFILL_ALERTS_ARGS = (
    _EVENTS_ARG,
    *shared.AIRPORTS_ARGS,
    *shared.ALERT_RULE_ARGS,
    shared.BROKERS_ARG,
    shared.ALERT_TOPIC_ARG,
)
_QUERY_ARGS = (
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    option("archive", help="folder of the archive's Parquet tables"),
    option("--output", help="new folder to write the whole result to"),
)

COMMANDS = (
    Command(
        "publish", publish, (*shared.FLIGHT_FILES_ARGS, shared.BROKERS_ARG, _TOPIC_ARG)
    ),
    Command("report", report, (*shared.DATABASE_ARGS, _REPORT_ROWS_ARG)),
    Command("backfill", backfill_serving_table, _BACKFILL_ARGS),
    Command("backfill-alerts", backfill_alerts, _BACKFILL_ALERTS_ARGS),
    Command("restate-stats", restate_stats, (*_LOAD_ARGS, *shared.AIRPORTS_ARGS)),
    Command("merge-flights", merge_flights, _LOAD_ARGS),
    Command("learn-thresholds", store_thresholds, (*_LOAD_ARGS, shared.BAND_ARG)),
    Command("query", run_query, _QUERY_ARGS),
)
