"""CLI commands for streaming jobs. Each runs until stopped and resumes from its checkpoint on restart."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punctuality.cli import arguments as shared
from punctuality.cli.arguments import (
    Command,
    Job,
    build_database,
    option,
    required_option,
    build_topic,
)
from punctuality.operators.decoding import decode_csv_events
from punctuality.settings import AlertRule, DeliveryMode, WriteMode
from punctuality.sources.airport_file import read_airport_file
from punctuality.sources.archive import TABLE_SCHEMAS
from punctuality.sources.topics import (
    AIRPORTS_TOPIC,
    FLIGHTS_TOPIC,
    Topic,
    read_parquet_stream,
)
from punctuality.streaming import (
    alerts,
    daily_stats,
    directory,
    flights,
    ingestion,
    traffic,
)
from punctuality.streaming.application import Application
from punctuality.streaming.lanes import DEFAULT_SALT_BUCKETS
from punctuality.streaming.runner import StreamRunner
from punctuality.streaming.waits import ALERT_WAIT
from punctuality.workspace import get_shared_folder

_RUNNER_ARGS = (
    option(
        "--checkpoints",
        help="folder for checkpoints (default: a subfolder of spark.checkpoint.dir)",
    ),
    option(
        "--backlog-only",
        action="store_true",
        help="stop after the input that is there at the start",
    ),
    option(
        "--batch-size",
        type=int,
        help="most messages of a Kafka topic, or files of a folder, in one batch",
    ),
)
_TOPIC_SOURCE_ARGS = (
    *_RUNNER_ARGS,
    shared.BROKERS_ARG,
    option(
        "--from",
        dest="start",
        choices=["earliest", "latest"],
        default="latest",
        help="where a new stream starts",
    ),
    option(
        "--min-partitions",
        type=int,
        help="spread the reading of a Kafka topic over at least this many tasks",
    ),
)
_CSV_TOPIC_ARG = option(
    "--flights-topic",
    default=FLIGHTS_TOPIC,
    help="topic of CSV events (default: %(default)s)",
)
_JSON_TOPIC_ARG = required_option("--json-topic", help="topic of JSON events")
_TYPED_EVENTS_ARGS = (
    *_RUNNER_ARGS,
    required_option(
        "--events", help="folder to which typed events are added as Parquet files"
    ),
)
_LANES_ARG = option(
    "--lanes",
    type=int,
    default=DEFAULT_SALT_BUCKETS,
    help="tasks per flight, squared for pairing (%(default)s)",
)


def run_application(given: Namespace) -> Job:
    """Read the CSV flight topic, writing daily statistics to the serving table and alerts to the alert topic."""
    application = Application(
        rule=AlertRule(given.band, given.threshold),
        mode=DeliveryMode(given.mode),
        events=_build_source_topic(given, given.flights_topic),
        alerts=build_topic(given.brokers, given.alert_topic),
        database=build_database(given),
        table=given.table,
        write_mode=WriteMode(given.write_mode),
        airports_path=given.airports,
        airports_have_header=given.airports_header,
        rejects_path=given.rejects,
        alert_wait=given.alert_wait,
        console=given.console,
    )
    return lambda spark: application.run(_build_runner(spark, given))


def json_events(given: Namespace) -> Job:
    """Decode the JSON flight topic into a table of typed events, or print them if no output is specified."""
    topic = _build_source_topic(given, given.json_topic)

    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        if given.output is None:
            return ingestion.start_json_console(
                runner, topic.stream(spark), given.preview
            )
        return ingestion.start_json_events(
            runner, topic.stream(spark), ingestion.json_event_table(spark, given.output)
        )

    return _build_stream_job(given, start_query)


def event_counts(given: Namespace) -> Job:
    """Count departures and arrivals per day from the JSON flight topic."""
    topic = _build_source_topic(given, given.json_topic)
    return _build_table_job(
        given,
        topic.stream,
        daily_stats.start_event_counts,
        daily_stats.event_count_table,
    )


def airport_directory(given: Namespace) -> Job:
    """Maintain a table of the latest record for each airport from the airport topic."""
    topic = _build_source_topic(given, given.airports_topic)
    return _build_table_job(
        given, topic.stream, directory.start_directory, directory.directory_table
    )


def origin_lookup(given: Namespace) -> Job:
    """Enrich events from the JSON flight topic with origin details from the airport directory, and store them."""
    topic = _build_source_topic(given, given.json_topic)

    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        airports = directory.directory_table(spark, given.directory)
        table = directory.enriched_event_table(spark, given.output)
        return directory.start_origin_lookup(
            runner, topic.stream(spark), airports, table
        )

    return _build_stream_job(given, start_query)


def quarantine(given: Namespace) -> Job:
    """Split the CSV flight topic into valid and quarantined messages."""
    topic = _build_source_topic(given, given.flights_topic)
    return _build_table_job(
        given, topic.stream, ingestion.start_quarantine, ingestion.quarantine_table
    )


def drop_replays(given: Namespace) -> Job:
    """Deduplicate and store messages from the CSV flight topic."""
    topic = _build_source_topic(given, given.flights_topic)
    return _build_table_job(
        given, topic.stream, ingestion.start_replay_filter, ingestion.message_table
    )


def unify_feeds(given: Namespace) -> Job:
    """Ingest the CSV and JSON flight topics into one typed table, partitioned by date."""
    csv_topic = _build_source_topic(given, given.flights_topic)
    json_topic = _build_source_topic(given, given.json_topic)

    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        table = ingestion.unified_table(spark, given.output)
        return ingestion.start_unified_feed(
            runner, csv_topic.stream(spark), json_topic.stream(spark), table
        )

    return _build_stream_job(given, start_query)


def adaptive_alerts(given: Namespace) -> Job:
    """Monitor the CSV flight topic using each airport's calibrated alert threshold, falling back to N."""
    topic = _build_source_topic(given, given.flights_topic)
    rule = AlertRule(given.band, given.threshold)

    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        thresholds = alerts.threshold_table(spark, given.thresholds)
        table = alerts.adaptive_alert_table(spark, given.output)
        return alerts.start_adaptive_alerts(
            runner, decode_csv_events(topic.stream(spark)), thresholds, rule, table
        )

    return _build_stream_job(given, start_query)


def flight_pairing(given: Namespace) -> Job:
    """Match departures with their arrivals."""
    return _build_join_job(given, flights.start_flight_pairing, flights.pair_table)


def overdue_flights(given: Namespace) -> Job:
    """Record departures with no matching arrival within twelve hours."""
    return _build_join_job(given, flights.start_overdue_notices, flights.overdue_table)


def aircraft_status(given: Namespace) -> Job:
    """Maintain a table of each aircraft's current location."""
    return _build_table_job(
        given,
        _build_typed_events_reader(given),
        flights.start_aircraft_status,
        flights.aircraft_table,
    )


def disruption_sessions(given: Namespace) -> Job:
    """Record sessions of delayed arrivals for each airport."""
    return _build_table_job(
        given,
        _build_typed_events_reader(given),
        alerts.start_disruption_sessions,
        alerts.session_table,
    )


def destination_traffic(given: Namespace) -> Job:
    """Maintain event counts per destination and minute."""

    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        airports = read_airport_file(spark, given.airports, given.airports_header)
        table = traffic.minute_traffic_table(spark, given.output)
        return traffic.start_destination_traffic(
            runner, _build_typed_events_reader(given)(spark), airports, table
        )

    return _build_stream_job(given, start_query)


def _build_source_topic(given: Namespace, name: str) -> Topic:
    read_options = {
        "starting_offsets": given.start,
        "min_partitions": given.min_partitions,
    }
    return build_topic(given.brokers, name, given.batch_size, **read_options)


def _build_typed_events_reader(given: Namespace) -> Callable[[SparkSession], DataFrame]:
    return lambda spark: read_parquet_stream(
        spark, given.events, TABLE_SCHEMAS["flight_events"], given.batch_size
    )


def _build_runner(spark: SparkSession, given: Namespace) -> StreamRunner:
    return StreamRunner(
        spark,
        given.checkpoints or f"{get_shared_folder(spark)}/punctuality-streams",
        given.backlog_only,
    )


def _build_stream_job(
    given: Namespace,
    start_query: Callable[[SparkSession, StreamRunner], StreamingQuery],
) -> Job:
    def job(spark: SparkSession) -> None:
        runner = _build_runner(spark, given)
        runner.wait(start_query(spark, runner))

    return job


def _build_table_job(
    given: Namespace,
    read_source: Callable,
    start_query: Callable,
    table_factory: Callable,
) -> Job:
    """Build a job that streams one source into the table at ``--output``."""
    return _build_stream_job(
        given,
        lambda spark, runner: start_query(
            runner, read_source(spark), table_factory(spark, given.output)
        ),
    )


def _build_join_job(
    given: Namespace, start_join: Callable, table_factory: Callable
) -> Job:
    def start_query(spark: SparkSession, runner: StreamRunner) -> StreamingQuery:
        return start_join(
            runner,
            _build_typed_events_reader(given)(spark),
            table_factory(spark, given.output),
            given.lanes,
        )

    return _build_stream_job(given, start_query)


_APPLICATION_ARGS = (
    *shared.ALERT_RULE_ARGS,
    required_option(
        "--mode",
        choices=[mode.value for mode in DeliveryMode],
        help="A delivers changed groups, C all groups",
    ),
    shared.ALERT_TOPIC_ARG,
    *shared.DATABASE_ARGS,
    *shared.AIRPORTS_ARGS,
    *_TOPIC_SOURCE_ARGS,
    _CSV_TOPIC_ARG,
    shared.WRITE_MODE_ARG,
    option(
        "--rejects",
        help="folder for rows that the serving table cannot hold (default: beside the checkpoints)",
    ),
    option(
        "--alert-wait",
        type=int,
        default=ALERT_WAIT,
        help="seconds to wait for late arrivals (%(default)s)",
    ),
    option(
        "--console",
        action="store_true",
        help="also print ten airports and the changing statistics",
    ),
)
_SINK_ARGS = (
    option("--output", help="folder of the table"),
    option(
        "--preview",
        type=int,
        metavar="ROWS",
        help="print only so many events of each batch",
    ),
)
_AIRPORTS_TOPIC_ARG = option(
    "--airports-topic",
    default=AIRPORTS_TOPIC,
    help="topic of airports (default: %(default)s)",
)
_DIRECTORY_ARG = required_option("--directory", help="the output of airport-directory")
_THRESHOLDS_ARG = required_option("--thresholds", help="the output of learn-thresholds")

COMMANDS = (
    Command("run", run_application, _APPLICATION_ARGS),
    Command(
        "json-events", json_events, (*_TOPIC_SOURCE_ARGS, _JSON_TOPIC_ARG, *_SINK_ARGS)
    ),
    Command(
        "event-counts",
        event_counts,
        (*_TOPIC_SOURCE_ARGS, _JSON_TOPIC_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "airport-directory",
        airport_directory,
        (*_TOPIC_SOURCE_ARGS, _AIRPORTS_TOPIC_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "origin-lookup",
        origin_lookup,
        (*_TOPIC_SOURCE_ARGS, _JSON_TOPIC_ARG, _DIRECTORY_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "quarantine",
        quarantine,
        (*_TOPIC_SOURCE_ARGS, _CSV_TOPIC_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "drop-replays",
        drop_replays,
        (*_TOPIC_SOURCE_ARGS, _CSV_TOPIC_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "unify-feeds",
        unify_feeds,
        (*_TOPIC_SOURCE_ARGS, _CSV_TOPIC_ARG, _JSON_TOPIC_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "adaptive-alerts",
        adaptive_alerts,
        (
            *shared.ALERT_RULE_ARGS,
            *_TOPIC_SOURCE_ARGS,
            _CSV_TOPIC_ARG,
            _THRESHOLDS_ARG,
            shared.OUTPUT_ARG,
        ),
    ),
    Command(
        "flight-pairing",
        flight_pairing,
        (*_TYPED_EVENTS_ARGS, _LANES_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "overdue-flights",
        overdue_flights,
        (*_TYPED_EVENTS_ARGS, _LANES_ARG, shared.OUTPUT_ARG),
    ),
    Command(
        "aircraft-status", aircraft_status, (*_TYPED_EVENTS_ARGS, shared.OUTPUT_ARG)
    ),
    Command(
        "disruption-sessions",
        disruption_sessions,
        (*_TYPED_EVENTS_ARGS, shared.OUTPUT_ARG),
    ),
    Command(
        "destination-traffic",
        destination_traffic,
        (*_TYPED_EVENTS_ARGS, *shared.AIRPORTS_ARGS, shared.OUTPUT_ARG),
    ),
)
