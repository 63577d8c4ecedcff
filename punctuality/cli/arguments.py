"""Helpers for declaring CLI commands, and shared argument definitions."""

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from punctuality.settings import WriteMode
from punctuality.sinks.database import Database
from punctuality.sinks.serving import DEFAULT_TABLE
from punctuality.sources.topics import FolderTopic, KafkaTopic, Topic

Job = Callable[[SparkSession], object]
Argument = tuple[tuple[str, ...], dict[str, Any]]

PASSWORD_ENV_VAR = "PUNCTUALITY_DB_PASSWORD"
FOLDER_PREFIX = "folder:"


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. ``make_job`` validates parsed arguments and returns the job; its docstring is the help text."""

    name: str
    make_job: Callable[[Namespace], Job]
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register the command as an ``argparse`` subparser."""
        parser = subparsers.add_parser(
            self.name, help=self.make_job.__doc__, description=self.make_job.__doc__
        )
        for names, settings in self.arguments:
            parser.add_argument(*names, **settings)
        parser.set_defaults(make_job=self.make_job)


def option(*names: str, **settings: Any) -> Argument:
    """Define an argument using the same parameters as ``ArgumentParser.add_argument``."""
    return names, settings


def required_option(*names: str, **settings: Any) -> Argument:
    """Define a required named argument."""
    return option(*names, required=True, **settings)


OUTPUT_ARG = required_option("--output", help="folder of the Parquet table to write")
BROKERS_ARG = required_option(
    "--brokers",
    help=f"Kafka brokers, or {FOLDER_PREFIX}PATH for topics kept as subfolders of PATH",
)
ALERT_TOPIC_ARG = required_option("--alert-topic", help="topic to publish alerts to")
BAND_ARG = required_option(
    "-D",
    "--band",
    type=int,
    help="width in minutes of the band that begins 30 minutes off schedule",
)
ALERT_RULE_ARGS = (
    BAND_ARG,
    required_option(
        "-N", "--threshold", type=int, help="arrivals in the band that raise an alert"
    ),
)
DATABASE_ARGS = (
    required_option("--database", help="JDBC URL of the serving database"),
    required_option("--user", help="database login"),
    option(
        "--password", help=f"database password; better given as ${PASSWORD_ENV_VAR}"
    ),
    option(
        "--table", default=DEFAULT_TABLE, help="serving table (default: %(default)s)"
    ),
)
WRITE_MODE_ARG = option(
    "--write-mode",
    choices=[mode.value for mode in WriteMode],
    default=WriteMode.UPSERT.value,
    help="what a delivery does to the stored rows (default: %(default)s)",
)
AIRPORTS_ARGS = (
    required_option("--airports", help="airport CSV file, or a folder of them"),
    option(
        "--airports-header",
        action="store_true",
        help="skip the first line of each airport file",
    ),
)
FLIGHT_FILES_ARGS = (
    option("folder", help="folder of flight CSV files; subfolders are not read"),
    option(
        "--header-length",
        type=int,
        default=1,
        help="lines to drop from each file (default: %(default)s)",
    ),
    option(
        "--report",
        help="new folder for the report on every file (default: one in spark.checkpoint.dir)",
    ),
)


def build_database(args: Namespace) -> Database:
    """Build a ``Database`` from the parsed ``DATABASE_ARGS``."""
    password = (
        args.password if args.password is not None else os.environ.get(PASSWORD_ENV_VAR)
    )
    if password is None:
        raise ValueError(
            f"give the database password as ${PASSWORD_ENV_VAR} or with --password"
        )
    return Database(args.database, args.user, password)


def build_topic(
    brokers: str, name: str, batch_size: int | None = None, **kafka_options: Any
) -> Topic:
    """Build a Kafka or folder topic from the ``BROKERS_ARG`` value. ``batch_size`` caps messages or files per batch."""
    if brokers.startswith(FOLDER_PREFIX):
        return FolderTopic(f"{brokers.removeprefix(FOLDER_PREFIX)}/{name}", batch_size)
    return KafkaTopic(
        brokers, name, max_offsets_per_trigger=batch_size, **kafka_options
    )
