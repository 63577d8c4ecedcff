"""Command-line interface. Arguments are validated before Spark starts, so invalid input fails fast."""

import argparse
import logging
from collections.abc import Sequence

from punctuality.cli import batch, streams
from punctuality.cli.arguments import Job
from punctuality.session import build_session


def prepare_job(argv: Sequence[str] | None = None) -> tuple[str, Job]:
    """Parse the arguments and return the command name and its job. Exits with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        "punctuality", description="Air-traffic punctuality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    args = parser.parse_args(argv)
    try:
        return args.command, args.make_job(args)
    except ValueError as error:
        subparsers.choices[args.command].error(str(error))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    name, job = prepare_job(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job(build_session(f"punctuality-{name}"))
