"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import SparkSession

from varve.sources.database import SETTINGS_PREFIX, Database

CommandHandler = Callable[[SparkSession, Namespace], object]


class UsageError(ValueError):
    """Raised when a command's arguments or configuration are invalid."""


class Subparsers(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: object) -> ArgumentParser: ...


def add_command(
    subparsers: Subparsers,
    name: str,
    handler: CommandHandler,
    *,
    lake: bool = False,
    shows: bool = False,
) -> ArgumentParser:
    """Add a command, using the docstring of ``handler`` as its help text.

    Set ``lake`` to add the ``--lake`` option, and ``shows`` to add ``--rows`` for commands that print rows.
    """
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if lake:
        parser.add_argument(
            "--lake",
            required=True,
            help="the lake's root; a {layer} in it stands for each layer",
        )
    if shows:
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print (default: 20)"
        )
    return parser


def add_group(subparsers: Subparsers, name: str, description: str) -> Subparsers:
    """Add a command group and return its subparsers."""
    parser = subparsers.add_parser(name, help=description, description=description)
    return parser.add_subparsers(required=True, metavar="command")


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp. Values with an offset, as passed by schedulers, are converted to naive UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured in the Spark session, or raise ``UsageError`` if there is none."""
    database = Database.from_session(spark)
    if database is None:
        raise UsageError(f"no database is named; set {SETTINGS_PREFIX}url")
    return database
