"""Commands for table inspection and maintenance."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from varve.cli.common import Subparsers, CommandHandler, add_command, add_group
from varve.plans.lake import open_table
from varve.tables import inspection
from varve.tables.change_feed import read_changes, replicate
from varve.tables.compaction import TARGET_FILE_BYTES, compact
from varve.tables.registration import register
from varve.tables.versioned import VersionedTable


def add_commands(subparsers: Subparsers) -> None:
    """Add the ``table`` command and its subcommands."""
    table_subparsers = add_group(
        subparsers, "table", "Inspect or look after a stored table."
    )

    def add_table_command(
        name: str, handler: CommandHandler, shows: bool = False
    ) -> ArgumentParser:
        parser = add_command(table_subparsers, name, handler, shows=shows)
        parser.add_argument("path", help="the path of the table")
        return parser

    add_table_command("show", _show, shows=True).add_argument(
        "--version", type=int, help="default: the latest"
    )
    add_table_command("history", _history, shows=True)
    add_table_command("detail", _detail)
    add_table_command("changes", _changes, shows=True).add_argument(
        "--from-version", type=int, required=True
    )
    add_table_command("restore", _restore).add_argument(
        "--version", type=int, required=True
    )
    compact_parser = add_table_command("compact", _compact)
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    compact_parser.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="the columns to order files by (default: the table's)",
    )
    add_table_command("register", _register).add_argument(
        "name", help="the name in the catalog"
    )
    set_parser = add_table_command("set", _set_property)
    set_parser.add_argument("key")
    set_parser.add_argument("value")
    replicate_parser = add_table_command("replicate", _replicate)
    replicate_parser.add_argument("replica", help="the path of the copy")
    replicate_parser.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print rows of a version."""
    VersionedTable(spark, args.path).read(args.version).show(args.rows)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Print the commits, newest first."""
    inspection.describe_history(VersionedTable(spark, args.path)).show(
        args.rows, truncate=False
    )


def _detail(spark: SparkSession, args: Namespace) -> None:
    """Print the layout, size and properties."""
    inspection.describe_detail(VersionedTable(spark, args.path)).show(
        truncate=False, vertical=True
    )


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Print the row-level changes from a version on."""
    read_changes(VersionedTable(spark, args.path), args.from_version).show(args.rows)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Bring back an earlier version as a new commit."""
    VersionedTable(spark, args.path).restore(args.version)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge small files without changing any row."""
    compact(VersionedTable(spark, args.path), args.target_bytes, args.key)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Enter a table or landing folder in the catalog, or bring its entry up to date."""
    register(open_table(spark, args.path), args.name)


def _set_property(spark: SparkSession, args: Namespace) -> None:
    """Set a property, such as enableChangeDataFeed."""
    VersionedTable(spark, args.path).set_properties({args.key: args.value})


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Bring a copy up to date from the table's change feed."""
    replicate(
        VersionedTable(spark, args.path), VersionedTable(spark, args.replica), args.key
    )
