"""Commands for loading the layers, detecting and ingesting late-arriving rows, and repairing the lake."""

import logging
from argparse import Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from varve.cli.common import (
    Subparsers,
    UsageError,
    add_command,
    get_configured_database,
    moment,
)
from varve.functions.columns import MONTH_KEY_COL, timestamp_literal
from varve.functions.months import month_range, utc_now
from varve.plans.gold import GOLD_REPORTS, GoldReport
from varve.plans.lake import LANDING, LAYERS, Lake, Layer
from varve.plans.loads import Load, LoadMode
from varve.plans.repairs import load_with_lookback
from varve.plans.restatement import restate
from varve.plans.sql_reports import gold_report_from_sql
from varve.plans.undo import CannotUndoError, undo_run
from varve.quality.lateness import find_mismatched_months
from varve.sources.catalog import VERSION_KEYS
from varve.sources.database import Database
from varve.sources.extracts import ExtractFolder
from varve.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)


def add_commands(subparsers: Subparsers) -> None:
    """Add the ``load``, ``reconcile``, ``lookback``, ``restate``, ``undo`` and ``register`` commands."""
    load_parser = add_command(subparsers, "load", _load, lake=True)
    load_parser.add_argument(
        "--mode", required=True, type=LoadMode, choices=list(LoadMode)
    )
    load_parser.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="default: all, in order",
    )
    load_parser.add_argument(
        "--tables", nargs="+", help="source tables such as sales_store (default: all)"
    )
    load_parser.add_argument(
        "--months",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the yyyy-MM range of a backfill",
    )
    load_parser.add_argument(
        "--merge-schema",
        action="store_true",
        help="let an incremental load add new columns",
    )
    load_parser.add_argument(
        "--parallel-tables", type=int, default=Load.parallel_tables
    )
    load_parser.add_argument(
        "--outcomes",
        help="a versioned table to which the outcome of each table is appended",
    )

    reconcile_parser = add_command(subparsers, "reconcile", _reconcile, lake=True)

    lookback_parser = add_command(subparsers, "lookback", _lookback)
    lookback_parser.add_argument("name", choices=VERSION_KEYS, help="the source table")
    lookback_parser.add_argument(
        "--table", required=True, help="the path of the versioned table to write"
    )
    lookback_parser.add_argument(
        "--days",
        type=int,
        default=30,
        help="how far to look behind the watermark (default: 30)",
    )

    restate_parser = add_command(subparsers, "restate", _restate, lake=True)
    restate_parser.add_argument(
        "name", help="the source table, such as sales_creditcard"
    )

    undo_parser = add_command(subparsers, "undo", _undo, lake=True)
    undo_parser.add_argument(
        "--load-time", type=moment, required=True, help="the load time of the run"
    )

    register_parser = add_command(subparsers, "register", _register, lake=True)
    register_parser.add_argument(
        "--database",
        required=True,
        help="the database of the catalog that gets the names",
    )

    for parser in (load_parser, restate_parser):
        parser.add_argument(
            "--sql-reports",
            nargs="+",
            type=Path,
            default=[],
            metavar="NAME.sql",
            help="further standing gold reports",
        )
    for parser in (load_parser, reconcile_parser, lookback_parser, restate_parser):
        parser.add_argument(
            "--extracts",
            help="a folder of Parquet extracts to read instead of the database",
        )
    for parser in (load_parser, lookback_parser, restate_parser):
        parser.add_argument(
            "--load-time",
            type=moment,
            default=utc_now(),
            help="the rows' stamp (default: now, UTC)",
        )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Take the source tables through landing, bronze and silver to the gold reports."""
    try:
        months = month_range(*args.months) if args.months else ()
        load = Load(
            args.mode,
            args.load_time,
            months,
            args.merge_schema,
            args.parallel_tables,
            _get_reports(args),
        )
    except ValueError as exc:
        raise UsageError(str(exc)) from exc
    lake = Lake(spark, args.lake)
    source = _get_upstream_source(lake, args)
    table_names = args.tables or source.table_names()
    if not table_names:
        raise UsageError("there is nothing to load; the layer before is empty")

    report = load.run(source, lake, table_names, args.layers)
    if args.outcomes:
        outcomes_df = report.to_frame(spark).withColumn(
            "load_time", timestamp_literal(load.load_time)
        )
        VersionedTable(spark, args.outcomes).append(outcomes_df)
    report.raise_on_problems()


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Print the months in which the landed orders, lines and customers differ from the source."""
    source = _source(spark, args)
    landing = Lake(spark, args.lake).landing
    for name, version_key in VERSION_KEYS.items():
        months = find_mismatched_months(
            source.read(name), landing.read(name), version_key
        )
        print(f"{name}: {' '.join(months) or 'in sync'}")


def _lookback(spark: SparkSession, args: Namespace) -> None:
    """Append each version of a source table's rows once, those that came a little late included."""
    table = VersionedTable(spark, args.table, MONTH_KEY_COL)
    source_df = _source(spark, args).read(args.name)
    rows_written = load_with_lookback(
        table,
        source_df,
        VERSION_KEYS[args.name],
        timedelta(days=args.days),
        args.load_time,
    )
    logger.info("%s: %d rows written", args.name, rows_written)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Bring one table in line with the source, deleted and corrected rows included, and rebuild the reports on it."""
    restate(
        Lake(spark, args.lake),
        args.name,
        _source(spark, args).read(args.name),
        args.load_time,
        _get_reports(args),
    )


def _undo(spark: SparkSession, args: Namespace) -> None:
    """Take the latest incremental run back out of all layers, so that the next one loads its rows again."""
    try:
        undo_run(Lake(spark, args.lake), args.load_time)
    except CannotUndoError as exc:
        raise UsageError(str(exc)) from exc


def _register(spark: SparkSession, args: Namespace) -> None:
    """Offer the current rows of all tables to SQL users by name."""
    for layer in Lake(spark, args.lake).layers:
        layer.register(args.database)


def _get_reports(args: Namespace) -> dict[str, GoldReport]:
    return GOLD_REPORTS | {
        file.stem: gold_report_from_sql(file.read_text("utf-8"))
        for file in args.sql_reports
    }


def _get_upstream_source(
    lake: Lake, args: Namespace
) -> Database | ExtractFolder | Layer:
    """Return the source or layer that feeds the earliest selected layer."""
    if LANDING not in args.layers:
        return lake.layers[min(map(LAYERS.index, args.layers)) - 1]
    return _source(lake.spark, args)


def _source(spark: SparkSession, args: Namespace) -> Database | ExtractFolder:
    return (
        ExtractFolder(spark, args.extracts)
        if args.extracts
        else get_configured_database(spark)
    )
