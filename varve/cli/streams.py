"""Commands for running streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from varve.cli.common import (
    Subparsers,
    CommandHandler,
    add_command,
    add_group,
    get_configured_database,
)
from varve.functions.columns import MONTH_KEY_COL
from varve.plans.lake import Lake
from varve.sources import catalog
from varve.streaming import cars, orders
from varve.streaming.database_sink import DatabaseSink
from varve.streaming.runner import (
    DEFAULT_INTERVAL,
    StreamRun,
    json_lines,
    landed_rows,
    parquet_files,
)
from varve.tables.versioned import VersionedTable


def add_commands(subparsers: Subparsers) -> None:
    """Add the ``stream`` command with one subcommand per job."""
    stream_subparsers = add_group(subparsers, "stream", "Run a streaming job.")
    _add_stream_command(
        stream_subparsers,
        "cars-to-database",
        _cars_to_database,
        target="the name of the database table",
    )
    to_table_parser = _add_stream_command(
        stream_subparsers, "cars-to-table", _cars_to_table
    )
    to_table_parser.add_argument(
        "--quarantine",
        help="a table for unusable lines, which are otherwise loaded as nulls",
    )
    _add_stream_command(stream_subparsers, "car-counts", _car_counts).add_argument(
        "--window", default=cars.DEFAULT_WINDOW
    )
    _add_stream_command(stream_subparsers, "latest-cars", _latest_cars)
    _add_stream_command(stream_subparsers, "silver-orders", _silver_orders, lake=True)
    validated_parser = _add_stream_command(
        stream_subparsers, "validated-orders", _validated_orders, lake=True
    )
    validated_parser.add_argument(
        "--quarantine", required=True, help="a table for the rows that break a rule"
    )
    _add_stream_command(stream_subparsers, "current-orders", _current_orders, lake=True)
    _add_stream_command(stream_subparsers, "country-sales", _country_sales, lake=True)


def _add_stream_command(
    subparsers: Subparsers,
    name: str,
    run: CommandHandler,
    lake: bool = False,
    target: str = "the path of the versioned table",
) -> ArgumentParser:
    parser = add_command(subparsers, name, run, lake=lake)
    if not lake:
        parser.add_argument("--input", required=True, help="the folder to watch")
    parser.add_argument("--table", required=True, help=f"{target} to write")
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder for progress; reuse it to resume",
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        help="the time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once all present files are done",
    )
    return parser


def _cars_to_database(spark: SparkSession, args: Namespace) -> None:
    """Append the car listings in JSON files to a database table."""
    sink = DatabaseSink(get_configured_database(spark), args.table)
    cars.to_database(
        json_lines(spark, args.input, args.max_files), sink, _build_stream_run(args)
    ).awaitTermination()


def _cars_to_table(spark: SparkSession, args: Namespace) -> None:
    """Append the car listings in JSON files to a versioned table."""
    lines_df = json_lines(spark, args.input, args.max_files)
    table = VersionedTable(spark, args.table)
    if args.quarantine:
        query = cars.to_bronze_and_quarantine(
            lines_df,
            table,
            VersionedTable(spark, args.quarantine),
            _build_stream_run(args),
        )
    else:
        query = cars.to_table(lines_df, table, _build_stream_run(args))
    query.awaitTermination()


def _car_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the car listings in JSON files per window of arrival and situation."""
    lines_df = json_lines(spark, args.input, args.max_files)
    table = VersionedTable(spark, args.table)
    cars.to_window_counts(
        lines_df, table, _build_stream_run(args), args.window
    ).awaitTermination()


def _latest_cars(spark: SparkSession, args: Namespace) -> None:
    """Keep each car's latest listing, from Parquet files of numbered feed lines."""
    feed_df = parquet_files(spark, args.input, cars.FEED_SCHEMA, args.max_files)
    cars.to_latest_listings(
        feed_df,
        VersionedTable(spark, args.table, cars.ARRIVAL_DAY),
        _build_stream_run(args),
    ).awaitTermination()


def _silver_orders(spark: SparkSession, args: Namespace) -> None:
    """Clean the landed orders into a table that holds each revision once."""
    table = VersionedTable(spark, args.table, MONTH_KEY_COL)
    orders.stream_silver_orders(
        _read_landed_orders(spark, args), table, _build_stream_run(args)
    ).awaitTermination()


def _validated_orders(spark: SparkSession, args: Namespace) -> None:
    """Clean the landed orders into a table, and set aside those that break a rule."""
    tables = VersionedTable(spark, args.table, MONTH_KEY_COL), VersionedTable(
        spark, args.quarantine
    )
    orders.stream_validated_orders(
        _read_landed_orders(spark, args), *tables, _build_stream_run(args)
    ).awaitTermination()


def _current_orders(spark: SparkSession, args: Namespace) -> None:
    """Keep the highest revision of each landed order."""
    table = VersionedTable(spark, args.table, MONTH_KEY_COL)
    orders.stream_current_orders(
        _read_landed_orders(spark, args), table, _build_stream_run(args)
    ).awaitTermination()


def _country_sales(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily sales per country current from the landed orders."""
    dimension_dfs = map(
        Lake(spark, args.lake).silver.read, (catalog.TERRITORIES, catalog.COUNTRIES)
    )
    table = VersionedTable(spark, args.table)
    orders.stream_daily_country_sales(
        _read_landed_orders(spark, args), *dimension_dfs, table, _build_stream_run(args)
    ).awaitTermination()


def _read_landed_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    return landed_rows(
        Lake(spark, args.lake).landing.table(catalog.ORDERS), args.max_files
    )


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.until_caught_up else args.every)
