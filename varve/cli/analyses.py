"""Commands for querying the lake and building reports and models from the bronze layer."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.cli.common import Subparsers, add_command, add_group, moment
from varve.functions.columns import timestamp_literal
from varve.models import delays, demand
from varve.plans.analyses import ANALYSES
from varve.plans.lake import Lake
from varve.plans.sql_reports import run_sql_on_lake
from varve.sources import catalog
from varve.sources.extracts import ExtractFolder
from varve.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)


def add_commands(subparsers: Subparsers) -> None:
    """Add the ``sql``, ``report`` and ``model`` commands."""
    sql_parser = add_command(subparsers, "sql", _sql, lake=True, shows=True)
    sql_parser.add_argument(
        "text",
        help="a query over the tables by their folder names, such as silver_sales_store",
    )
    sql_parser.add_argument(
        "--append-to",
        help="a versioned table that gets the result instead of the screen",
    )

    report_parser = add_command(subparsers, "report", _build_reports, lake=True)
    report_parser.add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="name", help="any of %(choices)s"
    )
    report_parser.add_argument(
        "--extracts", help="a folder of Parquet extracts to read instead of bronze"
    )

    model_subparsers = add_group(subparsers, "model", "Fit or apply a model.")
    train_parser = add_command(
        model_subparsers, "train-delays", _train_delays, lake=True
    )
    train_parser.add_argument("--model", required=True, help="a new path for the model")
    train_parser.add_argument(
        "--before",
        type=moment,
        required=True,
        help="learn from the orders placed before then",
    )
    score_parser = add_command(
        model_subparsers, "score-delays", _score_delays, lake=True
    )
    score_parser.add_argument(
        "--model", required=True, help="the path of a saved model"
    )
    score_parser.add_argument(
        "--since",
        type=moment,
        required=True,
        help="score the orders placed from then on",
    )
    forecast_parser = add_command(
        model_subparsers, "forecast-demand", _forecast_demand, lake=True
    )
    forecast_parser.add_argument(
        "--first-month", required=True, help="the first month to forecast, as yyyy-MM"
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the tables of all layers."""
    result_df = run_sql_on_lake(Lake(spark, args.lake), args.text)
    if args.append_to:
        logger.info(
            "%d rows appended", VersionedTable(spark, args.append_to).append(result_df)
        )
    else:
        result_df.show(args.rows)


def _build_reports(spark: SparkSession, args: Namespace) -> None:
    """Build reports or checks from bronze, and store each as a gold table of its name."""
    lake = Lake(spark, args.lake)
    source = ExtractFolder(spark, args.extracts) if args.extracts else lake.bronze
    for name in args.names:
        _write_gold_table(lake, name, ANALYSES[name](source))


def _train_delays(spark: SparkSession, args: Namespace) -> None:
    """Learn which orders become delayed deliveries, and save the model."""
    labelled_df = delays.build_labelled_orders(
        Lake(spark, args.lake).bronze.read(catalog.ORDERS)
    )
    delays.train_delay_model(
        labelled_df.filter(F.col("orderdate") < timestamp_literal(args.before)),
        args.model,
    )


def _score_delays(spark: SparkSession, args: Namespace) -> None:
    """Store each new order's probability of a delay as gold_delay_probabilities."""
    lake = Lake(spark, args.lake)
    labelled_df = delays.build_labelled_orders(lake.bronze.read(catalog.ORDERS))
    new_orders_df = labelled_df.filter(
        F.col("orderdate") >= timestamp_literal(args.since)
    )
    scored_df = delays.score_orders(args.model, new_orders_df)
    _write_gold_table(
        lake,
        "delay_probabilities",
        scored_df.select("salesorderid", "is_delayed", "delay_probability"),
    )


def _forecast_demand(spark: SparkSession, args: Namespace) -> None:
    """Store each product's forecast for a quarter as gold_demand_forecast."""
    lake = Lake(spark, args.lake)
    _write_gold_table(
        lake,
        "demand_forecast",
        demand.forecast_demand(lake.bronze.read(catalog.ORDER_LINES), args.first_month),
    )


def _write_gold_table(lake: Lake, name: str, rows: DataFrame) -> None:
    rows_written = VersionedTable(lake.spark, lake.gold.path_of(name)).overwrite(
        rows, overwrite_schema=True
    )
    logger.info("gold %s: %d rows written", name, rows_written)
