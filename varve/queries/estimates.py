"""Approximate aggregations and ML models. Results are not exact, so tests check them against error bounds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.columns import timestamp_literal
from varve.models import delays, demand, segments
from varve.queries.common import FIRST_LOAD_TIME, create_temp_table
from varve.reports import estimates
from varve.sources import catalog
from varve.sources.extracts import ExtractFolder
from varve.storage import generate_work_path


def estimate_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers from stored sketches, per territory and month and overall."""
    sketch_table = create_temp_table(spark, "customer_sketches")
    sketch_table.append(
        estimates.build_customer_sketches(
            ExtractFolder(spark, data_dir).read(catalog.ORDERS)
        )
    )
    return estimates.active_customers(sketch_table.read())


def estimate_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per territory."""
    return estimates.order_value_quantiles(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS)
    )


def find_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of all order line rows."""
    return estimates.frequent_products(
        ExtractFolder(spark, data_dir).read(catalog.ORDER_LINES)
    )


def delay_probabilities(
    spark: SparkSession, data_dir: str, train_before: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Train the delay model on orders before ``train_before``, save it, and score the rest with the saved model."""
    labelled_df = delays.build_labelled_orders(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS)
    )
    is_training_row = F.col("orderdate") < timestamp_literal(train_before)
    model_path = generate_work_path(spark, "delay_model")
    delays.train_delay_model(labelled_df.filter(is_training_row), model_path)
    predictions_df = delays.score_orders(
        model_path, labelled_df.filter(~is_training_row)
    )
    return predictions_df.select("salesorderid", "is_delayed", "delay_probability")


def compute_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per purchasing customer and assign one of five segments."""
    return segments.segment_customers(
        segments.build_rfm_profiles(ExtractFolder(spark, data_dir).read(catalog.ORDERS))
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "2024-10"
) -> DataFrame:
    """Return forecast and actual units per product for the quarter starting at ``first_month``."""
    return demand.forecast_demand(
        ExtractFolder(spark, data_dir).read(catalog.ORDER_LINES), first_month
    )
