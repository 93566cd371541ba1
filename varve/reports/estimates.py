"""Sketches and summary aggregates that stay small regardless of the input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import month_of, coalesce_unknown_key
from varve.quality.profile import SKETCH_LOG_SIZE
from varve.reports.current import get_active_orders

ALL_MONTHS = "all"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order row count and a mergeable HyperLogLog sketch of customer IDs per territory and month.

    Append each load's sketches to one table; :func:`active_customers` merges them without rescanning the orders.
    """
    return orders.groupBy(
        coalesce_unknown_key("territoryid"), month_of("orderdate").alias("order_month")
    ).agg(
        F.count("*").alias("order_rows"),
        F.hll_sketch_agg("customerid", SKETCH_LOG_SIZE).alias("customers"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per territory, both by month and across all months."""
    period_sketches = sketches.withColumn(
        "order_month", F.explode(F.array("order_month", F.lit(ALL_MONTHS)))
    )
    return period_sketches.groupBy("territoryid", "order_month").agg(
        F.sum("order_rows").alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def order_value_quantiles(orders: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate p50, p90 and p99 of active order subtotals per territory, with about 0.1% rank error by default.

    Amounts are scaled by 10,000 to integers for the KLL sketch, so each estimate exactly matches an input subtotal.
    """
    sketch_expr = f"kll_sketch_agg_bigint(CAST(subtotal * 10000 AS BIGINT), {sketch_size}) AS sketch"
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {probability}D) * 0.0001 AS DECIMAL(18,4)) AS {name}"
        for name, probability in QUANTILES.items()
    ]
    return (
        get_active_orders(orders)
        .filter("subtotal IS NOT NULL")
        .groupBy(coalesce_unknown_key("territoryid"))
        .agg(F.count("*").alias("order_count"), F.expr(sketch_expr))
        .selectExpr("territoryid", "order_count", *quantile_exprs)
    )


def frequent_products(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the products that appear in at least a ``min_support`` fraction of all order line rows.

    Partial aggregation before the shuffle costs no more than a sketch would, so the counts are exact.
    """
    total_rows = F.lit(lines.count()).cast("bigint").alias("total_rows")
    counts = lines.groupBy("productid").agg(
        F.count("*").alias("approx_rows"), total_rows
    )
    return counts.filter(f"approx_rows >= {min_support}BD * total_rows")
