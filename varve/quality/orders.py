"""Consistency checks across orders, order lines and special offers. Each function takes raw source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.sales import line_amount
from varve.operators.joins import lookup_join, weighted_join, weighted_sum
from varve.reports.current import get_current_lines, get_current_orders


def unreconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, or a subtotal that is null or more than a cent off the line total."""
    headers_df = get_current_orders(orders).selectExpr(
        "salesorderid", "subtotal", "true AS has_header"
    )
    line_totals_df = (
        get_current_lines(lines)
        .groupBy("salesorderid")
        .agg(
            F.count("*").alias("line_count"), F.sum(line_amount()).alias("lines_total")
        )
    )
    problem_sql = """
        CASE WHEN has_header IS NULL THEN 'no_header'
             WHEN line_count IS NULL THEN 'no_lines'
             WHEN subtotal IS NULL OR abs(subtotal - lines_total) > 0.01 THEN 'mismatch'
        END"""
    return (
        headers_df.join(line_totals_df, "salesorderid", "full")
        .selectExpr(
            "salesorderid",
            f"{problem_sql} AS problem",
            "subtotal",
            "coalesce(line_count, 0) AS line_count",
            "CAST(coalesce(lines_total, 0) AS DECIMAL(28,4)) AS lines_total",
        )
        .filter("problem IS NOT NULL")
    )


def offer_breaches(
    orders: DataFrame, lines: DataFrame, offers: DataFrame, offer_products: DataFrame
) -> DataFrame:
    """Count each offer's current order lines and those that violate its product, date or quantity limits.

    A maximum quantity of zero or null means no limit. Comparisons with null do not count as violations.
    """
    order_dates_df = get_current_orders(orders).select("salesorderid", "orderdate")
    offer_product_keys = ["specialofferid", "productid"]
    enriched_df = lookup_join(
        get_current_lines(lines), order_dates_df, "salesorderid", how="inner"
    )
    enriched_df = lookup_join(
        enriched_df,
        offer_products.selectExpr(*offer_product_keys, "true AS is_listed").distinct(),
        offer_product_keys,
    )
    enriched_df = weighted_join(
        enriched_df,
        offers,
        "specialofferid",
        "startdate",
        "enddate",
        "minqty",
        "maxqty",
    )
    count_conditions = {
        "line_count": "true",
        "unlisted_lines": "is_listed IS NULL",
        "off_date_lines": "orderdate < startdate OR orderdate > enddate",
        "off_quantity_lines": "orderqty < minqty OR orderqty > nullif(maxqty, 0)",
    }
    return enriched_df.groupBy("specialofferid").agg(
        *[
            weighted_sum(f"IF({condition}, 1, 0)").alias(name)
            for name, condition in count_conditions.items()
        ]
    )
