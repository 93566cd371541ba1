"""Derive the current state of tables that arrive as append-only revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import (
    CHANGE_TIME_COL,
    OPEN_END_DATE,
    coalesce_unknown_key,
    timestamp_literal,
)
from varve.functions.sales import CANCELLED_STATUS
from varve.operators.latest import latest_per_key
from varve.operators.periods import build_validity_periods

ORDER_KEY = ["salesorderid"]
ORDER_REVISION = ["revisionnumber"]
LINE_KEY = ["salesorderdetailid"]


def get_current_orders(orders: DataFrame) -> DataFrame:
    """Return the highest revision of each order."""
    return latest_per_key(orders, ORDER_KEY, ORDER_REVISION)


def exclude_cancelled(current_orders: DataFrame) -> DataFrame:
    """Return the current orders that are not cancelled."""
    return current_orders.filter(f"status != {CANCELLED_STATUS}")


def get_active_orders(orders: DataFrame) -> DataFrame:
    """Return the highest revision of each order, excluding orders cancelled in that revision."""
    return exclude_cancelled(get_current_orders(orders))


def get_current_lines(lines: DataFrame) -> DataFrame:
    """Return the latest version of each order line."""
    return latest_per_key(lines, LINE_KEY, [CHANGE_TIME_COL])


def current_lines_with_counts(lines: DataFrame) -> DataFrame:
    """Return the latest version of each order line, with counts of its versions and dropped rows."""
    versions = latest_per_key(
        lines,
        [*LINE_KEY, CHANGE_TIME_COL],
        [CHANGE_TIME_COL],
        F.expr("count(*) AS copies"),
    )
    count_exprs = F.expr("count(*) AS version_count"), F.expr(
        "sum(copies) - 1 AS rows_dropped"
    )
    return latest_per_key(versions, LINE_KEY, [CHANGE_TIME_COL], *count_exprs).select(
        *lines.columns, "version_count", "rows_dropped"
    )


def customer_periods(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each customer's person, store and territory."""
    tracked_cols = ["personid", "storeid", "territoryid"]
    versions = customers.select(
        "customerid",
        CHANGE_TIME_COL,
        coalesce_unknown_key("personid"),
        coalesce_unknown_key("storeid"),
        "territoryid",
    )
    return build_validity_periods(
        versions, "customerid", CHANGE_TIME_COL, tracked_cols
    ).select(
        "customerid",
        "valid_from",
        F.coalesce("valid_to", timestamp_literal(OPEN_END_DATE)).alias("valid_to"),
        *tracked_cols,
        F.col("valid_to").isNull().alias("is_current"),
    )
