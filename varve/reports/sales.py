"""Sales by country, customer, salesperson and status. Each function takes raw order rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.columns import (
    OPEN_END_DATE,
    UNKNOWN_KEY,
    round_to_cents,
    month_of,
    coalesce_unknown_key,
    timestamp_literal,
)
from varve.functions.sales import SALES_TOTAL_TYPE, total_sales
from varve.operators.joins import weighted_sum
from varve.plans.gold import with_country
from varve.reports.current import get_current_orders, get_active_orders
from varve.tables.change_feed import maintain_totals
from varve.tables.versioned import VersionedTable


def monthly_country_rollup(
    orders: DataFrame, territories: DataFrame, countries: DataFrame
) -> DataFrame:
    """Roll up active order counts and sales by country and month, by country, and overall; ``grain`` is the level."""
    monthly_totals = _aggregate_order_totals(
        get_active_orders(orders),
        "territoryid",
        month_of("orderdate").alias("order_month"),
    )
    return (
        with_country(monthly_totals, territories, countries)
        .withColumn("country", F.upper("name"))
        .rollup("country", "order_month")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END"
            ).alias("grain"),
            weighted_sum("order_count").alias("order_count"),
            weighted_sum("total_sales").cast(SALES_TOTAL_TYPE).alias("total_sales"),
        )
        .select("grain", "country", "order_month", "order_count", "total_sales")
    )


def top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers per territory and year by active order value. Ties are broken by lowest id.

    Spark limits each task's rows to ``top_n`` per group before the ranking shuffle.
    """
    yearly_totals = _aggregate_order_totals(
        get_active_orders(orders),
        coalesce_unknown_key("territoryid"),
        F.year("orderdate").alias("order_year"),
        "customerid",
    )
    rank_window = Window.partitionBy("territoryid", "order_year").orderBy(
        F.desc("total_sales"), "customerid"
    )
    return (
        yearly_totals.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "territoryid",
            "order_year",
            "sales_rank",
            "customerid",
            "order_count",
            "total_sales",
        )
    )


def sales_by_assigned_territory(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate active orders by month, salesperson and the territory they were assigned to on the order date.

    Overlapping assignments are resolved by latest start date, then lowest territory id. Sales outside
    any assignment are attributed to the unknown territory.
    """
    salesperson_orders = get_active_orders(orders).filter("salespersonid IS NOT NULL")
    sales = _aggregate_order_totals(salesperson_orders, "salespersonid", "orderdate")
    effective_end = F.coalesce("enddate", timestamp_literal(OPEN_END_DATE)).alias(
        "until"
    )
    periods = assignments.select(
        "businessentityid", "territoryid", "startdate", effective_end
    )
    join_condition = F.expr(
        "salespersonid <=> businessentityid AND orderdate BETWEEN startdate AND until"
    )
    # Bitwise NOT reverses the id order so that max_by picks the lowest id; nulls still sort below all ids.
    assigned_territory = F.expr("max_by(territoryid, struct(startdate, ~territoryid))")
    attributed_sales = (
        sales.join(periods, join_condition, "left")
        .groupBy(*sales.columns)
        .agg(
            F.coalesce(assigned_territory, F.lit(UNKNOWN_KEY)).alias(
                "assigned_territoryid"
            )
        )
    )
    return attributed_sales.groupBy(
        "salespersonid",
        "assigned_territoryid",
        month_of("orderdate").alias("order_month"),
    ).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_sales").cast(SALES_TOTAL_TYPE).alias("total_sales"),
    )


def orders_by_status(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Count current orders per status, with ``status_name`` from ``labels``. Unused labels get a count of zero."""
    counts = (
        get_current_orders(orders)
        .groupBy("status")
        .agg(F.count("*").alias("order_count"))
    )
    return labels.join(counts, "status", "full").fillna(0, "order_count")


def refresh_monthly_territory_sales(
    orders: VersionedTable, report: VersionedTable
) -> None:
    """Incrementally refresh a stored report of order counts and sales per territory and month.

    Only the order table's change feed is read, so the cost scales with the changes rather than the table size.
    """

    def compute_deltas(changes: DataFrame) -> DataFrame:
        return changes.select(
            coalesce_unknown_key("territoryid"),
            month_of("orderdate").alias("order_month"),
            F.col("sign").cast("bigint").alias("order_count"),
            (F.col("sign") * F.coalesce(round_to_cents("subtotal"), F.lit(0)))
            .cast(SALES_TOTAL_TYPE)
            .alias("total_sales"),
        )

    maintain_totals(
        orders, report, compute_deltas, ["territoryid", "order_month"], "order_count"
    )


def _aggregate_order_totals(orders: DataFrame, *keys: str | Column) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"), total_sales().alias("total_sales")
    )
