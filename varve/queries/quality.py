"""Data quality checks for the sales data and the results of incremental loads. See :mod:`varve.quality`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import CHANGE_TIME_COL, MONTH_KEY_COL
from varve.operators.watermarks import filter_changed_after
from varve.plans.gold import sales_per_stored_card_type
from varve.plans.loads import Load, LoadMode
from varve.plans.silver import CleanedSource
from varve.quality import anomalies, keys, lateness, orders, profile, validation
from varve.queries.common import (
    CURRENT_LINES_SQL,
    CURRENT_ORDERS_SQL,
    FIRST_LOAD_TIME,
    FIRST_LOAD_SQL,
    IN_FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    MONTH_KEY_SQL,
    NO_WATERMARK_SQL,
    create_temp_lake,
    create_temp_table,
    source_sql,
    union_sql,
)
from varve.reports.current import ORDER_KEY, ORDER_REVISION
from varve.sources import catalog
from varve.sources.extracts import ExtractFolder


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per table and Sunday run. Rows modified at or before the watermark are never loaded."""
    return lateness.missed_by_weekly_runs(_read_versioned_sources(spark, data_dir))


_ARRIVALS_SQL = union_sql(
    f"SELECT '{name}' AS table_name, modifieddate, arrived_at FROM {name}"
    for name in catalog.VERSION_KEYS
)

LATE_ROWS_MISSED_SQL = f"""
    WITH arrivals AS (
        SELECT table_name, modifieddate,
               CAST(CAST(arrived_at AS DATE) + CAST(7 - dayofweek(arrived_at) AS INT) AS TIMESTAMP) AS run_at
        FROM ({_ARRIVALS_SQL})),
    runs AS (
        SELECT table_name, run_at, max(max(modifieddate)) OVER (
                   PARTITION BY table_name ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS watermark
        FROM arrivals GROUP BY table_name, run_at)
    SELECT table_name, run_at, watermark, count(*) AS rows_arrived,
           count(*) FILTER (modifieddate <= watermark) AS rows_missed
    FROM arrivals JOIN runs USING (table_name, run_at)
    GROUP BY ALL"""


def compute_card_report_drift(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Run a full and then an incremental load of the card report, and return the rows that differ from a rebuild."""

    def build_report(source: ExtractFolder) -> DataFrame:
        return sales_per_stored_card_type(
            *map(CleanedSource(source).read, (catalog.ORDERS, catalog.CARDS))
        )

    extracts = ExtractFolder(spark, data_dir)
    table = create_temp_table(spark, "gold_card_sales")
    rebuilt_df = build_report(extracts)
    table.append(build_report(extracts.as_of(first_load)))
    table.append(filter_changed_after(rebuilt_df, table.watermark()))
    return lateness.compute_report_drift(
        table.read(), rebuilt_df, ["cardtype", CHANGE_TIME_COL], "sales_quantity"
    )


CARD_REPORT_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT cardtype, sale.modifieddate, count(*) AS rebuilt_quantity,
               count(*) FILTER (greatest(sale.arrived_at, card.arrived_at) < {FIRST_LOAD_SQL}) AS stored_quantity
        FROM sales_salesorderheader sale
        JOIN sales_creditcard card ON card.creditcardid = coalesce(sale.creditcardid, -1)
        GROUP BY ALL)
    SELECT cardtype, modifieddate, stored_quantity, rebuilt_quantity
    FROM counts
    WHERE stored_quantity <> rebuilt_quantity
      AND modifieddate <= (SELECT max(modifieddate) FROM counts WHERE stored_quantity > 0)"""


def reconcile_order_layer(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Run a full and then an incremental load of orders, and reconcile bronze against the source by month."""
    extracts = ExtractFolder(spark, data_dir)
    bronze = create_temp_lake(spark).bronze
    Load(LoadMode.FULL, first_load).fill(
        bronze, extracts.as_of(first_load), [catalog.ORDERS]
    ).raise_on_problems()
    Load(LoadMode.INCREMENTAL, LAST_LOAD_TIME).fill(
        bronze, extracts, [catalog.ORDERS]
    ).raise_on_problems()
    return lateness.reconcile_months(
        extracts.read(catalog.ORDERS),
        bronze.read(catalog.ORDERS),
        [*ORDER_KEY, *ORDER_REVISION],
        "subtotal",
    )


LAYER_RECONCILIATION_SQL = f"""
    SELECT {MONTH_KEY_SQL}, count(*) AS source_rows, count(*) FILTER (loaded) AS layer_rows,
           CAST(coalesce(sum(subtotal) FILTER (NOT loaded), 0) AS DECIMAL(28,4)) AS missing_subtotal,
           bool_and(loaded) AS in_sync
    FROM (
        SELECT *, {IN_FIRST_LOAD_SQL}
               OR modifieddate > coalesce(max(modifieddate) FILTER {IN_FIRST_LOAD_SQL} OVER (), {NO_WATERMARK_SQL})
               AS loaded
        FROM sales_salesorderheader)
    GROUP BY ALL"""


def validate_orders(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Load valid orders into silver and quarantine invalid ones. Return the failure reasons per order revision."""
    silver = create_temp_table(spark, "silver_orders", MONTH_KEY_COL)
    quarantine = create_temp_table(spark, "quarantined_orders")
    validation.load_validated_orders(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS),
        silver,
        quarantine,
        load_time,
    )
    return validation.summarize_quarantined_orders(quarantine.read())


ORDER_VALIDATION_SQL = """
    SELECT salesorderid, revisionnumber, reason, count(*) AS row_count
    FROM (
        SELECT salesorderid, revisionnumber, unnest([
            CASE WHEN greatest(abs(subtotal), abs(taxamt), abs(freight), abs(totaldue)) >= 99999999.995
                 THEN 'amount_too_wide' END,
            CASE WHEN subtotal IS NULL THEN 'subtotal_missing' END,
            CASE WHEN abs(CAST(totaldue AS DECIMAL(28,4)) - subtotal - taxamt - freight) > 0.01
                 THEN 'total_mismatch' END,
            CASE WHEN duedate < orderdate THEN 'due_before_order' END,
            CASE WHEN shipdate < orderdate THEN 'ship_before_order' END]) AS reason
        FROM sales_salesorderheader)
    WHERE reason IS NOT NULL
    GROUP BY ALL"""


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows dropped or fanned out by each join in the gold reports."""
    return keys.join_losses(ExtractFolder(spark, data_dir))


JOIN_LOSSES_SQL = union_sql(f"""
    SELECT '{fk.column}' AS link, count(*) AS fact_rows, count(*) FILTER ({fk.column} IS NULL) AS null_rows,
           count({fk.column}) FILTER (matches IS NULL) AS orphan_rows,
           count(*) FILTER (matches > 1) AS multiplied_rows, CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows
    FROM {fk.facts}
    LEFT JOIN (SELECT {fk.key} AS id, count(*) AS matches FROM {source_sql(fk.target)} GROUP BY ALL)
      ON id = {fk.column}""" for fk in keys.GOLD_FOREIGN_KEYS)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and superseded versions in each versioned source table."""
    return keys.piled_up_versions(ExtractFolder(spark, data_dir))


REPEATED_KEYS_SQL = union_sql(
    f"""
    SELECT '{name}' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(versions), 0) AS BIGINT) AS distinct_rows, count(*) AS distinct_keys,
           count(*) FILTER (versions > 1) AS keys_with_versions, coalesce(max(copies), 0) AS max_rows_per_key
    FROM (SELECT count(*) AS copies, count(DISTINCT whole_row) AS versions FROM {name} whole_row GROUP BY {key})"""
    for name, (key, _) in catalog.VERSION_KEYS.items()
)


def unreconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no header, no lines, or a subtotal that does not match the sum of their lines."""
    extracts = ExtractFolder(spark, data_dir)
    return orders.unreconciled_orders(
        extracts.read(catalog.ORDERS), extracts.read(catalog.ORDER_LINES)
    )


UNRECONCILED_ORDERS_SQL = f"""
    SELECT salesorderid,
           CASE WHEN revisionnumber IS NULL THEN 'no_header'
                WHEN counted IS NULL THEN 'no_lines'
                ELSE 'mismatch' END AS problem,
           subtotal, coalesce(counted, 0) AS line_count, CAST(coalesce(amount, 0) AS DECIMAL(28,4)) AS lines_total
    FROM {CURRENT_ORDERS_SQL}
    FULL JOIN (
        SELECT salesorderid, count(*) AS counted,
               sum(round(CAST(coalesce(unitprice, 0) AS DECIMAL(38,4)) * coalesce(orderqty, 0)
                         * (1 - coalesce(unitpricediscount, 0)), 4)) AS amount
        FROM {CURRENT_LINES_SQL} GROUP BY salesorderid
    ) USING (salesorderid)
    WHERE coalesce(abs(subtotal - amount) > 0.01, true)"""


def offer_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines that violate each special offer's product, date or quantity constraints."""
    table_names = (
        catalog.ORDERS,
        catalog.ORDER_LINES,
        catalog.OFFERS,
        catalog.OFFER_PRODUCTS,
    )
    return orders.offer_breaches(*map(ExtractFolder(spark, data_dir).read, table_names))


OFFER_BREACHES_SQL = f"""
    SELECT specialofferid, count(*) AS line_count, count(*) FILTER (listing.arrived_at IS NULL) AS unlisted_lines,
           count(*) FILTER (orderdate < startdate OR orderdate > enddate) AS off_date_lines,
           count(*) FILTER (orderqty < minqty OR (maxqty <> 0 AND orderqty > maxqty)) AS off_quantity_lines
    FROM {CURRENT_LINES_SQL}
    JOIN {CURRENT_ORDERS_SQL} USING (salesorderid)
    JOIN {source_sql(catalog.OFFERS)} USING (specialofferid)
    LEFT JOIN sales_specialofferproduct listing USING (specialofferid, productid)
    GROUP BY ALL"""


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and value ranges for every column of the orders table."""
    return profile.profile_columns(ExtractFolder(spark, data_dir).read(catalog.ORDERS))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's daily loads, flagging anomalies in volume, lateness or null rates."""
    return anomalies.load_anomalies(_read_versioned_sources(spark, data_dir))


def _read_versioned_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    extracts = ExtractFolder(spark, data_dir)
    return {name: extracts.read(name) for name in catalog.VERSION_KEYS}
