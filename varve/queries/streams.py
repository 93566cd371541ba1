"""Replay the extracts through the streaming jobs in arrival order. See :mod:`varve.streaming`.

Each job processes the rows available at the first load, stops, and restarts once the remaining rows have arrived.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varve.functions.columns import ARRIVAL_TIME_COL, CHANGE_TIME_COL, MONTH_KEY_COL
from varve.queries.common import (
    FIRST_LOAD_TIME,
    LIVE_ORDERS_SQL,
    MONTH_KEY_SQL,
    SECOND_LOAD_TIME,
    narrow_decimal_sql,
    create_temp_table,
    source_sql,
)
from varve.reports.current import exclude_cancelled
from varve.sources import catalog
from varve.sources.extracts import CAR_FEED, ExtractFolder, split_by_arrival
from varve.storage import generate_work_path
from varve.streaming import cars, orders
from varve.streaming.replay import replay_batches
from varve.streaming.runner import StreamRun


def _text_field_sql(name: str) -> str:
    """Return SQL that extracts a JSON field as a string.

    DuckDB parses fractional numbers as doubles, so they are read from the raw line to preserve their digits.
    """
    number_sql = (
        rf"""regexp_extract(json_line, '"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    )
    return f"CASE WHEN json_type(car, '$.{name}') = 'DOUBLE' THEN {number_sql} ELSE car ->> '$.{name}' END AS {name}"


LISTINGS_SQL = f"""(
    SELECT *, CASE WHEN json_type(car, '$.idcar') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(car ->> '$.idcar' AS INT) END AS idcar,
           {_text_field_sql("name")}, {_text_field_sql("price")}, {_text_field_sql("situation")}
    FROM (
        SELECT *, CASE WHEN json_valid(json_line) AND regexp_matches(json_line, '^\\s*[{{]') THEN json_line END AS car
        FROM car_feed WHERE trim(json_line, ' ') <> ''))"""


def quarantined_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined car feed records with their rejection reasons."""
    bronze = create_temp_table(spark, "bronze_cars")
    quarantine = create_temp_table(spark, "quarantined_cars")
    feed = ExtractFolder(spark, data_dir).read(CAR_FEED)
    _replay_by_arrival(
        feed,
        lambda stream, run: cars.to_bronze_and_quarantine(
            stream, bronze, quarantine, run
        ),
    )
    return quarantine.read().select("line_id", "file_name", "json_line", "reason")


QUARANTINED_CARS_SQL = f"""
    SELECT line_id, file_name, json_line,
           CASE WHEN car IS NULL THEN 'malformed'
                WHEN coalesce(json_type(car, '$.idcar'), 'NULL') = 'NULL' THEN 'missing_id'
                ELSE 'bad_id' END AS reason
    FROM {LISTINGS_SQL}
    WHERE idcar IS NULL"""


def latest_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing and the feed record count for each car."""
    feed = ExtractFolder(spark, data_dir).read(CAR_FEED)
    table = create_temp_table(spark, "latest_cars", "arrival_day")
    _replay_by_arrival(
        feed, lambda stream, run: cars.to_latest_listings(stream, table, run)
    )
    return table.read().select(*cars.LISTING_SCHEMA, ARRIVAL_TIME_COL, "line_count")


LATEST_CARS_SQL = f"""
    SELECT idcar, name,
           CASE WHEN regexp_full_match(price, '[0-9]{{1,10}}([.][0-9]{{1,2}})?')
                THEN CAST(price AS DECIMAL(12,2)) END AS price,
           situation, arrived_at, count(*) OVER (PARTITION BY idcar) AS line_count
    FROM {LISTINGS_SQL}
    WHERE idcar IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idcar ORDER BY arrived_at DESC, line_id DESC) = 1"""


def count_car_listings_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car listings by six-hour tumbling window and ``situation``."""
    feed = ExtractFolder(spark, data_dir).read(CAR_FEED)
    table = create_temp_table(spark, "car_counts")
    _replay_by_arrival(
        feed, lambda stream, run: cars.to_window_counts(stream, table, run)
    )
    return table.read()


CAR_WINDOW_COUNTS_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) AS window_start,
           coalesce(nullif(lower(trim(situation, ' ')), ''), 'unknown') AS situation, count(*) AS line_count
    FROM {LISTINGS_SQL}
    WHERE idcar IS NOT NULL
    GROUP BY ALL"""


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate order revisions, regardless of how late they or their duplicates arrive."""
    silver = create_temp_table(spark, "silver_orders", MONTH_KEY_COL)
    orders_df = ExtractFolder(spark, data_dir).read(catalog.ORDERS)
    _replay_by_arrival(
        orders_df, lambda stream, run: orders.stream_silver_orders(stream, silver, run)
    )
    key_cols = (
        "salesorderid",
        "revisionnumber",
        "customerid",
        "salespersonid",
        "creditcardid",
    )
    return silver.read().select(*key_cols, "subtotal", CHANGE_TIME_COL, MONTH_KEY_COL)


SILVER_ORDERS_SQL = f"""
    SELECT DISTINCT salesorderid, revisionnumber, customerid, coalesce(salespersonid, -1) AS salespersonid,
           coalesce(creditcardid, -1) AS creditcardid, {narrow_decimal_sql("subtotal")} AS subtotal,
           modifieddate, {MONTH_KEY_SQL}
    FROM sales_salesorderheader"""


def stream_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order revisions and return the highest revision of each order, excluding cancelled orders."""
    columns = (
        "salesorderid",
        "revisionnumber",
        "status",
        "territoryid",
        "subtotal",
        CHANGE_TIME_COL,
    )
    table = create_temp_table(spark, "current_orders", MONTH_KEY_COL)
    orders_df = (
        ExtractFolder(spark, data_dir)
        .read(catalog.ORDERS)
        .select(*columns, ARRIVAL_TIME_COL)
    )
    _replay_by_arrival(
        orders_df,
        lambda stream, run: orders.stream_current_orders(stream, table, run),
        SECOND_LOAD_TIME,
    )
    return exclude_cancelled(table.read()).select(*columns)


LIVE_ORDER_TABLE_SQL = f"""
    SELECT salesorderid, revisionnumber, status, territoryid, subtotal, modifieddate FROM {LIVE_ORDERS_SQL}"""


def compute_daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of sales per country and day, including late-arriving rows."""
    extracts = ExtractFolder(spark, data_dir)
    gold = create_temp_table(spark, "gold_daily_country_sales")
    territories = extracts.read(catalog.TERRITORIES)
    countries = extracts.read(catalog.COUNTRIES)
    orders_df = extracts.read(catalog.ORDERS).select(
        "territoryid", "subtotal", CHANGE_TIME_COL, ARRIVAL_TIME_COL
    )
    _replay_by_arrival(
        orders_df,
        lambda stream, run: orders.stream_daily_country_sales(
            stream, territories, countries, gold, run
        ),
    )
    return gold.read().drop("exact_sales")


DAILY_COUNTRY_SALES_SQL = f"""
    SELECT upper(nation.name) AS country, CAST(sale.modifieddate AS DATE) AS modified_day, count(*) AS sales_quantity,
           CAST(round(sum({narrow_decimal_sql("subtotal")})) AS DECIMAL(19,0)) AS total_sales
    FROM sales_salesorderheader sale
    JOIN {source_sql(catalog.TERRITORIES)} territory USING (territoryid)
    JOIN {source_sql(catalog.COUNTRIES)} nation USING (countryregioncode)
    GROUP BY ALL"""


def _replay_by_arrival(
    rows: DataFrame,
    job: Callable[[DataFrame, StreamRun], StreamingQuery],
    *later_cutoffs: datetime,
) -> None:
    replay_batches(
        split_by_arrival(rows, FIRST_LOAD_TIME, *later_cutoffs),
        generate_work_path(rows.sparkSession, "stream"),
        job,
    )
