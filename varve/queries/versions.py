"""Time travel, commit history, schema evolution and table maintenance. See :mod:`varve.tables`."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.columns import (
    CHANGE_TIME_COL,
    LOAD_TIME_COL,
    MONTH_KEY_COL,
    coalesce_unknown_key,
    with_load_metadata,
    with_month_key,
)
from varve.plans.repairs import backfill_months, load_with_lookback
from varve.queries.common import (
    CHANGE_FEED_ON,
    FIRST_LOAD_TIME,
    FIRST_LOAD_SQL,
    IN_FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    LAST_LOAD_SQL,
    LINE_TOTALS_SQL,
    MONTH_KEY_SQL,
    SECOND_LOAD_TIME,
    aggregate_line_totals,
    create_temp_table,
    read_price_batches,
)
from varve.reports.current import LINE_KEY, ORDER_KEY, ORDER_REVISION
from varve.sources import catalog
from varve.sources.extracts import PRICE_LIST, ExtractFolder, split_by_arrival
from varve.tables import inspection
from varve.tables.change_feed import ChangeFeedDisabledError
from varve.tables.commits import CHANGE_FEED_PROPERTY
from varve.tables.compaction import TARGET_FILE_BYTES, compact
from varve.tables.versioned import VersionedTable

PRICE_SCHEMA = "entry_id bigint, product_name string, price int, department string"


def append_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the price list to a new table twice. Appends do not deduplicate, so every entry appears twice."""
    prices = (
        ExtractFolder(spark, data_dir)
        .read(PRICE_LIST)
        .to(StructType.fromDDL(PRICE_SCHEMA))
    )
    table = create_temp_table(spark, "prices")
    table.append(prices)
    table.append(prices)
    return VersionedTable(spark, table.path).read()


APPEND_TWICE_SQL = """
    SELECT entry_id, product_name, price, department
    FROM (SELECT * FROM price_list UNION ALL SELECT * FROM price_list)"""


def time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every version of a price table after two appends, an overwrite and another append."""
    return _read_all_versions(_build_versioned_price_table(spark, data_dir)).select(
        "version", "entry_id", "product_name", "price"
    )


TIME_TRAVEL_SQL = """
    SELECT CAST(unnest(CASE batch_no WHEN 0 THEN [0, 1] WHEN 1 THEN [1] WHEN 2 THEN [2, 3] ELSE [3] END) AS BIGINT)
               AS version,
           entry_id, product_name, price
    FROM price_list"""


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of the :func:`time_travel` price table after restoring version 0."""
    table = _build_versioned_price_table(spark, data_dir)
    table.restore(0)
    return inspection.describe_history(VersionedTable(spark, table.path)).drop(
        "operation"
    )


def rollback(
    spark: SparkSession, data_dir: str, first_load_time: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Roll back the second load of an order table and return row counts and subtotal sums per version and month."""
    table = _load_sequentially(spark, data_dir, catalog.ORDERS, first_load_time)
    table.restore(0)
    return (
        _read_all_versions(table)
        .groupBy("version", MONTH_KEY_COL)
        .agg(F.count("*").alias("row_count"), F.sum("subtotal").alias("subtotal_sum"))
    )


ROLLBACK_SQL = f"""
    SELECT CAST(version AS BIGINT) AS version, {MONTH_KEY_SQL}, count(*) AS row_count,
           CAST(sum(subtotal) AS DECIMAL(28,4)) AS subtotal_sum
    FROM (
        SELECT *, unnest(CASE WHEN {IN_FIRST_LOAD_SQL} THEN [0, 1, 2] ELSE [1] END) AS version
        FROM sales_salesorderheader)
    GROUP BY ALL"""


def detail_properties(
    spark: SparkSession, data_dir: str, first_load_time: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Return the properties a customer table was created with, along with its details after a later append.

    Raises :class:`ChangeFeedDisabledError` if the table's change feed property is not enabled.
    """
    customers = with_month_key(ExtractFolder(spark, data_dir).read(catalog.CUSTOMERS))
    first_batch, second_batch = split_by_arrival(customers, first_load_time)
    table = create_temp_table(
        spark, catalog.CUSTOMERS, MONTH_KEY_COL, **CHANGE_FEED_ON, layer="bronze"
    )
    table.append(first_batch)
    VersionedTable(spark, table.path).append(second_batch)
    if inspection.property_value(table, CHANGE_FEED_PROPERTY) != "true":
        raise ChangeFeedDisabledError(f"{table.path} does not record its changes")
    return inspection.properties(table).select(
        "property_key",
        "property_value",
        "version",
        "partition_column",
        "row_count",
        "size_bytes",
    )


def append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append price updates with a new ``department`` column, merging it into the table schema."""
    first_batch, updates = read_price_batches(spark, data_dir, 0)
    table = create_temp_table(spark, "prices")
    table.append(first_batch.select("entry_id", "product_name", "price"))
    table.append(updates.drop("batch_no"), merge_schema=True)
    return table.read()


APPEND_NEW_COLUMN_SQL = """
    SELECT entry_id, product_name, price, CASE WHEN batch_no <> 0 THEN department END AS department
    FROM price_list"""


def replace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of an orders-per-territory report with freight per month and ship method."""
    orders = with_month_key(ExtractFolder(spark, data_dir).read(catalog.ORDERS))
    table = create_temp_table(spark, "gold_orders")
    table.overwrite(orders.groupBy("territoryid").agg(F.count("*").alias("order_rows")))
    freight = orders.groupBy(MONTH_KEY_COL, coalesce_unknown_key("shipmethodid")).agg(
        F.count("*").alias("quantity"), F.sum("freight").alias("freight_sum")
    )
    table.overwrite(freight, overwrite_schema=True)
    return table.read()


REPLACE_REPORT_SQL = f"""
    SELECT {MONTH_KEY_SQL}, coalesce(shipmethodid, -1) AS shipmethodid, count(*) AS quantity,
           CAST(sum(freight) AS DECIMAL(28,4)) AS freight_sum
    FROM sales_salesorderheader
    GROUP BY ALL"""


def compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an order line table after three appends and return the totals and file counts per month."""
    table = _load_sequentially(
        spark, data_dir, catalog.ORDER_LINES, FIRST_LOAD_TIME, SECOND_LOAD_TIME
    )
    files_before = inspection.describe_partitions(table).selectExpr(
        f"partition AS {MONTH_KEY_COL}", "file_count AS files_before"
    )
    compact(table, target_bytes, LINE_KEY)
    files_after = inspection.describe_partitions(table).selectExpr(
        f"partition AS {MONTH_KEY_COL}", "file_count AS files_after"
    )
    return (
        aggregate_line_totals(table.read(), MONTH_KEY_COL)
        .join(files_before, MONTH_KEY_COL)
        .join(files_after, MONTH_KEY_COL)
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    start_month: str = "2024-08",
    end_month: str = "2024-10",
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Backfill order lines for an inclusive month range and return each month's row count, units and load time."""
    extracts = ExtractFolder(spark, data_dir)
    table = create_temp_table(spark, f"silver_{catalog.ORDER_LINES}", MONTH_KEY_COL)
    table.append(
        with_load_metadata(
            extracts.as_of(FIRST_LOAD_TIME).read(catalog.ORDER_LINES), FIRST_LOAD_TIME
        )
    )
    backfill_months(
        table, extracts.read(catalog.ORDER_LINES), start_month, end_month, load_time
    )
    return aggregate_line_totals(table.read(), MONTH_KEY_COL, LOAD_TIME_COL).select(
        MONTH_KEY_COL, "line_rows", "units", LOAD_TIME_COL
    )


BACKFILL_SQL = f"""
    SELECT month_key, {LINE_TOTALS_SQL},
           CASE WHEN reloaded THEN {LAST_LOAD_SQL} ELSE {FIRST_LOAD_SQL} END AS last_update
    FROM (SELECT *, {MONTH_KEY_SQL}, month_key BETWEEN '2024-08' AND '2024-10' AS reloaded FROM sales_salesorderdetail)
    WHERE reloaded OR {IN_FIRST_LOAD_SQL}
    GROUP BY ALL"""


def lookback_load(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(days=30),
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Load order revisions incrementally, including late arrivals within the ``lookback`` window."""
    extracts = ExtractFolder(spark, data_dir)
    key_cols = [*ORDER_KEY, *ORDER_REVISION]
    columns = [*key_cols, "subtotal", CHANGE_TIME_COL]
    table = create_temp_table(spark, "order_revisions", MONTH_KEY_COL)
    for source, batch_time in (
        (extracts.as_of(FIRST_LOAD_TIME), FIRST_LOAD_TIME),
        (extracts, load_time),
    ):
        load_with_lookback(
            table,
            source.read(catalog.ORDERS).select(columns),
            key_cols,
            lookback,
            batch_time,
        )
    return table.read().select(*columns, LOAD_TIME_COL)


LOOKBACK_LOAD_SQL = f"""
    SELECT salesorderid, revisionnumber, subtotal, modifieddate,
           CASE WHEN bool_or{IN_FIRST_LOAD_SQL} THEN {FIRST_LOAD_SQL} ELSE {LAST_LOAD_SQL} END AS last_update
    FROM (SELECT *, max(modifieddate) FILTER {IN_FIRST_LOAD_SQL} OVER () AS watermark FROM sales_salesorderheader)
    WHERE {IN_FIRST_LOAD_SQL} OR watermark IS NULL OR modifieddate > watermark - INTERVAL 30 DAY
    GROUP BY salesorderid, revisionnumber, subtotal, modifieddate"""


def _build_versioned_price_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    first_batch, second_batch, third_batch, last_batch = read_price_batches(
        spark, data_dir, 0, 1, 2
    )
    table = create_temp_table(spark, "prices")
    table.append(first_batch)
    table.append(second_batch)
    table.overwrite(third_batch)
    table.append(last_batch)
    return table


def _load_sequentially(
    spark: SparkSession, data_dir: str, name: str, *load_times: datetime
) -> VersionedTable:
    table = create_temp_table(spark, name, MONTH_KEY_COL)
    for batch in split_by_arrival(
        with_month_key(ExtractFolder(spark, data_dir).read(name)), *load_times
    ):
        table.append(batch)
    return table


def _read_all_versions(table: VersionedTable) -> DataFrame:
    versions = range(table.snapshot().version + 1)
    return reduce(
        DataFrame.union,
        (
            table.read(version).selectExpr(f"{version}L AS version", "*")
            for version in versions
        ),
    )
