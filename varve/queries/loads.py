"""Full and incremental loads per layer, plus the weekly run, each on a new lake. See :mod:`varve.plans.loads`.

Each job first seeds its upstream layer directly from the extracts. Incremental jobs start from a
full load of the rows that had arrived by ``first_load``.
"""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL, LOAD_TIME_COL, MONTH_KEY_COL
from varve.plans.gold import GOLD_INPUTS, GOLD_REPORTS
from varve.plans.lake import Layer
from varve.plans.loads import Load, LoadMode
from varve.plans.outcomes import LoadReport
from varve.plans.silver import CleanedSource
from varve.quality.inventory import (
    null_counts,
    orders_per_layer,
    report_totals,
    stored_rows,
)
from varve.quality.lateness import find_mismatched_months
from varve.queries.common import (
    FIRST_LOAD_TIME,
    FIRST_LOAD_SQL,
    IN_FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    LAST_LOAD_SQL,
    MONTH_KEY_SQL,
    NO_WATERMARK_SQL,
    SECOND_LOAD_TIME,
    SECOND_LOAD_SQL,
    STAMP_BY_ARRIVAL_SQL,
    incremental_load_sql,
    first_load_sql,
    narrow_decimal_sql,
    create_temp_lake,
    source_sql,
    union_sql,
)
from varve.queries.gold import report_sql
from varve.queries.silver import CLEANED_TABLES_SQL, passthrough_sql
from varve.sources import catalog
from varve.sources.catalog import TableSource
from varve.sources.extracts import EXTRACTED_TABLES, ExtractFolder

_SOURCE_ROWS_SQL = union_sql(
    f"SELECT '{name}' AS source_table, modifieddate, arrived_at FROM {source_sql(name)}"
    for name in EXTRACTED_TABLES
)
_FIRST_WATERMARK_SQL = f"max(modifieddate) FILTER {IN_FIRST_LOAD_SQL}"
_REPORT_TOTALS_SQL = """
    count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(29,0)) AS amount"""


def run_full_landing_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Copy every source table to landing. Return row counts and modification time ranges per table and month."""
    lake = create_temp_lake(spark)
    _replace(lake.landing, ExtractFolder(spark, data_dir), load_time)
    return stored_rows(lake.landing).select(
        "table_name",
        MONTH_KEY_COL,
        "row_count",
        "first_modified",
        "last_modified",
        LOAD_TIME_COL,
    )


FULL_LANDING_SQL = f"""
    SELECT source_table AS table_name, {MONTH_KEY_SQL}, count(*) AS row_count, min(modifieddate) AS first_modified,
           max(modifieddate) AS last_modified, {LAST_LOAD_SQL} AS last_update
    FROM ({_SOURCE_ROWS_SQL})
    GROUP BY ALL"""


def run_full_bronze_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Load the previous day's landing folders into bronze tables. Return row counts per table and month."""
    lake = create_temp_lake(spark)
    _replace(
        lake.landing, ExtractFolder(spark, data_dir), load_time - timedelta(days=1)
    )
    _replace(lake.bronze, lake.landing, load_time)
    return stored_rows(lake.bronze).select(
        "table_name", MONTH_KEY_COL, "row_count", "last_modified", LOAD_TIME_COL
    )


FULL_BRONZE_SQL = f"""
    SELECT 'bronze_' || table_name AS table_name, month_key, row_count, last_modified, last_update
    FROM ({FULL_LANDING_SQL})"""


def run_full_silver_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Clean every bronze table and load it into silver. Return row and null counts per table and column."""
    lake = create_temp_lake(spark)
    _replace(lake.bronze, ExtractFolder(spark, data_dir), load_time - timedelta(days=1))
    _replace(lake.silver, lake.bronze, load_time)
    return null_counts(lake.silver)


FULL_SILVER_SQL = union_sql(
    f"""
    SELECT 'silver_{name}' AS table_name, column_name, row_count, row_count - filled AS null_count
    FROM (
        UNPIVOT (
            SELECT count(*) AS row_count, count(COLUMNS(*))
            FROM ({CLEANED_TABLES_SQL.get(name, passthrough_sql(name))})
        ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)"""
    for name in EXTRACTED_TABLES
)


def run_full_gold_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build the seven gold reports from silver. Return totals per report and month."""
    lake = create_temp_lake(spark)
    _replace(lake.silver, ExtractFolder(spark, data_dir), load_time, GOLD_INPUTS)
    _replace(lake.gold, lake.silver, load_time, GOLD_REPORTS)
    totals_df = report_totals(lake.gold, MONTH_KEY_COL, LOAD_TIME_COL)
    return totals_df.select(
        "report", MONTH_KEY_COL, "row_count", "quantity", "amount", LOAD_TIME_COL
    )


def _report_rows_sql(table_sql: Callable[[str], str]) -> str:
    return union_sql(
        f"""SELECT 'gold_{name}' AS report, modifieddate, {report.quantity or "NULL"} AS quantity,
                   {report.amount or "NULL"} AS amount
            FROM ({report_sql(name, table_sql)})"""
        for name, report in GOLD_REPORTS.items()
    )


FULL_GOLD_SQL = f"""
    SELECT report, {MONTH_KEY_SQL}, {_REPORT_TOTALS_SQL}, {LAST_LOAD_SQL} AS last_update
    FROM ({_report_rows_sql(source_sql)})
    GROUP BY report, month_key"""


def run_incremental_landing_load(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Incrementally load each source table into landing. Return its watermark and row counts before and after."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    full_load_df = _replace(
        lake.landing, extracts.as_of(first_load), first_load
    ).to_frame(spark)
    incremental_load_df = _load_incrementally(
        lake.landing, extracts, load_time
    ).to_frame(spark)
    metric_dfs = [
        full_load_df.selectExpr("table_name", "rows_written AS rows_before"),
        incremental_load_df.selectExpr(
            "table_name", "watermark", "rows_written AS rows_added"
        ),
        stored_rows(lake.landing).selectExpr("table_name", "row_count AS rows_after"),
    ]
    count_aggs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_added", "rows_after")
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return combined_df.groupBy("table_name").agg(
        F.max("watermark").alias("watermark"), *count_aggs
    )


INCREMENTAL_LANDING_SQL = union_sql(f"""
    SELECT '{name}' AS table_name, {_FIRST_WATERMARK_SQL} AS watermark,
           count(*) FILTER {IN_FIRST_LOAD_SQL} AS rows_before, count(*) FILTER (is_newer) AS rows_added,
           count(*) FILTER ({IN_FIRST_LOAD_SQL} OR is_newer) AS rows_after
    FROM (
        SELECT *, modifieddate > coalesce({_FIRST_WATERMARK_SQL} OVER (), {NO_WATERMARK_SQL}) AS is_newer
        FROM {source_sql(name)})""" for name in EXTRACTED_TABLES)


def run_incremental_bronze_load(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Incrementally load each landing folder into bronze. Return row counts per table, month and load."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    _replace(lake.bronze, extracts.as_of(first_load), first_load)
    _replace(lake.landing, extracts, load_time)
    _load_incrementally(lake.bronze, lake.landing, load_time)
    return stored_rows(lake.bronze).select(
        "table_name", MONTH_KEY_COL, LOAD_TIME_COL, "row_count", "last_modified"
    )


INCREMENTAL_BRONZE_SQL = f"""
    SELECT 'bronze_' || source_table AS table_name, {MONTH_KEY_SQL}, {STAMP_BY_ARRIVAL_SQL},
           count(*) AS row_count, max(modifieddate) AS last_modified
    FROM (SELECT *, {_FIRST_WATERMARK_SQL} OVER (PARTITION BY source_table) AS watermark FROM ({_SOURCE_ROWS_SQL}))
    WHERE {IN_FIRST_LOAD_SQL} OR watermark IS NULL OR modifieddate > watermark
    GROUP BY ALL"""


def run_incremental_silver_load(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Clean bronze rows newer than each table's watermark and append them to silver. Return the silver orders."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    _replace(lake.silver, extracts.as_of(first_load), first_load)
    _replace(lake.bronze, extracts, load_time)
    _load_incrementally(lake.silver, lake.bronze, load_time)
    orders_df = lake.silver.read(catalog.ORDERS)
    return orders_df.select(
        "salesorderid",
        "salespersonid",
        "subtotal",
        CHANGE_TIME_COL,
        MONTH_KEY_COL,
        LOAD_TIME_COL,
    )


INCREMENTAL_SILVER_SQL = f"""
    SELECT salesorderid, coalesce(salespersonid, -1) AS salespersonid, {narrow_decimal_sql("subtotal")} AS subtotal,
           modifieddate, {MONTH_KEY_SQL}, {STAMP_BY_ARRIVAL_SQL}
    FROM {incremental_load_sql(first_load_sql(catalog.ORDERS), catalog.ORDERS)}"""


def run_incremental_gold_load(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Incrementally load each gold report from a fully loaded silver layer. Return totals per report and load."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    _replace(
        lake.gold, CleanedSource(extracts.as_of(first_load)), first_load, GOLD_REPORTS
    )
    _replace(lake.silver, extracts, load_time, GOLD_INPUTS)
    _load_incrementally(lake.gold, lake.silver, load_time, GOLD_REPORTS)
    return report_totals(lake.gold, LOAD_TIME_COL)


INCREMENTAL_GOLD_SQL = f"""
    WITH stored AS ({_report_rows_sql(first_load_sql)}),
    appended AS (
        SELECT rebuilt.*
        FROM ({_report_rows_sql(source_sql)}) rebuilt
        LEFT JOIN (SELECT report, max(modifieddate) AS watermark FROM stored GROUP BY report) USING (report)
        WHERE watermark IS NULL OR modifieddate > watermark)
    SELECT report, last_update, max(modifieddate) AS last_modified, {_REPORT_TOTALS_SQL}
    FROM (SELECT *, {FIRST_LOAD_SQL} AS last_update FROM stored UNION ALL SELECT *, {LAST_LOAD_SQL} FROM appended)
    GROUP BY report, last_update"""


def run_weekly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full load and two incremental loads across all tables and layers. Return the city report."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    runs = (
        (Load(LoadMode.FULL, FIRST_LOAD_TIME), extracts.as_of(FIRST_LOAD_TIME)),
        (
            Load(LoadMode.INCREMENTAL, SECOND_LOAD_TIME),
            extracts.as_of(SECOND_LOAD_TIME),
        ),
        (Load(LoadMode.INCREMENTAL, LAST_LOAD_TIME), extracts),
    )
    for load, source in runs:
        load.run(source, lake, source.table_names()).raise_on_problems()
    return lake.gold.read("sales_per_city_country")


def _second_load_sql(name: str) -> str:
    snapshot_sql = (
        f"(SELECT * FROM {source_sql(name)} WHERE arrived_at < {SECOND_LOAD_SQL})"
    )
    return incremental_load_sql(first_load_sql(name), snapshot_sql)


def _last_load_sql(name: str) -> str:
    return incremental_load_sql(_second_load_sql(name), source_sql(name))


def _city_report_sql(table_sql: Callable[[str], str], load_time: str) -> str:
    report_query = report_sql("sales_per_city_country", table_sql)
    return (
        f"(SELECT *, {MONTH_KEY_SQL}, {load_time} AS last_update FROM ({report_query}))"
    )


WEEKLY_RUNS_SQL = "SELECT * FROM " + incremental_load_sql(
    incremental_load_sql(
        _city_report_sql(first_load_sql, FIRST_LOAD_SQL),
        _city_report_sql(_second_load_sql, SECOND_LOAD_SQL),
    ),
    _city_report_sql(_last_load_sql, LAST_LOAD_SQL),
)


def backfill_late_orders(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    load_time: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Find month partitions with missing orders and backfill them from landing through to the country report.

    Return order counts per layer and month, which match those of a full load after the backfill.
    """
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    _replace(lake.silver, extracts, load_time, [catalog.TERRITORIES, catalog.COUNTRIES])
    Load(LoadMode.FULL, first_load).run(
        extracts.as_of(first_load), lake, [catalog.ORDERS]
    ).raise_on_problems()
    source_df = extracts.read(catalog.ORDERS)
    landing_df = lake.landing.read(catalog.ORDERS)
    months = find_mismatched_months(
        source_df, landing_df, catalog.VERSION_KEYS[catalog.ORDERS]
    )
    if months:
        Load(LoadMode.BACKFILL, load_time, months).run(
            extracts, lake, [catalog.ORDERS]
        ).raise_on_problems()
    return orders_per_layer(lake)


def orders_per_layer_sql(orders: str, country_report: str) -> str:
    """Build SQL that counts orders per layer and month from the given orders and country report relations."""
    return f"""
        SELECT unnest(['landing', 'bronze', 'silver']) AS layer, month_key, order_rows
        FROM (SELECT {MONTH_KEY_SQL}, count(*) AS order_rows FROM {orders} GROUP BY ALL)
        UNION ALL
        SELECT 'gold', {MONTH_KEY_SQL}, CAST(sum(sales_quantity) AS BIGINT) FROM {country_report} GROUP BY ALL"""


LATE_ORDER_REPAIR_SQL = orders_per_layer_sql(
    catalog.ORDERS, f"({report_sql('sales_by_country')})"
)


def _replace(
    layer: Layer,
    upstream: TableSource,
    load_time: datetime,
    names: Iterable[str] = EXTRACTED_TABLES,
) -> LoadReport:
    return (
        Load(LoadMode.FULL, load_time).fill(layer, upstream, names).raise_on_problems()
    )


def _load_incrementally(
    layer: Layer,
    upstream: TableSource,
    load_time: datetime,
    names: Iterable[str] = EXTRACTED_TABLES,
) -> LoadReport:
    return (
        Load(LoadMode.INCREMENTAL, load_time)
        .fill(layer, upstream, names)
        .raise_on_problems()
    )
