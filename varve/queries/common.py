"""Default load times, temporary storage helpers and SQL fragments shared by the jobs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.plans.lake import Lake
from varve.sources.catalog import lake_name
from varve.sources.extracts import (
    PRICE_LIST,
    COMBINED_LOOKUP_COLUMNS,
    COMBINED_LOOKUP_FILE,
    ExtractFolder,
)
from varve.storage import generate_work_path
from varve.tables.commits import CHANGE_FEED_PROPERTY
from varve.tables.versioned import VersionedTable

# The initial load, the next weekly load, and a final load after all rows have arrived.
FIRST_LOAD_TIME = datetime(2024, 9, 15)
SECOND_LOAD_TIME = datetime(2024, 9, 22)
LAST_LOAD_TIME = datetime(2025, 3, 2)

CHANGE_FEED_ON = {CHANGE_FEED_PROPERTY: "true"}


def create_temp_lake(spark: SparkSession) -> Lake:
    """Return an empty lake in the shared folder."""
    return Lake(spark, generate_work_path(spark, "lake"))


def create_temp_table(
    spark: SparkSession, name: str, partition_by: str | None = None, **properties: str
) -> VersionedTable:
    """Return a handle to a new, not yet written table in the shared folder."""
    return VersionedTable(
        spark, generate_work_path(spark, name), partition_by, properties
    )


def read_price_batches(
    spark: SparkSession, data_dir: str, *batch_numbers: int
) -> list[DataFrame]:
    """Return one DataFrame per requested price list batch, followed by one with the remaining batches."""
    prices_df = ExtractFolder(spark, data_dir).read(PRICE_LIST)
    batch_dfs = [
        prices_df.filter(f"batch_no = {batch_number}") for batch_number in batch_numbers
    ]
    return [*batch_dfs, prices_df.filter(~F.col("batch_no").isin(*batch_numbers))]


def aggregate_line_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the order line count and total units per group."""
    return lines.groupBy(*group_cols).agg(
        F.count("*").alias("line_rows"), F.sum("orderqty").alias("units")
    )


FIRST_LOAD_SQL = f"TIMESTAMP '{FIRST_LOAD_TIME}'"
SECOND_LOAD_SQL = f"TIMESTAMP '{SECOND_LOAD_TIME}'"
LAST_LOAD_SQL = f"TIMESTAMP '{LAST_LOAD_TIME}'"
NO_WATERMARK_SQL = "TIMESTAMP '-infinity'"

IN_FIRST_LOAD_SQL = f"(arrived_at < {FIRST_LOAD_SQL})"
STAMP_BY_ARRIVAL_SQL = f"CASE WHEN {IN_FIRST_LOAD_SQL} THEN {FIRST_LOAD_SQL} ELSE {LAST_LOAD_SQL} END AS last_update"
MONTH_KEY_SQL = "strftime(modifieddate, '%Y-%m') AS month_key"
ORDER_MONTH_SQL = "strftime(orderdate, '%Y-%m') AS order_month"
LINE_TOTALS_SQL = "count(*) AS line_rows, CAST(sum(orderqty) AS BIGINT) AS units"

CURRENT_ORDERS_SQL = """(
    SELECT * FROM sales_salesorderheader
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC) = 1)"""
LIVE_ORDERS_SQL = f"(SELECT * FROM {CURRENT_ORDERS_SQL} WHERE status <> 6)"
CURRENT_LINES_SQL = """(
    SELECT * FROM sales_salesorderdetail
    QUALIFY row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) = 1)"""


def narrow_decimal_sql(column: str, scale: int = 2) -> str:
    """Return SQL that rounds a decimal to ``scale`` places with precision 10, yielding null on overflow."""
    return f"TRY_CAST(round(CAST({column} AS DECIMAL(28,4)), {scale}) AS DECIMAL(10,{scale}))"


TOTAL_SALES_SQL = f"CAST(coalesce(sum({narrow_decimal_sql('subtotal')}), 0) AS DECIMAL(20,2)) AS total_sales"


def union_sql(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def source_sql(name: str) -> str:
    """Return SQL for a source table, whether it has its own file or is part of the combined lookup file."""
    for table, columns in COMBINED_LOOKUP_COLUMNS.items():
        if lake_name(table) == name:
            select_list = ", ".join(columns.split())
            return f"(SELECT {select_list}, modifieddate, arrived_at FROM {COMBINED_LOOKUP_FILE} WHERE source_table = '{table}')"
    return name


def first_load_sql(name: str) -> str:
    """Return SQL for the rows of a source table that arrived before the first load."""
    return f"(SELECT * FROM {source_sql(name)} WHERE {IN_FIRST_LOAD_SQL})"


def incremental_load_sql(existing_sql: str, incoming_sql: str) -> str:
    """Return SQL for the result of an incremental load: the existing rows plus incoming rows past their watermark."""
    return f"""(
        SELECT * FROM {existing_sql}
        UNION ALL
        SELECT * FROM {incoming_sql}
        WHERE modifieddate > (SELECT coalesce(max(modifieddate), {NO_WATERMARK_SQL}) FROM {existing_sql}))"""
