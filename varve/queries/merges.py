"""Table merges and queries that consume the resulting change data feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import (
    CHANGE_TIME_COL,
    LOAD_TIME_COL,
    MONTH_KEY_COL,
    with_load_metadata,
)
from varve.functions.sales import CANCELLED_STATUS
from varve.operators.latest import latest_whole_rows
from varve.operators.merge import CHANGE_TYPE_COL, MergeRule
from varve.queries.common import (
    CHANGE_FEED_ON,
    FIRST_LOAD_TIME,
    IN_FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    LIVE_ORDERS_SQL,
    MONTH_KEY_SQL,
    ORDER_MONTH_SQL,
    STAMP_BY_ARRIVAL_SQL,
    TOTAL_SALES_SQL,
    create_temp_table,
    read_price_batches,
)
from varve.reports.current import ORDER_KEY, ORDER_REVISION, get_current_orders
from varve.reports.sales import refresh_monthly_territory_sales
from varve.sources import catalog
from varve.sources.extracts import PRICE_LIST, ExtractFolder, split_by_arrival
from varve.sources.literal import create_literal_df
from varve.tables.change_feed import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    read_changes,
    replicate,
)
from varve.tables.upserts import build_upsert_latest_rule
from varve.tables.versioned import AmbiguousMergeError

PRICE_UPSERT = MergeRule(
    on=["product_name"],
    update={"price": "source.price"},
    insert={"product_name": "source.product_name", "price": "source.price"},
)
REVISION_UPSERT = build_upsert_latest_rule(ORDER_KEY, ORDER_REVISION)

_ORDER_COLUMNS = [*ORDER_KEY, *ORDER_REVISION, "status", "territoryid", "subtotal"]
_IS_CANCELLED = f"status = {CANCELLED_STATUS}"

_LATEST_ENTRY_FIRST_SQL = "ORDER BY batch_no DESC, entry_id DESC"
_MERGED_ORDERS_SQL = """(
    SELECT * FROM sales_salesorderheader
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC, arrived_at) = 1)"""


def merge_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest price per product name into the initial price list and return the result."""
    initial_df, updates_df = read_price_batches(spark, data_dir, 0)
    table = create_temp_table(spark, "prices")
    table.append(initial_df.select("product_name", "price"))
    table.merge(
        _get_latest_prices_by_name(updates_df).unionByName(
            updates_df.filter("product_name IS NULL")
        ),
        PRICE_UPSERT,
    )
    return table.read()


PRICE_UPDATES_SQL = f"""
    WITH stored AS (SELECT * FROM price_list WHERE batch_no = 0),
    updates AS (
        SELECT * FROM price_list WHERE batch_no <> 0
        QUALIFY product_name IS NULL OR row_number() OVER (PARTITION BY product_name {_LATEST_ENTRY_FIRST_SQL}) = 1)
    SELECT product_name, CASE WHEN updates.entry_id IS NULL THEN stored.price ELSE updates.price END AS price
    FROM stored FULL JOIN updates USING (product_name)"""


def find_ambiguous_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge all price updates without deduplicating. Return any ambiguous merge keys."""
    initial_df, updates_df = read_price_batches(spark, data_dir, 0)
    table = create_temp_table(spark, "prices")
    table.append(initial_df)
    try:
        table.merge(updates_df, MergeRule(on=["product_name"]))
    except AmbiguousMergeError as exc:
        return exc.keys
    return create_literal_df(
        spark, [], "product_name string, source_rows bigint, target_rows bigint"
    )


AMBIGUOUS_PRICE_UPDATES_SQL = """
    SELECT product_name, count(*) FILTER (batch_no <> 0) AS source_rows, count(*) FILTER (batch_no = 0) AS target_rows
    FROM price_list
    WHERE product_name IS NOT NULL
    GROUP BY product_name
    HAVING source_rows > 1 AND target_rows > 0"""


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders after upserting the revisions that arrived since the initial load."""
    table = create_temp_table(spark, "current_orders", MONTH_KEY_COL)
    for batch_df, load_time in zip(
        _read_order_batches(spark, data_dir), (FIRST_LOAD_TIME, LAST_LOAD_TIME)
    ):
        table.merge(with_load_metadata(batch_df, load_time), REVISION_UPSERT)
    return table.read().select(
        *ORDER_KEY,
        *ORDER_REVISION,
        "status",
        "subtotal",
        CHANGE_TIME_COL,
        MONTH_KEY_COL,
        LOAD_TIME_COL,
    )


ORDER_REVISIONS_SQL = f"""
    SELECT salesorderid, revisionnumber, status, subtotal, modifieddate, {MONTH_KEY_SQL}, {STAMP_BY_ARRIVAL_SQL}
    FROM {_MERGED_ORDERS_SQL}"""


def changes_of_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for two appends to a price table followed by an overwrite."""
    first_df, second_df, remaining_df = read_price_batches(spark, data_dir, 0, 1)
    table = create_temp_table(spark, "prices", **CHANGE_FEED_ON)
    table.append(first_df)
    table.append(second_df)
    table.overwrite(remaining_df)
    changes_df = read_changes(table, 0)
    return changes_df.select(
        "entry_id",
        "product_name",
        "price",
        CHANGE_TYPE_COL,
        COMMIT_VERSION,
        COMMIT_TIMESTAMP,
    )


def capture_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed from merging new order revisions and then deleting cancelled orders."""
    table = create_temp_table(spark, "current_orders", **CHANGE_FEED_ON)
    for batch_df in _read_order_batches(spark, data_dir):
        table.merge(batch_df, REVISION_UPSERT)
    table.delete(_IS_CANCELLED)
    return read_changes(table, 1).select(
        *_ORDER_COLUMNS, CHANGE_TYPE_COL, COMMIT_VERSION
    )


CHANGES_OF_MERGE_SQL = f"""
    WITH stored AS (
        SELECT * FROM sales_salesorderheader WHERE {IN_FIRST_LOAD_SQL}
        QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC) = 1),
    merged AS {_MERGED_ORDERS_SQL}
    SELECT salesorderid, revisionnumber, status, territoryid, subtotal, _change_type,
           CAST(version AS BIGINT) AS _commit_version
    FROM (
        SELECT *, 'insert' AS _change_type, 1 AS version FROM merged ANTI JOIN stored USING (salesorderid)
        UNION ALL
        SELECT *, 'update_preimage', 1 FROM stored ANTI JOIN merged USING (salesorderid, revisionnumber)
        UNION ALL
        SELECT merged.*, 'update_postimage', 1 FROM merged JOIN stored USING (salesorderid)
        WHERE merged.revisionnumber > stored.revisionnumber
        UNION ALL
        SELECT *, 'delete', 2 FROM merged WHERE status = 6)"""


def capture_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from product names in a price table and return the update's preimage and postimage rows."""
    table = create_temp_table(spark, "prices", **CHANGE_FEED_ON)
    table.append(ExtractFolder(spark, data_dir).read(PRICE_LIST))
    table.update(
        {"product_name": "trim(product_name)"}, "product_name != trim(product_name)"
    )
    return read_changes(table, 1).select(
        "entry_id", "product_name", "price", CHANGE_TYPE_COL
    )


CHANGES_OF_UPDATE_SQL = """
    SELECT entry_id, unnest([name, trim(name, ' ')]) AS product_name, price,
           unnest(['update_preimage', 'update_postimage']) AS _change_type
    FROM (SELECT entry_id, product_name AS name, price FROM price_list)
    WHERE name <> trim(name, ' ')"""


def refresh_report_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact monthly sales per territory across a merge and a delete, using only the change feed."""
    initial_df, updates_df = _read_order_batches(spark, data_dir)
    orders = create_temp_table(spark, "current_orders", **CHANGE_FEED_ON)
    report = create_temp_table(spark, "gold_territory_sales")
    orders.merge(initial_df, REVISION_UPSERT)
    refresh_monthly_territory_sales(orders, report)
    orders.merge(updates_df, REVISION_UPSERT)
    orders.delete(_IS_CANCELLED)
    refresh_monthly_territory_sales(orders, report)
    return report.read()


REPORT_FROM_CHANGES_SQL = f"""
    SELECT coalesce(territoryid, -1) AS territoryid, {ORDER_MONTH_SQL}, count(*) AS order_count, {TOTAL_SALES_SQL}
    FROM {LIVE_ORDERS_SQL}
    GROUP BY ALL"""


def price_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of a price table, synced from the change feed after the first and third merges."""
    initial_df, *update_dfs = map(
        _get_latest_prices_by_name, read_price_batches(spark, data_dir, 0, 1)
    )
    prices = create_temp_table(spark, "prices", **CHANGE_FEED_ON)
    replica = create_temp_table(spark, "price_replica")
    for batch_dfs in ([initial_df], update_dfs):
        for batch_df in batch_dfs:
            prices.merge(batch_df, replace(PRICE_UPSERT, grouped=True))
        replicate(prices, replica, PRICE_UPSERT.on)
    return replica.read()


PRICE_REPLICA_SQL = f"""
    WITH upserts AS (
        SELECT product_name, price, CAST(CASE WHEN batch_no IN (0, 1) THEN batch_no ELSE 2 END AS BIGINT) AS version
        FROM price_list WHERE product_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_name, version {_LATEST_ENTRY_FIRST_SQL}) = 1),
    changes AS (
        SELECT * FROM upserts
        WINDOW earlier AS (PARTITION BY product_name ORDER BY version)
        QUALIFY row_number() OVER earlier = 1 OR price IS DISTINCT FROM lag(price) OVER earlier)
    SELECT product_name, price, version AS changed_in_version FROM changes
    QUALIFY version = max(version) OVER (PARTITION BY product_name)"""


def _get_latest_prices_by_name(prices_df: DataFrame) -> DataFrame:
    return latest_whole_rows(
        prices_df.filter("product_name IS NOT NULL"),
        ["product_name"],
        ["batch_no", "entry_id"],
    )


def _read_order_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split orders into the initial load and later arrivals, keeping each order's highest revision per batch."""
    batch_dfs = split_by_arrival(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS), FIRST_LOAD_TIME
    )
    return [
        get_current_orders(batch_df).select(
            *_ORDER_COLUMNS, "orderdate", CHANGE_TIME_COL
        )
        for batch_df in batch_dfs
    ]
