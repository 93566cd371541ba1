"""SQL access to the lake through views, file paths and catalog tables."""

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import (
    CHANGE_TIME_COL,
    MONTH_KEY_COL,
    with_load_metadata,
    text_literal,
    with_month_key,
)
from varve.operators.merge import MergeRule
from varve.plans.gold import gold_report
from varve.plans.lake import GOLD, SILVER
from varve.plans.loads import Load, LoadMode
from varve.plans.silver import CleanedSource
from varve.plans.sql_reports import (
    run_sql_report,
    run_sql_on_views,
    gold_report_from_sql,
)
from varve.queries.common import (
    FIRST_LOAD_TIME,
    FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    LAST_LOAD_SQL,
    LINE_TOTALS_SQL,
    MONTH_KEY_SQL,
    incremental_load_sql,
    first_load_sql,
    aggregate_line_totals,
    create_temp_lake,
    create_temp_table,
    source_sql,
    union_sql,
)
from varve.queries.gold import report_sql
from varve.sources import catalog
from varve.sources.extracts import PRICE_LIST, ExtractFolder, split_by_arrival
from varve.storage import generate_work_path
from varve.tables.registration import register_folder

SALES_PER_OFFER = """
    SELECT sold.specialofferid, offer.offertype, sum(sold.line_rows) AS line_rows,
           CAST(sum(sold.gross_sales) AS DECIMAL(38,4)) AS gross_sales, sold.modifieddate
    FROM (
        SELECT specialofferid, modifieddate, count(*) AS line_rows, sum(orderqty * unitprice) AS gross_sales
        FROM facts.`{layer_root}/silver_sales_salesorderdetail`
        GROUP BY specialofferid, modifieddate
    ) AS sold
    JOIN lake.`{layer_root}/silver_sales_specialoffer` AS offer ON offer.specialofferid = sold.specialofferid
    GROUP BY sold.specialofferid, offer.offertype, sold.modifieddate
"""
_PRODUCT_REPORT = "quantity_sales_per_product"

EXPENSIVE_PRODUCTS = "SELECT entry_id, product_name, price, department FROM trade_prices WHERE price >= 250"


def filter_to_table(
    spark: SparkSession, data_dir: str, text: str = EXPENSIVE_PRODUCTS
) -> DataFrame:
    """Run the SQL in ``text`` on the price list, exposed as the ``trade_prices`` view, and write the result."""
    table = create_temp_table(spark, "bronze_prices")
    table.append(
        run_sql_on_views(
            spark,
            text,
            {"trade_prices": ExtractFolder(spark, data_dir).read(PRICE_LIST)},
        )
    )
    return table.read()


FILTER_TO_TABLE_SQL = "SELECT entry_id, product_name, price, department FROM price_list WHERE price >= 250"


def run_report_by_path(
    spark: SparkSession, data_dir: str, watermark: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Query bronze tables by path for line counts and units per product and change time after ``watermark``."""
    bronze = create_temp_lake(spark).bronze
    table_names = [catalog.ORDER_LINES, catalog.PRODUCTS]
    Load(LoadMode.FULL, LAST_LOAD_TIME).fill(
        bronze, ExtractFolder(spark, data_dir), table_names
    ).raise_on_problems()
    return run_sql_report(spark, "product_lines", bronze.root, watermark)


REPORT_BY_PATH_SQL = f"""
    SELECT productid, line.modifieddate, name, {LINE_TOTALS_SQL}
    FROM sales_salesorderdetail line JOIN production_product USING (productid)
    WHERE line.modifieddate > {FIRST_LOAD_SQL}
    GROUP BY ALL"""


def query_registered_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a folder of order lines, append to it, and query its monthly totals through the catalog."""
    lines = with_month_key(ExtractFolder(spark, data_dir).read(catalog.ORDER_LINES))
    folder = create_temp_lake(spark).landing.table(catalog.ORDER_LINES)
    table_name = f"order_lines_{uuid.uuid4().hex}"
    for batch in split_by_arrival(lines, FIRST_LOAD_TIME):
        folder.append(batch)
        register_folder(folder, table_name)
    return aggregate_line_totals(spark.table(table_name), MONTH_KEY_COL)


FOLDER_BY_NAME_SQL = f"SELECT {MONTH_KEY_SQL}, {LINE_TOTALS_SQL} FROM sales_salesorderdetail GROUP BY ALL"


def maintain_offer_report(
    spark: SparkSession, data_dir: str, text: str = SALES_PER_OFFER
) -> DataFrame:
    """Run a full and then an incremental load of the SQL report in ``text``, and return its gold table."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    report = gold_report_from_sql(text)
    reports = {"sales_per_offer": report}
    for mode, load_time, cutoff in (
        (LoadMode.FULL, FIRST_LOAD_TIME, FIRST_LOAD_TIME),
        (LoadMode.INCREMENTAL, LAST_LOAD_TIME, None),
    ):
        Load(LoadMode.FULL, load_time).fill(
            lake.silver, extracts.as_of(cutoff), report.inputs
        ).raise_on_problems()
        Load(mode, load_time, reports=reports).fill(
            lake.gold, lake.silver, reports
        ).raise_on_problems()
    return lake.gold.read("sales_per_offer")


def _offer_report_sql(table_sql: Callable[[str], str], load_time: str) -> str:
    return f"""(
        SELECT specialofferid, offertype, count(*) AS line_rows,
               sum(orderqty * CAST(unitprice AS DECIMAL(28,4))) AS gross_sales, modifieddate, {MONTH_KEY_SQL},
               {load_time} AS last_update
        FROM {table_sql(catalog.ORDER_LINES)}
        JOIN (SELECT specialofferid, offertype FROM {table_sql(catalog.OFFERS)}) USING (specialofferid)
        GROUP BY specialofferid, offertype, modifieddate)"""


STANDING_OFFER_REPORT_SQL = "SELECT * FROM " + incremental_load_sql(
    _offer_report_sql(first_load_sql, FIRST_LOAD_SQL),
    _offer_report_sql(source_sql, LAST_LOAD_SQL),
)


def query_registered_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query order line and product report totals via the catalog after a full load, append, merge and restore."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    report = gold_report(_PRODUCT_REPORT)
    layers = (lake.bronze, lake.silver, lake.gold)
    database = f"lake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {text_literal(generate_work_path(spark, 'database'))}"
    )
    quantity_col_by_table = {
        f"{layer}_{catalog.ORDER_LINES}": "orderqty" for layer in ("bronze", "silver")
    }
    quantity_col_by_table[f"gold_{_PRODUCT_REPORT}"] = "quantity_sales"
    stage_totals = []

    def record_stage_totals(stage: str) -> None:
        for layer in layers:
            layer.register(database)
        statements = (
            f"""SELECT '{stage}' AS stage, '{name}' AS table_name, month_key, count(*) AS row_count,
                       sum({column}) AS units
                FROM {database}.{name} GROUP BY month_key"""
            for name, column in quantity_col_by_table.items()
        )
        stage_totals.append(spark.sql(union_sql(statements)))

    for stage, load, source in (
        ("full", Load(LoadMode.FULL, FIRST_LOAD_TIME), extracts.as_of(FIRST_LOAD_TIME)),
        ("append", Load(LoadMode.INCREMENTAL, LAST_LOAD_TIME), extracts),
    ):
        load.fill(lake.bronze, source, report.inputs).raise_on_problems()
        load.run(source, lake, report.inputs, [SILVER, GOLD]).raise_on_problems()
        record_stage_totals(stage)

    rebuilt_report = report.build(*map(CleanedSource(extracts).read, report.inputs))
    merge_rule = MergeRule(on=["product_id", CHANGE_TIME_COL], grouped=True)
    lake.gold.table(_PRODUCT_REPORT).merge(
        with_load_metadata(rebuilt_report, LAST_LOAD_TIME), merge_rule
    )
    record_stage_totals("merge")

    for layer in layers:
        for name in layer.table_names():
            layer.table(name).restore(0)
    record_stage_totals("restore")
    return reduce(DataFrame.union, stage_totals)


def _registered_table_totals_sql(
    stage: str, lines_sql: Callable[[str], str], report: str
) -> str:
    totals = (
        f"{MONTH_KEY_SQL}, count(*) AS row_count, CAST(sum({{}}) AS BIGINT) AS units"
    )
    return f"""
        SELECT '{stage}' AS stage, unnest(['bronze', 'silver']) || '_{catalog.ORDER_LINES}' AS table_name, *
        FROM (SELECT {totals.format("orderqty")} FROM {lines_sql(catalog.ORDER_LINES)} GROUP BY ALL)
        UNION ALL
        SELECT '{stage}', 'gold_{_PRODUCT_REPORT}', {totals.format("quantity_sales")} FROM {report} GROUP BY ALL"""


def _after_both_loads_sql(name: str) -> str:
    return incremental_load_sql(first_load_sql(name), source_sql(name))


_FIRST_REPORT_SQL = f"({report_sql(_PRODUCT_REPORT, first_load_sql)})"
_EXTENDED_REPORT_SQL = incremental_load_sql(
    _FIRST_REPORT_SQL, f"({report_sql(_PRODUCT_REPORT, _after_both_loads_sql)})"
)
LAYERS_BY_NAME_SQL = union_sql(
    [
        _registered_table_totals_sql("full", first_load_sql, _FIRST_REPORT_SQL),
        _registered_table_totals_sql(
            "append", _after_both_loads_sql, _EXTENDED_REPORT_SQL
        ),
        _registered_table_totals_sql(
            "merge", _after_both_loads_sql, f"({report_sql(_PRODUCT_REPORT)})"
        ),
        _registered_table_totals_sql("restore", first_load_sql, _FIRST_REPORT_SQL),
    ]
)
