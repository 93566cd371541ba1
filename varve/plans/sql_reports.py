"""Reports defined in SQL, run over temporary views or directly over a layer's table paths.

Queries never reference a watermark: the result is filtered on ``modifieddate``, and Spark pushes the predicate down
where it can. A query may reference one table as facts.`path` instead of lake.`path` to declare that each result row takes
its ``modifieddate`` from that table and uses only its rows with that timestamp. Older months are then pruned before listing.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from varve.operators.watermarks import filter_changed_after
from varve.plans.gold import GoldReport
from varve.plans.lake import SILVER, Lake, open_table

LAYER_ROOT_PLACEHOLDER = "{layer_root}"

# Modeled on parquet.`path`: lake.`path` refers to the current rows of a versioned table or month-partitioned folder.
_TABLE_PATH_PATTERN = re.compile(r"\b(?:lake|facts)\.`([^`]+)`")

PRODUCT_LINES_SQL = """
    SELECT sold.productid, sold.modifieddate, product.name, sold.line_rows, sold.units
    FROM (
        SELECT productid, modifieddate, count(*) AS line_rows, sum(orderqty) AS units
        FROM facts.`{layer_root}/bronze_sales_salesorderdetail`
        GROUP BY productid, modifieddate
    ) AS sold
    JOIN (
        SELECT productid, max_by(name, modifieddate) AS name
        FROM lake.`{layer_root}/bronze_production_product`
        GROUP BY productid
    ) AS product ON product.productid <=> sold.productid
"""

SQL_REPORTS = {"product_lines": PRODUCT_LINES_SQL}


def run_sql_report(
    spark: SparkSession,
    name: str,
    layer_root: str,
    after: datetime | None = None,
    reports: Mapping[str, str] = SQL_REPORTS,
) -> DataFrame:
    """Run a registered report on the tables under ``layer_root``, raising ``ValueError`` for an unknown name.

    If ``after`` is given, only report rows modified strictly later are returned.
    """
    if name not in reports:
        raise ValueError(f"No SQL report is registered as {name}")
    return run_sql_on_paths(
        spark,
        reports[name].replace(LAYER_ROOT_PLACEHOLDER, layer_root.rstrip("/")),
        after,
    )


def gold_report_from_sql(query: str) -> GoldReport:
    """Create a gold report for loads to maintain from SQL that references tables as lake.`{layer_root}/silver_<name>`.

    Raises:
        ValueError: If the query references no tables, a table outside silver, or more than one fact table.
    """
    paths = _TABLE_PATH_PATTERN.findall(query)
    prefix = f"{LAYER_ROOT_PLACEHOLDER}/{SILVER}_"
    if not paths or not all(path.startswith(prefix) for path in paths):
        raise ValueError(
            f"A standing report must name its tables as lake.`{prefix}<name>`"
        )
    fact_index = _find_fact_table_index(query)
    names = [path.removeprefix(prefix) for path in paths]
    primary_index = fact_index or 0

    def build(primary_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        return _run_sql_on_tables(
            primary_df.sparkSession,
            query,
            [*other_dfs[:primary_index], primary_df, *other_dfs[primary_index:]],
        )

    return GoldReport(
        build, (names.pop(primary_index), *names), follows_facts=fact_index is not None
    )


def run_sql_on_paths(
    spark: SparkSession, query: str, after: datetime | None = None
) -> DataFrame:
    """Run SQL that references tables by path, without requiring or leaving catalog entries."""
    paths = _TABLE_PATH_PATTERN.findall(query)
    fact_index = _find_fact_table_index(query)
    tables = [
        open_table(spark, path).read(after=after if i == fact_index else None)
        for i, path in enumerate(paths)
    ]
    return filter_changed_after(
        _run_sql_on_tables(spark, query, tables) if tables else spark.sql(query), after
    )


def run_sql_on_views(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register DataFrames as temporary views under the given names and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def run_sql_on_lake(lake: Lake, query: str) -> DataFrame:
    """Run SQL that references lake tables by folder name. Only the referenced tables are opened."""
    for layer in lake.layers:
        for name in layer.table_names():
            if re.search(
                rf"\b{re.escape(layer.stored_name(name))}\b", query, re.IGNORECASE
            ):
                layer.read(name).createOrReplaceTempView(layer.stored_name(name))
    return run_sql_on_paths(lake.spark, query)


def _find_fact_table_index(query: str) -> int | None:
    indices = [
        i
        for i, match in enumerate(_TABLE_PATH_PATTERN.finditer(query))
        if match[0].startswith("facts")
    ]
    if len(indices) > 1:
        raise ValueError("A report has at most one table of facts")
    return indices[0] if indices else None


def _run_sql_on_tables(
    spark: SparkSession, query: str, tables: Sequence[DataFrame]
) -> DataFrame:
    """Run ``query``, substituting ``tables`` for its path references in order."""
    bindings = {f"table_{i}": table for i, table in enumerate(tables)}
    parts = _TABLE_PATH_PATTERN.split(query)
    parts[0::2] = [part.replace("{", "{{").replace("}", "}}") for part in parts[0::2]]
    parts[1::2] = [f"{{{placeholder}}}" for placeholder in bindings]
    return spark.sql("".join(parts), **bindings)
