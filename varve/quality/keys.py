"""Key checks: duplicates accumulated by appends, orphaned foreign keys and join fan-out."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import LOAD_TIME_COL, MONTH_KEY_COL, quoted
from varve.sources import catalog
from varve.sources.catalog import TableSource
from varve.sources.literal import create_literal_df


class ForeignKey(NamedTuple):
    """A fact table column that references the integer ``key`` of another table."""

    facts: str
    column: str
    target: str
    key: str


# The foreign key used in the first join of each maintained gold report.
GOLD_FOREIGN_KEYS = (
    ForeignKey(catalog.ORDERS, "customerid", catalog.CUSTOMERS, "customerid"),
    ForeignKey(catalog.ORDERS, "shiptoaddressid", catalog.ADDRESSES, "addressid"),
    ForeignKey(catalog.ORDERS, "creditcardid", catalog.CARDS, "creditcardid"),
    ForeignKey(catalog.ORDERS, "territoryid", catalog.TERRITORIES, "territoryid"),
    ForeignKey(
        catalog.ORDERS, "salespersonid", catalog.SALESPERSONS, "businessentityid"
    ),
    ForeignKey(catalog.ORDERS, "shipmethodid", catalog.SHIP_METHODS, "shipmethodid"),
    ForeignKey(catalog.ORDER_LINES, "productid", catalog.OFFER_PRODUCTS, "productid"),
)


def join_losses(
    tables: TableSource, links: Sequence[ForeignKey] = GOLD_FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key column, count the fact rows an inner join would drop or fan out, and its output rows.

    No join is executed. Each fact table is scanned once, and a single aggregation counts the rows on both
    sides per foreign key and value.
    """
    columns_by_table = defaultdict(list)
    for fk in links:
        columns_by_table[fk.facts].append(fk.column)
    key_dfs = [
        tables.read(name)
        .unpivot([], columns, "link", "value")
        .selectExpr("*", "1 AS facts", "0 AS matches")
        for name, columns in columns_by_table.items()
    ]
    key_dfs += [
        tables.read(fk.target).selectExpr(f"'{fk.column}'", quoted(fk.key), "0", "1")
        for fk in links
    ]
    placeholder_rows = [(fk.column, None, 0, 0) for fk in links]
    key_dfs.append(
        create_literal_df(
            key_dfs[0].sparkSession,
            placeholder_rows,
            "link string, value bigint, facts int, matches int",
        )
    )

    value_counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link", "value")
        .agg(
            F.sum("facts").alias("facts"),
            F.expr("IF(value IS NULL, 0, sum(matches)) AS matches"),
        )
    )
    return value_counts_df.groupBy("link").agg(
        F.expr("sum(facts) AS fact_rows"),
        F.expr("sum(IF(value IS NULL, facts, 0)) AS null_rows"),
        F.expr("sum(IF(value IS NOT NULL AND matches = 0, facts, 0)) AS orphan_rows"),
        F.expr("sum(IF(matches > 1, facts, 0)) AS multiplied_rows"),
        F.expr("sum(facts * matches) AS joined_rows"),
    )


def count_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of rows, distinct rows and keys per table, using the first column as the key.

    All columns are compared, so a version redelivered with different values counts as a distinct row.
    """
    return reduce(
        DataFrame.union,
        (_count_table_duplicates(name, df) for name, df in tables.items()),
    )


def piled_up_versions(tables: TableSource) -> DataFrame:
    """Run :func:`count_duplicate_keys` on the tables delivered as appended versions, ignoring load metadata columns."""
    return count_duplicate_keys(
        {
            name: tables.read(name).drop(LOAD_TIME_COL, MONTH_KEY_COL)
            for name in catalog.VERSION_KEYS
        }
    )


def _count_table_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    columns = [quoted(column) for column in df.columns]
    distinct_df = df.groupBy(*columns).agg(F.expr("count(*) AS _copies"))
    key_counts_df = distinct_df.groupBy(columns[0]).agg(
        F.expr("sum(_copies) AS _rows"), F.expr("count(*) AS _versions")
    )
    return key_counts_df.agg(
        F.lit(table_name).alias("table_name"),
        F.expr("coalesce(sum(_rows), 0) AS row_count"),
        F.expr("coalesce(sum(_versions), 0) AS distinct_rows"),
        F.expr("count(*) AS distinct_keys"),
        F.expr("count_if(_versions > 1) AS keys_with_versions"),
        F.expr("coalesce(max(_rows), 0) AS max_rows_per_key"),
    )
