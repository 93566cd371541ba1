"""Jobs that correct a loaded lake: schema evolution, restatement of deleted and updated rows, and run rollback."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL, LOAD_TIME_COL, MONTH_KEY_COL
from varve.plans.gold import GOLD_REPORTS
from varve.plans.loads import Load, LoadMode
from varve.plans.restatement import restate
from varve.plans.undo import undo_run
from varve.quality.inventory import table_states
from varve.queries.common import (
    FIRST_LOAD_TIME,
    FIRST_LOAD_SQL,
    LAST_LOAD_TIME,
    LAST_LOAD_SQL,
    MONTH_KEY_SQL,
    SECOND_LOAD_TIME,
    SECOND_LOAD_SQL,
    incremental_load_sql,
    first_load_sql,
    create_temp_lake,
    source_sql,
    union_sql,
)
from varve.queries.gold import report_sql
from varve.sources import catalog
from varve.sources.extracts import EXTRACTED_TABLES, LATER_CARDS, ExtractFolder
from varve.storage import materialize

# When the credit card table was re-extracted.
LATER_LOAD = datetime(2025, 4, 6)

_CARD_REPORT = "sales_per_card_type"
_CARD_INPUTS = GOLD_REPORTS[_CARD_REPORT].inputs


def evolve_card_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards in each layer after an incremental run picks up the new source column ``issuer``."""
    lake = create_temp_lake(spark)
    updated_source = ExtractFolder(
        spark, data_dir, stored_as={catalog.CARDS: LATER_CARDS}
    )
    initial_source = ExtractFolder(spark, data_dir).as_of(FIRST_LOAD_TIME)
    Load(LoadMode.FULL, FIRST_LOAD_TIME).run(
        initial_source, lake, _CARD_INPUTS
    ).raise_on_problems()
    Load(LoadMode.INCREMENTAL, LATER_LOAD, merge_schema=True).run(
        updated_source, lake, _CARD_INPUTS
    ).raise_on_problems()
    columns = (
        "creditcardid",
        "cardtype",
        "expyear",
        "issuer",
        CHANGE_TIME_COL,
        MONTH_KEY_COL,
        LOAD_TIME_COL,
    )
    layer_dfs = (
        layer.read(catalog.CARDS).select(F.lit(layer.name).alias("layer"), *columns)
        for layer in lake.layers[:3]
    )
    return reduce(DataFrame.union, layer_dfs)


_FIRST_CARDS_SQL = f"""(
    SELECT creditcardid, cardtype, expyear, CAST(NULL AS VARCHAR) AS issuer, modifieddate, {MONTH_KEY_SQL},
           {FIRST_LOAD_SQL} AS last_update
    FROM {first_load_sql(catalog.CARDS)})"""
_LATER_CARDS_SQL = f"""(
    SELECT creditcardid, cardtype, expyear, issuer, modifieddate, {MONTH_KEY_SQL}, TIMESTAMP '{LATER_LOAD}'
    FROM {LATER_CARDS})"""
CARDS_WITH_NEW_COLUMN_SQL = f"""
    SELECT unnest(['landing', 'bronze', 'silver']) AS layer, *
    FROM {incremental_load_sql(_FIRST_CARDS_SQL, _LATER_CARDS_SQL)}"""


def restate_card_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per card type and month before and after restating the lake from the later card extract."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)
    Load(LoadMode.FULL, LAST_LOAD_TIME).run(
        extracts, lake, _CARD_INPUTS
    ).raise_on_problems()
    before_df = lake.gold.read(_CARD_REPORT).selectExpr(
        "card_type", MONTH_KEY_COL, "sales_quantity AS before", "0L AS after"
    )
    restate(lake, catalog.CARDS, extracts.read(LATER_CARDS), LATER_LOAD)
    after_df = lake.gold.read(_CARD_REPORT).selectExpr(
        "card_type", MONTH_KEY_COL, "0L", "sales_quantity"
    )
    quantities = (
        F.sum(state).alias(f"quantity_{state}") for state in ("before", "after")
    )
    return (
        before_df.union(after_df).groupBy("card_type", MONTH_KEY_COL).agg(*quantities)
    )


RESTATED_CARD_SALES_SQL = f"""
    SELECT upper(cardtype) AS card_type, {MONTH_KEY_SQL},
           count(*) FILTER (NOT is_later) AS quantity_before, count(*) FILTER (is_later) AS quantity_after
    FROM sales_salesorderheader sale
    JOIN (
        SELECT creditcardid, cardtype, false AS is_later FROM sales_creditcard
        UNION ALL
        SELECT creditcardid, cardtype, true FROM {LATER_CARDS}
    ) card ON card.creditcardid = coalesce(sale.creditcardid, -1)
    GROUP BY ALL"""


def roll_back_and_rerun(
    spark: SparkSession, data_dir: str, run_time: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Return each table's state after two runs, after rolling back the second, and after the next run."""
    lake = create_temp_lake(spark)
    extracts = ExtractFolder(spark, data_dir)

    def get_states(stage: str) -> DataFrame:
        return table_states(lake).select(F.lit(stage).alias("stage"), "*")

    for load in (
        Load(LoadMode.FULL, FIRST_LOAD_TIME),
        Load(LoadMode.INCREMENTAL, run_time),
    ):
        load.run(
            extracts.as_of(load.load_time), lake, EXTRACTED_TABLES
        ).raise_on_problems()
    # Materialize now, because the rollback replaces landing files that this DataFrame reads.
    loaded_df = materialize(get_states("loaded"), "loaded")
    undo_run(lake, run_time)
    rolled_back_df = get_states("undone")
    Load(LoadMode.INCREMENTAL, LAST_LOAD_TIME).run(
        extracts, lake, EXTRACTED_TABLES
    ).raise_on_problems()
    return loaded_df.union(rolled_back_df).union(get_states("reloaded"))


def _table_states_sql(
    stage: str, build_incoming_sql: Callable[[str], str], load_time: str
) -> str:
    """Return SQL for the table states after the first load and an incremental load of incoming rows at ``load_time``."""

    def build_state_sql(
        table_names: list[str], existing_sql: str, incoming_sql: str
    ) -> str:
        rows_sql = incremental_load_sql(
            f"(SELECT modifieddate, {FIRST_LOAD_SQL} AS last_update FROM {existing_sql})",
            f"(SELECT modifieddate, {load_time} FROM {incoming_sql})",
        )
        return f"""
            SELECT '{stage}' AS stage, unnest({table_names}) AS table_name, count(*) AS row_count,
                   max(modifieddate) AS last_modified, max(last_update) AS last_update
            FROM {rows_sql}"""

    def build_loaded_sql(name: str) -> str:
        return incremental_load_sql(first_load_sql(name), build_incoming_sql(name))

    table_queries = [
        build_state_sql(
            [n, f"bronze_{n}", f"silver_{n}"], first_load_sql(n), build_incoming_sql(n)
        )
        for n in EXTRACTED_TABLES
    ]
    report_queries = [
        build_state_sql(
            [f"gold_{name}"],
            f"({report_sql(name, first_load_sql)})",
            f"({report_sql(name, build_loaded_sql)})",
        )
        for name in GOLD_REPORTS
    ]
    return union_sql(table_queries + report_queries)


def _second_batch_sql(name: str) -> str:
    return f"(SELECT * FROM {source_sql(name)} WHERE arrived_at < {SECOND_LOAD_SQL})"


UNDONE_RUN_SQL = union_sql(
    [
        _table_states_sql("loaded", _second_batch_sql, SECOND_LOAD_SQL),
        _table_states_sql("undone", first_load_sql, SECOND_LOAD_SQL),
        _table_states_sql("reloaded", source_sql, LAST_LOAD_SQL),
    ]
)
