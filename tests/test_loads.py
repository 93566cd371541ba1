"""Tests for load behavior on reruns, interrupted writes and table failures."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, list_files
from varve.functions.columns import LOAD_TIME_COL, MONTH_KEY_COL, with_load_metadata
from varve.operators.watermarks import filter_changed_after
from varve.plans.gold import GOLD_INPUTS, gold_report
from varve.plans.lake import Lake
from varve.plans.loads import Load, LoadMode
from varve.plans.outcomes import LoadFailedError
from varve.plans.repairs import load_with_lookback
from varve.plans.silver import SILVER_RULES, silver_rule
from varve.plans.sql_reports import run_sql_report, run_sql_on_paths
from varve.sources import catalog
from varve.sources.catalog import TableSource
from varve.sources.extracts import ExtractFolder
from varve.sources.literal import create_literal_df
from varve.tables.versioned import VersionedTable

CURRENCIES = "sales_currency"
FULL = Load(LoadMode.FULL, at("2024-09-15"))
INCREMENTAL = Load(LoadMode.INCREMENTAL, at("2024-09-22"))


class FakeCurrencySource(TableSource):
    """In-memory source with a single currency table that tests can append rows to."""

    def __init__(self, spark, *rows):
        self.spark = spark
        self.rows = list(rows)
        self.new_columns = {}

    def read(self, name, after=None):
        if name != CURRENCIES:
            raise LookupError("no such table")
        parsed_rows = [(code, at(timestamp)) for code, timestamp in self.rows]
        df = create_literal_df(
            self.spark, parsed_rows, "code string, modifieddate timestamp_ntz"
        )
        return filter_changed_after(df.withColumns(self.new_columns), after)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


@pytest.fixture
def source(spark):
    return FakeCurrencySource(spark, ("a", "2024-08-01"), ("b", "2024-09-01"))


def codes(layer) -> str:
    return "".join(sorted(row.code for row in layer.read(CURRENCIES).collect()))


def test_every_catalog_table_has_a_silver_rule_and_unknown_names_raise(spark):
    assert (
        set(GOLD_INPUTS)
        < set(SILVER_RULES)
        == set(map(catalog.lake_name, catalog.SOURCE_TABLES))
    )
    for lookup in (
        silver_rule,
        gold_report,
        lambda name: run_sql_report(spark, name, "anywhere"),
    ):
        with pytest.raises(ValueError, match="nonsense"):
            lookup("nonsense")


def test_incremental_load_ingests_only_rows_after_watermark(lake, source):
    FULL.run(source, lake, [CURRENCIES])
    source.rows += [
        ("x", "2024-08-15"),
        ("y", "2024-09-01"),
        *[("c", "2024-09-01 00:00:00.000001")] * 2,
    ]
    outcomes = INCREMENTAL.run(source, lake, [CURRENCIES])
    assert [(outcome.rows_written, outcome.watermark) for outcome in outcomes] == [
        (2, at("2024-09-01"))
    ] * 3
    expected = [
        ("a", FULL.load_time),
        ("b", FULL.load_time),
        *[("c", INCREMENTAL.load_time)] * 2,
    ]
    assert to_multiset(
        lake.silver.read(CURRENCIES).select("code", LOAD_TIME_COL)
    ) == to_multiset(expected)


def test_incremental_load_populates_missing_or_empty_table(spark, lake, source):
    INCREMENTAL.run(FakeCurrencySource(spark), lake, [CURRENCIES]).raise_on_problems()
    assert codes(lake.silver) == ""
    INCREMENTAL.run(source, lake, [CURRENCIES])
    assert codes(lake.silver) == "ab"


def test_loads_are_idempotent(spark, lake, tmp_path, awkward_extracts):
    extracts = ExtractFolder(spark, awkward_extracts)
    table_names = gold_report("sales_per_card_type").inputs
    FULL.run(extracts, lake, table_names).raise_on_problems()
    report_before = to_multiset(lake.gold.read("sales_per_card_type"))
    paths_before = set(tmp_path.rglob("*"))
    INCREMENTAL.run(extracts, lake, table_names).raise_on_problems()
    assert set(tmp_path.rglob("*")) == paths_before
    FULL.run(extracts, lake, table_names).raise_on_problems()
    assert to_multiset(lake.gold.read("sales_per_card_type")) == report_before


def test_table_failure_is_logged_and_skips_only_downstream_tables(lake, source, caplog):
    with caplog.at_level(logging.INFO, "varve"):
        outcomes = FULL.run(source, lake, [catalog.STORES, CURRENCIES])
    assert [
        (outcome.table_name, outcome.status) for outcome in outcomes.problems()
    ] == [(catalog.STORES, status) for status in ("failed", "skipped", "skipped")]
    assert lake.silver.table_names() == [CURRENCIES]
    assert {
        "landing sales_store failed",
        "silver sales_currency: 2 rows written",
    } <= set(caplog.messages)
    with pytest.raises(
        LoadFailedError, match="sales_store: LookupError: no such table"
    ):
        outcomes.raise_on_problems()


def test_whole_layer_failure_skips_downstream_layers(lake, source):
    outcomes = FULL.run(source, lake, gold_report("sales_per_card_type").inputs)
    statuses = {(outcome.layer, outcome.status) for outcome in outcomes}
    assert statuses == {
        ("landing", "failed"),
        ("bronze", "skipped"),
        ("silver", "skipped"),
        ("gold", "skipped"),
    }


@pytest.mark.parametrize("landed", [slice(2, 3), slice(0, 3)])
def test_incremental_load_recovers_from_interrupted_landing_append(
    spark, lake, source, landed
):
    FULL.run(source, lake, [CURRENCIES])
    new_rows = [("c", "2024-09-02"), ("d", "2024-10-01"), ("d", "2024-10-01")]
    source.rows += new_rows
    landed_df = with_load_metadata(
        FakeCurrencySource(spark, *new_rows[landed]).read(CURRENCIES), at("2024-09-21")
    )
    landed_df.write.partitionBy(MONTH_KEY_COL).parquet(
        lake.landing.path_of(CURRENCIES), mode="append"
    )

    INCREMENTAL.run(source, lake, [CURRENCIES]).raise_on_problems()
    assert codes(lake.landing) == codes(lake.silver) == "abcdd"


def test_backfill_loads_late_rows_for_requested_months_into_every_layer(lake, source):
    FULL.run(source, lake, [CURRENCIES])
    source.rows += [("x", "2024-07-15"), ("c", "2024-08-15")]
    backfill = Load(LoadMode.BACKFILL, at("2024-10-01"), ["2024-08"])
    for _ in range(2):
        backfill.run(source, lake, [CURRENCIES]).raise_on_problems()
        assert codes(lake.landing) == codes(lake.bronze) == codes(lake.silver) == "abc"
    with pytest.raises(ValueError, match="needs months"):
        Load(LoadMode.BACKFILL, at("2024-10-01"))


def test_backfill_beyond_watermark_skips_no_rows(lake, source):
    FULL.run(source, lake, [CURRENCIES])
    source.rows += [
        ("c", "2024-09-20"),
        ("d", "2024-10-20"),
        ("e", "2024-11-20"),
        ("f", "2024-12-20"),
    ]
    Load(LoadMode.BACKFILL, at("2025-01-01"), ["2024-11"]).run(
        source, lake, [CURRENCIES]
    ).raise_on_problems()
    INCREMENTAL.run(source, lake, [CURRENCIES])
    assert codes(lake.silver) == "abcdef"


def test_loading_one_table_refreshes_dependent_reports(spark, lake, awkward_extracts):
    extracts = ExtractFolder(spark, awkward_extracts)
    FULL.run(extracts, lake, [catalog.CARDS]).raise_on_problems()
    assert lake.gold.table_names() == []
    FULL.run(extracts, lake, [catalog.ORDERS]).raise_on_problems()
    assert lake.gold.table_names() == ["sales_per_card_type"]


def test_new_source_column_requires_merge_schema(lake, source):
    FULL.run(source, lake, [CURRENCIES])
    source.rows.append(("c", "2024-09-20"))
    source.new_columns = {"symbol": F.lit("¢")}
    assert "symbol" in INCREMENTAL.run(source, lake, [CURRENCIES]).problems()[0].error
    Load(LoadMode.INCREMENTAL, at("2024-09-22"), merge_schema=True).run(
        source, lake, [CURRENCIES]
    ).raise_on_problems()
    assert to_multiset(
        lake.silver.read(CURRENCIES).select("code", "symbol")
    ) == to_multiset([("a", None), ("b", None), ("c", "¢")])


def test_lookback_loads_late_rows_within_window_once(spark, tmp_path, source):
    table = VersionedTable(spark, tmp_path, MONTH_KEY_COL)
    ten_days = at("2024-09-01") - at("2024-08-22")

    def run_load() -> int:
        return load_with_lookback(
            table, source.read(CURRENCIES), ["code"], ten_days, FULL.load_time
        )

    assert run_load() == 2
    source.rows += [("x", "2024-08-22"), ("c", "2024-08-23"), ("c", "2024-08-23")]
    assert (run_load(), run_load()) == (1, 0)
    assert table.snapshot().version == 1


def test_each_layer_can_have_its_own_root_path(spark, tmp_path, source):
    FULL.run(source, Lake(spark, f"{tmp_path}/{{layer}}/sales"), [CURRENCIES])
    table_paths = {
        Path(*file.relative_to(tmp_path).parts[:3]).as_posix()
        for file in list_files(tmp_path)
    }
    assert table_paths == {
        "landing/sales/sales_currency",
        "bronze/sales/bronze_sales_currency",
        "silver/sales/silver_sales_currency",
    }


def test_sql_resolves_folders_and_current_table_versions_by_path(spark, lake, source):
    FULL.run(source, lake, [CURRENCIES])
    FULL.run(source, lake, [CURRENCIES])
    tables_before = spark.catalog.listTables()
    query = f"""
        SELECT concat('{{', code, '}}') FROM lake.`{lake.landing.path_of(CURRENCIES)}`
        JOIN lake.`{lake.bronze.path_of(CURRENCIES)}` USING (code)"""
    assert to_multiset(run_sql_on_paths(spark, query)) == to_multiset(
        [("{a}",), ("{b}",)]
    )
    assert spark.catalog.listTables() == tables_before
