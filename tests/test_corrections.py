"""Tests for materialised SQL reports, restatements and run rollbacks on a small lake."""

import pytest

from tests.support import at, to_multiset
from tests.test_loads import CURRENCIES, FakeCurrencySource, codes
from varve.functions.columns import LOAD_TIME_COL
from varve.plans.lake import Lake
from varve.plans.loads import Load, LoadMode
from varve.plans.restatement import restate
from varve.plans.sql_reports import gold_report_from_sql
from varve.plans.undo import CannotUndoError, undo_run

FIRST = at("2024-09-15")
SECOND = at("2024-09-22")
THIRD = at("2024-10-06")
REPORTS = {
    CURRENCIES: gold_report_from_sql(
        "SELECT code, modifieddate FROM facts.`{layer_root}/silver_sales_currency`"
    )
}


@pytest.fixture
def source(spark):
    return FakeCurrencySource(
        spark, ("a", "2024-07-01"), ("b", "2024-08-01"), ("c", "2024-09-01")
    )


@pytest.fixture
def lake(spark, tmp_path, source):
    lake = Lake(spark, tmp_path)
    load(lake, source, FIRST, LoadMode.FULL)
    return lake


def load(lake, source, load_time, mode=LoadMode.INCREMENTAL) -> None:
    Load(mode, load_time, reports=REPORTS).run(
        source, lake, [CURRENCIES]
    ).raise_on_problems()


def get_codes_across_layers(lake) -> set[str]:
    return set(map(codes, lake.layers))


def test_incremental_sql_report_does_not_read_older_partitions(tmp_path, lake, source):
    for file in (tmp_path / "silver").rglob("*.parquet"):
        # Intentionally corrupt the file with dummy bytes so that any read of it fails.
        file.write_bytes(b"not Parquet")
    source.rows.append(("d", "2024-09-20"))
    load(lake, source, SECOND)
    paths_before = set(tmp_path.rglob("*"))
    load(lake, source, THIRD)
    assert codes(lake.gold) == "abcd" and set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("kind", ["lake", "facts"])
def test_incremental_report_over_historical_rows_matches_full_rebuild(
    lake, source, kind
):
    query = f"""
        SELECT this.code, count(*) AS rows_so_far, this.modifieddate
        FROM lake.`{{layer_root}}/silver_sales_currency` AS earlier
        JOIN {kind}.`{{layer_root}}/silver_sales_currency` AS this ON earlier.modifieddate <= this.modifieddate
        GROUP BY ALL"""
    reports = {"running": gold_report_from_sql(query)}
    for row, load_time in ((("d", "2024-09-20"), SECOND), (("e", "2024-10-02"), THIRD)):
        source.rows.append(row)
        Load(LoadMode.INCREMENTAL, load_time, reports=reports).run(
            source, lake, [CURRENCIES]
        ).raise_on_problems()
    Load(LoadMode.BACKFILL, THIRD, ["2024-08"], reports=reports).fill(
        lake.gold, lake.silver, reports
    ).raise_on_problems()
    assert to_multiset(
        lake.gold.read("running").select("code", "rows_so_far")
    ) == to_multiset(zip("abcde", range(1, 6)))


@pytest.mark.parametrize(
    "text", ["SELECT 1", "SELECT * FROM lake.`{layer_root}/bronze_sales_store`"]
)
def test_sql_report_must_read_from_silver(text):
    with pytest.raises(ValueError, match="silver_"):
        gold_report_from_sql(text)


def test_restatement_applies_only_differences_and_resumes_after_interruption(
    spark, tmp_path, lake, source
):
    source.rows += [("d", "2024-09-20")] * 2
    load(lake, source, SECOND)
    july_files = {
        file
        for layer in lake.layers[:3]
        for file in layer.read(CURRENCIES).inputFiles()
        if "2024-07" in file
    }
    extract_df = FakeCurrencySource(
        spark, ("a", "2024-07-01"), ("x", "2024-09-01"), ("d", "2024-09-20")
    ).read(CURRENCIES)

    restate(lake, CURRENCIES, extract_df, THIRD, reports={})
    assert codes(lake.gold) == "abcdd"
    restate(
        lake, CURRENCIES, extract_df.selectExpr("*", "1 AS ignored"), THIRD, REPORTS
    )
    assert get_codes_across_layers(lake) == {"adx"}
    for layer in lake.layers[:3]:
        load_times_df = layer.read(CURRENCIES).select("code", LOAD_TIME_COL)
        assert to_multiset(load_times_df) == to_multiset(
            [("a", FIRST), ("d", SECOND), ("x", THIRD)]
        )
        assert july_files.intersection(layer.read(CURRENCIES).inputFiles())
    assert lake.gold.table(CURRENCIES).read(1).count() == 5

    paths_before = set(tmp_path.rglob("*"))
    restate(lake, CURRENCIES, extract_df, at("2025-01-01"), REPORTS)
    assert set(tmp_path.rglob("*")) == paths_before


def test_runs_are_undone_in_reverse_order_and_rows_can_be_reloaded(
    tmp_path, lake, source
):
    for row, load_time in ((("d", "2024-09-20"), SECOND), (("e", "2024-10-02"), THIRD)):
        source.rows.append(row)
        load(lake, source, load_time)
    with pytest.raises(CannotUndoError, match="later run"):
        undo_run(lake, SECOND)
    assert get_codes_across_layers(lake) == {"abcde"}

    undo_run(lake, THIRD)
    undo_run(lake, SECOND)
    paths_before = set(tmp_path.rglob("*"))
    undo_run(lake, SECOND)
    assert (
        get_codes_across_layers(lake) == {"abc"}
        and set(tmp_path.rglob("*")) == paths_before
    )
    assert lake.bronze.table(CURRENCIES).read(2).count() == 5

    load(lake, source, at("2024-10-13"))
    assert get_codes_across_layers(lake) == {"abcde"}


def test_undoing_initial_load_leaves_empty_tables(lake):
    undo_run(lake, FIRST)
    assert get_codes_across_layers(lake) == {""}


def test_undo_rejects_run_that_overwrote_rows(lake, source):
    load(lake, source, SECOND, LoadMode.FULL)
    with pytest.raises(CannotUndoError, match="replaced"):
        undo_run(lake, SECOND)
    assert get_codes_across_layers(lake) == {"abc"}
