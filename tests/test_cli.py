"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import shlex

import pytest

from tests.support import assert_matches_sql, at, to_multiset, connect_duckdb
from varve.cli import build_parser, main
from varve.plans.analyses import ANALYSES
from varve.plans.gold import GOLD_REPORTS
from varve.plans.lake import Lake
from varve.plans.loads import Load, LoadMode
from varve.queries import streams
from varve.queries.common import CURRENT_ORDERS_SQL
from varve.sources import catalog
from varve.sources.database import SETTINGS_PREFIX
from varve.sources.extracts import CAR_FEED, EXTRACTED_TABLES, ExtractFolder
from varve.tables.versioned import VersionedTable


def varve(command: str) -> int:
    return main(shlex.split(command))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, awkward_extracts):
    """Load a lake's layers with separate commands and return its root directory."""
    root = tmp_path_factory.mktemp("lake")
    load_command = f"load --lake {root} --mode full --load-time 2025-03-02T01:00+01:00"
    assert varve(f"{load_command} --layers landing --extracts {awkward_extracts}") == 0
    assert varve(f"{load_command} --layers bronze silver") == 0
    assert varve(f"{load_command} --layers gold") == 0
    return root


def test_layers_can_be_loaded_separately(spark, root):
    lake = Lake(spark, root)
    assert lake.silver.table_names() == sorted(EXTRACTED_TABLES)
    assert lake.gold.table_names() == sorted(GOLD_REPORTS)
    assert lake.gold.read("sales_by_country").first().last_update == at("2025-03-02")


def test_load_attempts_all_tables_before_reporting_failure(
    spark, tmp_path, awkward_extracts
):
    load_command = f"load --lake {tmp_path} --mode incremental --layers landing --extracts {awkward_extracts}"
    assert (
        varve(
            f"{load_command} --tables sales_currency sales_store --outcomes {tmp_path}/outcomes"
        )
        == 1
    )
    outcomes_df = (
        VersionedTable(spark, tmp_path / "outcomes")
        .read()
        .select("table_name", "status")
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [("sales_currency", "failed"), ("sales_store", "ok")]
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--mode full", "no database"),
        ("--mode backfill", "needs months"),
        ("--mode full --layers gold", "nothing"),
    ],
)
def test_load_reports_unmet_preconditions(spark, tmp_path, capsys, options, complaint):
    with pytest.raises(SystemExit, match="2"):
        varve(f"load --lake {tmp_path} {options}")
    assert complaint in capsys.readouterr().err


def test_backfill_syncs_months_reported_by_reconcile(
    spark, tmp_path, awkward_extracts, capsys
):
    source_snapshot = ExtractFolder(spark, awkward_extracts).as_of(at("2024-09-15"))
    Load(LoadMode.FULL, at("2024-09-15")).fill(
        Lake(spark, tmp_path).landing, source_snapshot, catalog.VERSION_KEYS
    )
    path_args = f"--lake {tmp_path} --extracts {awkward_extracts}"

    def reconcile_orders() -> list[str]:
        assert varve(f"reconcile {path_args}") == 0
        return (
            capsys.readouterr()
            .out.splitlines()[0]
            .removeprefix(f"{catalog.ORDERS}:")
            .split()
        )

    first_month, *_, last_month = reconcile_orders()
    backfill_args = f"--mode backfill --months {first_month} {last_month} --tables {catalog.ORDERS} --layers landing"
    assert varve(f"load {path_args} {backfill_args}") == 0
    assert reconcile_orders() == ["in", "sync"]


def test_lookback_load_deduplicates_row_versions(spark, tmp_path, awkward_extracts):
    for _ in range(2):
        assert (
            varve(
                f"lookback sales_customer --table {tmp_path} --extracts {awkward_extracts}"
            )
            == 0
        )
    versions_df = (
        VersionedTable(spark, tmp_path).read().select("customerid", "modifieddate")
    )
    assert_matches_sql(
        versions_df,
        "SELECT DISTINCT customerid, modifieddate FROM sales_customer",
        awkward_extracts,
    )


def test_sql_command_queries_across_layers(spark, root, tmp_path):
    query = "SELECT name FROM sales_store UNION ALL SELECT name FROM silver_sales_store"
    assert varve(f"sql --lake {root} '{query}' --append-to {tmp_path}") == 0
    names = Lake(spark, root).bronze.read(catalog.STORES).select("name").collect()
    assert to_multiset(VersionedTable(spark, tmp_path).read()) == to_multiset(names * 2)


@pytest.mark.parametrize("name", ANALYSES)
def test_every_report_can_be_built(spark, root, awkward_extracts, name):
    source_args = (
        f"--extracts {awkward_extracts}" if name.startswith("web_order") else ""
    )
    assert varve(f"report {name} --lake {root} {source_args}") == 0
    assert Lake(spark, root).gold.table(name).snapshot().rows_total > 0


def test_model_commands_write_results_to_gold(spark, root, tmp_path):
    assert (
        varve(
            f"model train-delays --lake {root} --model {tmp_path}/model --before 2024-09-15"
        )
        == 0
    )
    assert (
        varve(
            f"model score-delays --lake {root} --model {tmp_path}/model --since 2024-09-15"
        )
        == 0
    )
    assert varve(f"model forecast-demand --lake {root} --first-month 2024-10") == 0
    for name in ("delay_probabilities", "demand_forecast"):
        assert not Lake(spark, root).gold.read(name).isEmpty()


def test_table_maintenance_commands(spark, tmp_path, capsys):
    table = VersionedTable(spark, tmp_path / "table")
    table.append(spark.range(700, 703))
    varve(f"table set {table.path} enableChangeDataFeed true")
    table.append(spark.range(703, 705))
    for command in ("compact", "restore --version 0"):
        varve(f"table {command} {table.path}")
    varve(f"table replicate {table.path} {tmp_path}/copy --key id")
    assert to_multiset(
        VersionedTable(spark, tmp_path / "copy").read().select("id")
    ) == to_multiset(table.read(0))

    expected_outputs = {
        "show --version 2": "704",
        "history": "compact",
        "detail": "enableChangeDataFeed",
        "changes --from-version 4": "delete",
    }
    for command, expected_text in expected_outputs.items():
        varve(f"table {command} {table.path}")
        assert expected_text in capsys.readouterr().out


def test_landing_table_can_be_registered(spark, root):
    stores = Lake(spark, root).landing.table(catalog.STORES)
    assert varve(f"table register {stores.path} landed_stores") == 0
    assert to_multiset(spark.table("landed_stores")) == to_multiset(stores.read())


def test_all_layers_can_be_registered(spark, root):
    assert varve(f"register --lake {root} --database sales_lake") == 0
    assert to_multiset(spark.table("sales_lake.gold_sales_by_country")) == to_multiset(
        Lake(spark, root).gold.read("sales_by_country")
    )


def test_sql_file_gold_report_supports_load_undo_and_restate(
    spark, tmp_path, awkward_extracts, small_extracts
):
    query = "SELECT creditcardid, modifieddate FROM lake.`{layer_root}/silver_sales_creditcard`"
    (tmp_path / "cards.sql").write_text(query)
    lake_args = f"--lake {tmp_path}/lake"
    report_args = f"--sql-reports {tmp_path}/cards.sql"
    load_command = f"load {lake_args} --mode incremental --tables {catalog.CARDS} --extracts {awkward_extracts} {report_args}"
    gold = Lake(spark, tmp_path / "lake").gold
    assert (
        varve(f"{load_command} --load-time 2025-03-02")
        == varve(f"undo {lake_args} --load-time 2025-03-02")
        == 0
    )
    assert gold.read("cards").isEmpty()
    assert (
        varve(
            f"restate {catalog.CARDS} {lake_args} --extracts {small_extracts} {report_args}"
        )
        == 0
    )
    cards_df = gold.read("cards").select("creditcardid")
    assert_matches_sql(
        cards_df, "SELECT creditcardid FROM sales_creditcard", small_extracts
    )


def test_stream_runs_indefinitely_with_five_second_trigger_by_default():
    args = build_parser().parse_args(
        "stream cars-to-database --input in --table cars --checkpoint progress".split()
    )
    assert (args.every, args.until_caught_up) == ("5 seconds", False)


def test_car_streams_read_json_files(spark, tmp_path, database, configure):
    configure({f"{SETTINGS_PREFIX}url": database.options["url"]})
    (tmp_path / "in").mkdir()
    # Synthetic test data; the second line is intentionally truncated.
    (tmp_path / "in" / "lot.json").write_text(
        '{"idcar": 1, "situation": "Sold"}\n{"idcar": 2, "na\n'
    )

    def run_stream(job: str, options: str) -> None:
        path_args = f"--input {tmp_path}/in --checkpoint {tmp_path}/{job}"
        assert varve(f"stream {job} {path_args} --until-caught-up {options}") == 0

    def read_rows(table_name: str, *columns: str):
        return to_multiset(
            VersionedTable(spark, tmp_path / table_name).read().select(*columns)
        )

    run_stream("cars-to-database", "--table cars")
    run_stream("cars-to-table", f"--table {tmp_path}/good --quarantine {tmp_path}/bad")
    run_stream("car-counts", f"--table {tmp_path}/counts")
    assert to_multiset(database.read("cars").select("idcar")) == to_multiset(
        [(1,), (None,)]
    )
    assert read_rows("good", "idcar", "file_name") == to_multiset([(1, "lot.json")])
    assert read_rows("bad", "reason") == to_multiset([("malformed",)])
    assert read_rows("counts", "situation", "line_count") == to_multiset([("sold", 1)])


def test_valid_and_quarantined_order_counts_sum_to_landing_count(spark, root, tmp_path):
    sink_args = f"--table {tmp_path}/good --quarantine {tmp_path}/bad --checkpoint {tmp_path}/progress"
    assert (
        varve(f"stream validated-orders --lake {root} {sink_args} --until-caught-up")
        == 0
    )
    output_count = sum(
        VersionedTable(spark, tmp_path / name).read().count()
        for name in ("good", "bad")
    )
    assert output_count == Lake(spark, root).landing.read(catalog.ORDERS).count()


PARQUET_STREAMS = {
    "latest-cars": streams.LATEST_CARS_SQL,
    "silver-orders": streams.SILVER_ORDERS_SQL,
    "current-orders": f"SELECT * FROM {CURRENT_ORDERS_SQL}",
    "country-sales": streams.DAILY_COUNTRY_SALES_SQL,
}


@pytest.mark.parametrize("job", PARQUET_STREAMS)
def test_parquet_streams_match_reference_sql(
    spark, root, tmp_path, awkward_extracts, job
):
    source_args = f"--lake {root}"
    expected_sql = PARQUET_STREAMS[job]
    if job == "latest-cars":
        ExtractFolder(spark, awkward_extracts).read(CAR_FEED).write.parquet(
            f"{tmp_path}/feed"
        )
        source_args = f"--input {tmp_path}/feed"
    options = f"--table {tmp_path}/table --checkpoint {tmp_path}/progress --max-files 4 --until-caught-up"
    assert varve(f"stream {job} {source_args} {options}") == 0
    result_df = VersionedTable(spark, tmp_path / "table").read()
    assert_matches_sql(
        result_df.select(connect_duckdb(awkward_extracts).sql(expected_sql).columns),
        expected_sql,
        awkward_extracts,
    )
