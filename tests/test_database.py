"""Tests for JDBC database reads and writes."""

import uuid
from decimal import Decimal

import pytest

from tests.support import at, to_multiset
from varve.operators.watermarks import filter_changed_in_months
from varve.plans.lake import Lake
from varve.plans.loads import Load, LoadMode
from varve.sources.database import SETTINGS_PREFIX, Database
from varve.sources.literal import create_literal_df

SCHEMA = "id bigint, amount decimal(18,4), remarks string, modifieddate timestamp_ntz"
ROWS = [
    (None, None, None, at("2024-08-01")),
    (-7, Decimal("0.0001"), "", at("2024-09-01 10:00:00.000001")),
    *[
        (
            3,
            Decimal("99999999999999.9999"),
            "é" * 40_000,
            at("2024-09-01 10:00:00.000002"),
        )
    ]
    * 2,
    (2**62, Decimal(-1), "'", at("2024-10-01")),
    (5, None, None, None),
]


@pytest.fixture
def filled(spark, database):
    database.append(create_literal_df(spark, ROWS, SCHEMA), "sales.currency")
    return database


def test_partitioned_read_preserves_all_rows_and_values(filled):
    df = filled.read("sales_currency")
    assert df.rdd.getNumPartitions() == filled.connections
    assert to_multiset(df) == to_multiset(ROWS)


@pytest.mark.parametrize("key", ["IF(id % 2 = 0, 7, id)", "string(id)"])
def test_read_partitions_by_modified_date_for_skewed_or_non_integer_key(
    spark, database, key
):
    timestamp_expr = (
        "IF(id = 4, NULL, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)))"
    )
    input_df = spark.range(1000).selectExpr(
        f"{key} AS code", f"{timestamp_expr} AS modifieddate"
    )
    database.append(input_df, "visits")
    result_df = database.read("visits")
    assert to_multiset(result_df) == to_multiset(input_df)
    assert max(to_multiset(result_df.selectExpr("spark_partition_id()")).values()) < 300


def test_watermark_filter_is_pushed_down(filled):
    df = filled.read("sales_currency", after=at("2024-09-01 10:00:00.000001"))
    assert to_multiset(df) == to_multiset(ROWS[2:5])
    assert "Filter " not in df._jdf.queryExecution().executedPlan().toString()
    assert filled.read("sales_currency", after=at("2024-10-01")).isEmpty()


def test_reads_single_month_for_backfill(filled):
    assert to_multiset(
        filter_changed_in_months(filled.read("sales_currency"), ["2024-09"])
    ) == to_multiset(ROWS[1:4])


def test_excludes_rows_modified_after_read_starts(spark, filled):
    df = filled.read("sales_currency")
    filled.append(
        create_literal_df(spark, [(4, None, None, at("2024-10-02"))], SCHEMA),
        "sales.currency",
    )
    assert to_multiset(df) == to_multiset(ROWS)


def test_reads_table_without_partition_column(spark, database):
    database.append(create_literal_df(spark, [("a",), (None,)], "code string"), "codes")
    assert to_multiset(database.read("codes")) == to_multiset([("a",), (None,)])


def test_load_handles_uppercase_database_identifiers(spark, database, tmp_path):
    database.execute("CREATE TABLE sales.currency (id INT, modifieddate TIMESTAMP)")
    lake = Lake(spark, tmp_path)
    for row_id, mode in enumerate((LoadMode.FULL, LoadMode.INCREMENTAL), 1):
        database.execute(
            f"INSERT INTO sales.currency VALUES ({row_id}, '2024-09-0{row_id} 00:00:00')"
        )
        Load(mode, at("2024-09-15")).run(
            database, lake, ["sales_currency"]
        ).raise_on_problems()
    assert to_multiset(lake.silver.read("sales_currency").select("id")) == to_multiset(
        [(1,), (2,)]
    )


def test_reads_session_config_and_omits_password_from_repr(spark, database, configure):
    assert Database.from_session(spark) is None
    # Dummy password used only in this test.
    options = {
        **database.options,
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "password": "made-up",
    }
    configure(
        {
            SETTINGS_PREFIX + key: value
            for key, value in {**options, "connections": 3}.items()
        }
    )
    configured_db = Database.from_session(spark)
    assert (configured_db.options, configured_db.connections) == (options, 3)
    assert "made-up" not in repr(configured_db)
    assert not configured_db.has_table("missing")


class DuplicatingDatabase(Database):
    """Database that simulates task retries by writing every row twice for the next ``doubled`` appends."""

    doubled = 0

    def append(self, df, table):
        super().append(df.union(df) if self.doubled > 0 else df, table)
        self.doubled -= 1
