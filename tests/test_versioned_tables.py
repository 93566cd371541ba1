"""Tests for time travel, schema evolution, merges and maintenance of versioned tables."""

import shutil
from urllib.parse import unquote

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, to_multiset, connect_duckdb, list_files
from varve.functions.columns import MONTH_KEY_COL, with_month_key
from varve.operators.merge import MergeRule
from varve.queries import versions
from varve.sources.literal import create_literal_df
from varve.tables import inspection
from varve.tables.registration import register
from varve.tables.schemas import SchemaMismatchError
from varve.tables.upserts import build_upsert_latest_rule
from varve.tables.versioned import AmbiguousMergeError, VersionedTable

INITIAL_ROWS = [("A", 300), ("B", 250), ("C", 150)]
UPSERT_ROWS = [("B", 280), ("D", 250)]
MERGE_BY_NAME = MergeRule(on=["name"])


@pytest.fixture
def prices(spark):
    return lambda rows: create_literal_df(spark, rows, "name string, price int")


@pytest.fixture
def events(spark):
    def make_events(*rows):
        parsed_rows = [(key, at(timestamp)) for key, timestamp in rows]
        return with_month_key(
            create_literal_df(spark, parsed_rows, "id int, modifieddate timestamp_ntz")
        )

    return make_events


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a table")


@pytest.fixture
def monthly(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "monthly", MONTH_KEY_COL)


@pytest.fixture
def four_files(spark, table):
    """A table with ids 0 to 39 in four files of ten rows, all with value 0."""
    table.append(spark.range(0, 40, numPartitions=4).withColumn("value", F.lit(0)))
    return table


def test_time_travel_reads_every_version_by_path(spark, table, prices):
    table.append(prices(INITIAL_ROWS))
    table.append(prices(INITIAL_ROWS))
    table.overwrite(prices(UPSERT_ROWS))
    table.append(prices([]))
    table.restore(0)
    reopened = VersionedTable(spark, table.path)
    for version, rows in enumerate(
        (INITIAL_ROWS, INITIAL_ROWS * 2, UPSERT_ROWS, UPSERT_ROWS, INITIAL_ROWS)
    ):
        assert to_multiset(reopened.read(version)) == to_multiset(rows)
    assert to_multiset(reopened.read()) == to_multiset(INITIAL_ROWS)


def test_overwrite_can_read_from_target_table(table, prices):
    table.append(prices(INITIAL_ROWS))
    table.overwrite(table.read().filter("price >= 250"))
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS[:2])


def test_new_column_requires_merge_schema_and_rewrites_no_files(table, prices):
    table.append(prices(INITIAL_ROWS))
    files_before = list_files(table.path)
    extra_column_df = prices(UPSERT_ROWS).withColumn("stock", F.lit(1))
    with pytest.raises(SchemaMismatchError, match="stock"):
        table.append(extra_column_df)
    assert list_files(table.path) == files_before

    table.append(extra_column_df, merge_schema=True)
    assert files_before < list_files(table.path)
    assert to_multiset(table.read()) == to_multiset(
        [(*row, None) for row in INITIAL_ROWS] + [(*row, 1) for row in UPSERT_ROWS]
    )
    assert table.read(0).columns == ["name", "price"]


def test_append_rejects_column_type_change(table, prices):
    table.append(prices(INITIAL_ROWS))
    with pytest.raises(SchemaMismatchError, match="price"):
        table.append(
            prices(UPSERT_ROWS).withColumn("price", F.lit("free")), merge_schema=True
        )


def test_new_schema_requires_overwrite_schema_and_preserves_earlier_versions(
    spark, monthly, events, prices
):
    monthly.append(events((1, "2024-01-01")))
    table = VersionedTable(spark, monthly.path)
    with pytest.raises(SchemaMismatchError):
        table.overwrite(prices(INITIAL_ROWS))
    assert table.snapshot().version == 0

    table.overwrite(prices(INITIAL_ROWS), overwrite_schema=True)
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    assert to_multiset(table.read(0)) == to_multiset([(1, at("2024-01-01"), "2024-01")])


def test_failed_write_is_not_visible_to_readers(spark, four_files):
    failing_df = spark.range(0, 40, numPartitions=4).withColumn(
        "value", F.expr("IF(id < 39, 1, raise_error('lost'))")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        four_files.overwrite(failing_df)
    assert to_multiset(four_files.read()) == to_multiset((key, 0) for key in range(40))


def test_task_retry_does_not_double_count_rows(spark, monthly):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert (
        monthly.append(df.withColumn(MONTH_KEY_COL, F.lit("2024-01")), clustered=True)
        == 50_000
    )
    assert monthly.read().count() == 50_000


def test_merge_upserts_in_one_version(table, prices):
    table.append(prices(INITIAL_ROWS))
    table.merge(prices(UPSERT_ROWS), MERGE_BY_NAME)
    assert to_multiset(table.read(1)) == to_multiset(
        [("A", 300), ("B", 280), ("C", 150), ("D", 250)]
    )
    assert table.snapshot().rows_total == 4

    files_before = list_files(table.path)
    table.merge(prices(UPSERT_ROWS), MERGE_BY_NAME)
    assert list_files(table.path) == files_before
    assert to_multiset(table.read(2)) == to_multiset(table.read(1))


def test_ambiguous_merge_raises_without_committing(table, prices):
    table.append(prices([*INITIAL_ROWS, (None, 1)]))
    with pytest.raises(AmbiguousMergeError) as exc_info:
        table.merge(
            prices([("B", 1), ("B", 1), ("D", 1), ("D", 2), (None, 1), (None, 2)]),
            MERGE_BY_NAME,
        )
    assert to_multiset(exc_info.value.keys) == to_multiset([("B", 2, 1)])
    assert table.snapshot().version == 0


def test_dml_rewrites_only_affected_files(spark, four_files):
    files_before = list_files(four_files.path)
    four_files.merge(
        create_literal_df(spark, [(3, 1), (99, 1)], "id bigint, value int"),
        MergeRule(on=["id"]),
    )
    rewritten_df = spark.read.parquet(
        *map(str, list_files(four_files.path) - files_before)
    )
    assert {row.id for row in rewritten_df.collect()} == {*range(10), 99}

    four_files.update({"value": "value + 2"}, "id IN (3, 15)")
    four_files.delete("id BETWEEN 20 AND 35")
    expected = {**dict.fromkeys([*range(20), *range(36, 40)], 0), 3: 3, 15: 2, 99: 1}
    assert to_multiset(four_files.read()) == to_multiset(expected.items())
    assert four_files.snapshot().rows_total == len(expected)
    assert to_multiset(four_files.read(0)) == to_multiset((key, 0) for key in range(40))


@pytest.mark.parametrize("source", [[], [(None, 1)], [(None, 1), (39, 1)]])
def test_grouped_merge_matches_null_key_in_any_file(spark, four_files, source):
    four_files.append(create_literal_df(spark, [(None, 0)], "id bigint, value int"))
    four_files.merge(
        create_literal_df(spark, source, "id bigint, value int"),
        MergeRule(on=["id"], grouped=True),
    )
    assert to_multiset(four_files.read()) == to_multiset(
        {**dict.fromkeys([None, *range(40)], 0), **dict(source)}.items()
    )


def test_read_skips_replaced_files(four_files):
    (first_file,) = list_files(four_files.path, "part-00000-*")
    four_files.delete("id = 0")
    # Deliberately corrupt the replaced file so that reading it would fail.
    first_file.write_bytes(b"not Parquet")
    assert four_files.read().agg(F.sum("id")).first()[0] == sum(range(40))


def test_delete_across_over_1000_files_preserves_unaffected_files(
    spark, table, configure
):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": 2,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4,
        }
    )
    table.append(spark.range(0, 2200, numPartitions=4))
    files_before = set(table.read().inputFiles())
    configure({"spark.sql.files.maxRecordsPerFile": 0})
    table.delete("id < 2100 AND id % 2 = 0")
    assert (
        len(files_before),
        len(files_before.intersection(table.read().inputFiles())),
    ) == (1100, 50)
    assert to_multiset(table.read()) == to_multiset(
        (key,) for key in range(2200) if key >= 2100 or key % 2
    )
    assert len(table.snapshot().to_json()) < 1000


def test_merge_range_partitions_files_by_key(spark, table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table.append(spark.range(1000).selectExpr("id", "0 AS value").repartition(4))
    table.merge(
        spark.range(0, 1200, 7).selectExpr("id", "1 AS value"), MergeRule(on=["id"])
    )
    rows_per_file = (
        spark.read.parquet(unquote(file)).collect()
        for file in table.read().inputFiles()
    )
    keys_per_file = sorted([row.id for row in rows] for rows in rows_per_file)
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) == 4 and keys == sorted(keys)


def test_upsert_moves_row_across_partitions_and_ignores_stale_updates(monthly, events):
    monthly.merge(
        events((1, "2024-01-05"), (2, "2024-02-05")),
        build_upsert_latest_rule(["id"], ["modifieddate"]),
    )
    monthly.merge(
        events((1, "2024-03-05"), (2, "2024-01-05")),
        build_upsert_latest_rule(["id"], ["modifieddate"]),
    )
    assert to_multiset(monthly.read().select("id", MONTH_KEY_COL)) == to_multiset(
        [(1, "2024-03"), (2, "2024-02")]
    )


def test_watermark_reflects_deletes_partition_replacements_and_restores(
    monthly, events
):
    assert monthly.watermark() is None
    monthly.append(
        events((1, "2024-01-05"), (2, "2024-02-05"), (3, "2024-02-06 01:02:03.000004"))
    )
    assert monthly.watermark() == at("2024-02-06 01:02:03.000004")
    monthly.delete("id = 3")
    assert monthly.watermark() == at("2024-02-05")
    monthly.replace_partitions(events(), ["2024-02"])
    assert monthly.watermark() == at("2024-01-05")
    monthly.delete("true")
    assert monthly.watermark() is None
    monthly.restore(1)
    assert monthly.watermark() == at("2024-02-05")


def test_read_after_watermark_prunes_earlier_writes_and_partitions(monthly, events):
    monthly.append(events((1, "2024-01-05"), (2, "2024-02-05")))
    monthly.append(events((3, "2024-01-06"), (4, "2024-02-06")))
    incremental_df = monthly.read(after=at("2024-02-05"))
    assert [row.id for row in incremental_df.collect()] == [4]
    assert len(incremental_df.inputFiles()) == 1


def test_replace_partitions_preserves_files_in_other_partitions(monthly, events):
    monthly.append(events((1, "2024-01-05"), (2, "2024-02-05"), (3, "2024-03-05")))
    (january_file,) = [
        file for file in monthly.read().inputFiles() if "2024-01" in file
    ]
    assert (
        monthly.replace_partitions(
            events((4, "2024-01-09"), (5, "2024-02-09")), ["2024-02", "2024-03"]
        )
        == 1
    )
    assert to_multiset(monthly.read().select("id")) == to_multiset([(1,), (5,)])
    assert january_file in monthly.read().inputFiles()
    assert (monthly.snapshot().version, monthly.snapshot().rows_total) == (1, 2)


@pytest.mark.parametrize("partition_by", [None, "shelf"])
def test_registered_table_matches_current_version(
    spark, tmp_path, four_files, partition_by
):
    table = VersionedTable(spark, tmp_path / "a stock", partition_by)
    name = f"stock_by_{partition_by}"
    df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, 'a/b', NULL) AS shelf"
    )
    for operation in (
        lambda: table.create(df.schema),
        lambda: table.append(df, clustered=True),
        lambda: table.merge(
            spark.range(3, 5).selectExpr("id", "'c' AS shelf"), MergeRule(on=["id"])
        ),
        lambda: table.append(df.withColumn("units", F.lit(1)), merge_schema=True),
        lambda: table.restore(1),
    ):
        operation()
        register(table, name)
        assert to_multiset(spark.table(name)) == to_multiset(table.read())
    with pytest.raises(ValueError, match="already registered"):
        register(four_files, name)


def test_properties_persist_across_commits(spark, tmp_path, prices):
    VersionedTable(spark, tmp_path, properties={"layer": "bronze"}).append(
        prices(INITIAL_ROWS)
    )
    table = VersionedTable(spark, tmp_path)
    table.set_properties({"owner": "sales"})
    table.overwrite(prices([]))
    assert inspection.property_value(table, "layer") == "bronze"
    assert inspection.property_value(table, "colour") is None
    properties_df = inspection.properties(table).select(
        "property_key", "property_value", "row_count", "size_bytes"
    )
    assert to_multiset(properties_df) == to_multiset(
        [("layer", "bronze", 0, 0), ("owner", "sales", 0, 0)]
    )


def test_compaction_writes_one_file_per_month(spark, medium_extracts):
    months = versions.compaction(spark, medium_extracts).collect()
    totals_sql = "SELECT strftime(modifieddate, '%Y-%m'), count(*), sum(orderqty) FROM sales_salesorderdetail GROUP BY ALL"
    assert to_multiset(month[:3] for month in months) == to_multiset(
        connect_duckdb(medium_extracts).execute(totals_sql).fetchall()
    )
    assert {month.files_after for month in months} == {1}
    assert max(month.files_before for month in months) == 3


def test_history_reports_row_counts_per_commit(spark, awkward_extracts):
    batch_sizes_sql = "SELECT count(*) FROM price_list GROUP BY IF(batch_no IN (0, 1, 2), batch_no, 3) ORDER BY max(batch_no)"
    a, b, c, d = (
        size
        for (size,) in connect_duckdb(awkward_extracts)
        .execute(batch_sizes_sql)
        .fetchall()
    )
    commits = versions.history(spark, awkward_extracts).collect()
    assert [commit[:5] for commit in commits] == [
        (4, "overwrite", a, c + d, a),
        (3, "append", d, 0, c + d),
        (2, "overwrite", c, a + b, c),
        (1, "append", b, 0, a + b),
        (0, "append", a, 0, a),
    ]
    commit_times = [commit.committed_at for commit in commits]
    assert commit_times == sorted(commit_times, reverse=True)


def test_details_describe_current_version(spark, awkward_extracts):
    (row_count,) = (
        connect_duckdb(awkward_extracts)
        .execute("SELECT count(*) FROM sales_customer")
        .fetchone()
    )
    details_df = versions.detail_properties(spark, awkward_extracts).withColumn(
        "size_bytes", F.expr("size_bytes > 0")
    )
    properties = [("enableChangeDataFeed", "true"), ("layer", "bronze")]
    assert to_multiset(details_df) == to_multiset(
        (*entry, 1, MONTH_KEY_COL, row_count, True) for entry in properties
    )
