"""Tests for month-partitioned Parquet folders and their catalog registration."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, list_files
from varve.functions.columns import MONTH_KEY_COL, with_month_key
from varve.sources.literal import create_literal_df
from varve.tables.month_folder import MonthFolder
from varve.tables.registration import register_folder
from varve.tables.schemas import SchemaMismatchError


@pytest.fixture
def days(spark):
    return lambda *dates: with_month_key(
        create_literal_df(
            spark, [(at(date),) for date in dates], "modifieddate timestamp_ntz"
        )
    )


@pytest.fixture
def folder(spark, tmp_path):
    return MonthFolder(spark, tmp_path / "folder")


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    folder, days, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    folder.overwrite(days("2024-01-05", "2024-03-05"))
    folder.overwrite(days("2024-02-05"))
    assert to_multiset(folder.read()) == to_multiset(days("2024-02-05"))
    assert folder.watermark() == at("2024-02-05")


def test_empty_folder_preserves_schema(folder, days):
    assert not folder.exists()
    assert folder.overwrite(days()) == 0
    assert folder.read().dtypes == [
        ("modifieddate", "timestamp_ntz"),
        (MONTH_KEY_COL, "string"),
    ]
    assert folder.watermark() is None


def test_empty_append_writes_no_files(folder, days):
    folder.append(days("2024-01-05"))
    files_before = list_files(folder.path, "*")
    assert folder.append(days()) == 0
    assert list_files(folder.path, "*") == files_before


def test_older_rows_do_not_lower_the_watermark(spark, folder, days):
    folder.append(days("2024-03-05"))
    folder.append(days("2024-01-05"))
    assert folder.watermark() == at("2024-03-05")
    assert len(folder.read(after=at("2024-02-01")).inputFiles()) == 1
    assert to_multiset(spark.read.parquet(folder.path)) == to_multiset(
        days("2024-01-05", "2024-03-05")
    )


def test_new_column_requires_merge_schema(folder, days):
    folder.append(days("2024-01-05"))
    evolved_df = days("2024-02-05").withColumn("note", F.lit("new"))
    with pytest.raises(SchemaMismatchError):
        folder.append(evolved_df)
    folder.append(evolved_df, merge_schema=True)
    assert to_multiset(folder.read().select(MONTH_KEY_COL, "note")) == to_multiset(
        [("2024-01", None), ("2024-02", "new")]
    )


def test_replace_partitions_clears_requested_months_without_new_rows(folder, days):
    folder.append(days("2024-01-05", "2024-02-05", "2024-03-05"))
    assert (
        folder.replace_partitions(
            days("2024-01-09", "2024-02-09"), ["2024-02", "2024-03"]
        )
        == 1
    )
    assert to_multiset(folder.read()) == to_multiset(days("2024-01-05", "2024-02-09"))
    assert folder.watermark() == at("2024-02-09")


def test_externally_written_folder_supports_watermark_and_append(folder, days):
    days("2024-01-05", "2024-03-05").write.partitionBy(MONTH_KEY_COL).parquet(
        folder.path
    )
    assert folder.watermark() == at("2024-03-05")
    folder.append(days("2024-02-05"))
    assert (folder.read().count(), folder.watermark()) == (3, at("2024-03-05"))


def test_append_to_unpartitioned_folder_raises(folder, days):
    days("2024-01-05").write.parquet(folder.path)
    with pytest.raises(SchemaMismatchError, match="not partitioned"):
        folder.append(days("2024-02-05"))


def test_reregistering_makes_appended_rows_visible(spark, folder, days, tmp_path):
    table_name = f"days_{uuid.uuid4().hex}"
    folder.append(days("2024-01-05"))
    register_folder(folder, table_name)
    assert spark.table(table_name).count() == 1
    folder.append(days("2024-01-06", "2024-02-05"))
    register_folder(folder, table_name)
    assert to_multiset(spark.table(table_name)) == to_multiset(folder.read())

    with pytest.raises(ValueError, match="already registered"):
        register_folder(MonthFolder(spark, tmp_path / "other"), table_name)
