"""Tests for the row-level change data feed and the downstream tables that consume it."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from varve.operators.merge import INSERT, POSTIMAGE, MergeRule
from varve.queries import merges
from varve.sources.literal import create_literal_df
from varve.tables.change_feed import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
)

MERGE_BY_ID = MergeRule(on=["id"])


@pytest.fixture
def stock(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "id int, shelf string, units int"
    )


def test_overwrite_emits_delete_for_every_existing_row(spark, awkward_extracts):
    changes_df = merges.changes_of_writes(spark, awkward_extracts)
    expected_sql = """
        SELECT entry_id, product_name, price, 'insert' AS _change_type,
               CAST(IF(batch_no IN (0, 1), batch_no, 2) AS BIGINT) AS _commit_version
        FROM price_list
        UNION ALL
        SELECT entry_id, product_name, price, 'delete', 2 FROM price_list WHERE batch_no IN (0, 1)"""
    assert_matches_sql(
        changes_df.drop(COMMIT_TIMESTAMP), expected_sql, awkward_extracts
    )
    timestamps_by_version_df = changes_df.groupBy(COMMIT_VERSION).agg(
        F.collect_set(COMMIT_TIMESTAMP)
    )
    commit_timestamps = [
        timestamp for _, (timestamp,) in sorted(timestamps_by_version_df.collect())
    ]
    assert commit_timestamps == sorted(commit_timestamps)
