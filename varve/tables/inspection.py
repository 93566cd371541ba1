"""Expose a versioned table's history, details and properties as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import timestamp_literal
from varve.tables.segments import PARTITION_VALUE
from varve.tables.versioned import VersionedTable

_COMMIT_FIELDS = (
    "version bigint, operation string, rows_added bigint, rows_removed bigint, rows_total bigint, "
    "committed_at timestamp_ntz"
)


def describe_history(table: VersionedTable) -> DataFrame:
    """Return one row per commit, newest first. Timestamps are in UTC.

    ``mode`` is the operation name, except that a restore is reported as ``overwrite`` since it also replaces all rows.
    """
    latest_version = table.snapshot().version
    commits_df = table.log.to_frame(_COMMIT_FIELDS).filter(
        F.col("version") <= latest_version
    )
    mode = F.expr("IF(operation = 'restore', 'overwrite', operation) AS mode")
    return commits_df.select("version", mode, *commits_df.columns[1:]).orderBy(
        F.desc("version")
    )


def describe_partitions(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Return ``file_count`` and ``size_bytes`` for each ``partition`` value at the given version."""
    files_df = table.data.files(table.snapshot(version))
    return files_df.groupBy(F.col(PARTITION_VALUE).alias("partition")).agg(
        F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
    )


def describe_detail(table: VersionedTable) -> DataFrame:
    """Return a single-row summary of the current version: layout, row count, storage size and properties."""
    commit = table.snapshot()
    property_literals = [
        F.lit(text) for entry in commit.properties.items() for text in entry
    ]
    return table.data.files(commit).agg(
        F.lit(table.path).alias("location"),
        F.lit(commit.version).cast("bigint").alias("version"),
        timestamp_literal(commit.committed_at).alias("committed_at"),
        F.lit(commit.partition_by).cast("string").alias("partition_column"),
        F.lit(commit.rows_total).cast("bigint").alias("row_count"),
        F.count("*").alias("file_count"),
        F.expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
        F.create_map(*property_literals).cast("map<string,string>").alias("properties"),
    )


def properties(table: VersionedTable) -> DataFrame:
    """Return one row per table property, with ``property_key``, ``property_value`` and the table details."""
    entries = F.explode("properties").alias("property_key", "property_value")
    return describe_detail(table).select(entries, "*").drop("properties")


def property_value(table: VersionedTable, key: str) -> str | None:
    """Return a table property at the current version, or None if it is not set."""
    return table.snapshot().properties.get(key)
