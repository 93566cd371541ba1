"""Measure the late-arriving rows that a strict watermark misses and the drift they cause."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.columns import (
    ARRIVAL_TIME_COL,
    CHANGE_TIME_COL,
    MONTH_KEY_COL,
    quoted,
    with_month_key,
)
from varve.operators.joins import lookup_join
from varve.operators.watermarks import filter_changed_in_months
from varve.storage import materialize


def missed_by_weekly_runs(
    tables: Mapping[str, DataFrame], run_day: str = "Sunday"
) -> DataFrame:
    """Return the watermark and the arrived and missed row counts per table and weekly run at 00:00.

    Each row is assigned to the first run strictly after its arrival. The watermarks, one row per table and week,
    are materialized first so Spark knows they are small enough to broadcast, which avoids shuffling the rows.
    """
    run_at = F.next_day(ARRIVAL_TIME_COL, run_day).cast("timestamp_ntz").alias("run_at")
    arrivals_df = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("table_name"), run_at, CHANGE_TIME_COL)
            for name, df in tables.items()
        ),
    )
    prior_runs_window = (
        Window.partitionBy("table_name")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        arrivals_df.groupBy("table_name", "run_at")
        .agg(F.max(CHANGE_TIME_COL).alias("newest"))
        .select(
            "table_name",
            "run_at",
            F.max("newest").over(prior_runs_window).alias("watermark"),
        )
    )
    return (
        lookup_join(
            arrivals_df,
            materialize(watermarks_df, "watermarks"),
            ["table_name", "run_at"],
        )
        .groupBy("table_name", "run_at", "watermark")
        .agg(
            F.count("*").alias("rows_arrived"),
            F.expr(f"count_if({CHANGE_TIME_COL} <= watermark) AS rows_missed"),
        )
    )


def find_mismatched_months(
    source_df: DataFrame, layer_df: DataFrame, key_cols: Sequence[str]
) -> list[str]:
    """Return the months whose rows differ between the source and the layer and need a backfill.

    Rows with the same ``key_cols`` values must be exact duplicates. Each month is aggregated map-side to a
    count and a sum of key hashes, so individual rows are not shuffled.
    """
    return _collect_mismatched_months(
        _compare_monthly_checksums(source_df, layer_df, key_cols)
    )


def reconcile_months(
    source_df: DataFrame, layer_df: DataFrame, key_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return both row counts, the missing ``amount_col`` total and whether the layer has every row, per source month.

    Only mismatched months (see :func:`find_mismatched_months`) are reread. They are compared row by row, so
    an extra row never masks a missing one.
    """
    checksums_df = materialize(
        _compare_monthly_checksums(source_df, layer_df, key_cols), "monthly-balance"
    )
    months = _collect_mismatched_months(checksums_df)
    missing_df = (
        _union_source_and_layer(
            filter_changed_in_months(source_df, months),
            filter_changed_in_months(layer_df, months),
            [*key_cols, amount_col],
        )
        .groupBy(MONTH_KEY_COL, *key_cols, amount_col)
        .agg(F.expr("sum(in_source - in_layer) AS lost_copies"))
        .filter("lost_copies > 0")
        .groupBy(MONTH_KEY_COL)
        .agg(F.expr(f"coalesce(sum({quoted(amount_col)} * lost_copies), 0) AS lost"))
    )
    return lookup_join(
        checksums_df.filter("source_rows > 0"), missing_df, MONTH_KEY_COL
    ).select(
        MONTH_KEY_COL,
        "source_rows",
        "layer_rows",
        F.expr("CAST(coalesce(lost, 0) AS DECIMAL(28,4))").alias(
            f"missing_{amount_col}"
        ),
        F.col("lost").isNull().alias("in_sync"),
    )


def compute_report_drift(
    stored_df: DataFrame,
    rebuilt_df: DataFrame,
    key_cols: Sequence[str],
    quantity_col: str,
) -> DataFrame:
    """Return the keys whose ``quantity_col`` differs between a stored report and its rebuild. Missing rows count as 0."""
    return (
        stored_df.selectExpr(*key_cols, f"{quantity_col} AS stored", "0 AS rebuilt")
        .union(rebuilt_df.selectExpr(*key_cols, "0", quantity_col))
        .groupBy(*key_cols)
        .agg(
            F.sum("stored").alias("stored_quantity"),
            F.sum("rebuilt").alias("rebuilt_quantity"),
        )
        .filter("stored_quantity != rebuilt_quantity")
    )


def _compare_monthly_checksums(
    source_df: DataFrame, layer_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    key_hash = F.xxhash64(*key_cols).cast("decimal(20,0)")
    signed_hash = F.when(F.col("in_source") == 1, key_hash).otherwise(-key_hash)
    counts = F.sum("in_source").alias("source_rows"), F.sum("in_layer").alias(
        "layer_rows"
    )
    return (
        _union_source_and_layer(source_df, layer_df, key_cols)
        .groupBy(MONTH_KEY_COL)
        .agg(*counts, F.sum(signed_hash).alias("hash_gap"))
    )


def _collect_mismatched_months(checksums_df: DataFrame) -> list[str]:
    mismatched_df = (
        checksums_df.filter("source_rows != layer_rows OR hash_gap != 0")
        .select(MONTH_KEY_COL)
        .dropna()
    )
    return sorted(month for (month,) in mismatched_df.collect())


def _union_source_and_layer(
    source_df: DataFrame, layer_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    source_df, layer_df = (
        with_month_key(df).select(MONTH_KEY_COL, *columns)
        for df in (source_df, layer_df)
    )
    return source_df.selectExpr("*", "1 AS in_source", "0 AS in_layer").union(
        layer_df.selectExpr("*", "0", "1")
    )
