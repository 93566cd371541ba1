"""Watermark filters for incremental loads, which read rows changed strictly after the latest loaded row."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import (
    CHANGE_TIME_COL,
    MONTH_KEY_COL,
    month_of,
    timestamp_literal,
)
from varve.functions.months import month_start, format_month, shift_month


def change_time() -> Column:
    """Return a row's source change time as a timestamp without time zone."""
    return F.expr(f"CAST({CHANGE_TIME_COL} AS TIMESTAMP_NTZ)")


def get_high_watermark(df: DataFrame) -> datetime | None:
    """Return the maximum change time in ``df``, or None if it is empty. Requires one scan and no shuffle."""
    latest_row = df.select(change_time().alias("time")).orderBy(F.desc("time")).first()
    return latest_row.time if latest_row else None


def filter_changed_after(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows changed strictly after ``watermark``, or all rows if there is no watermark.

    Also filters on the month key, if present, to enable partition pruning.
    """
    if watermark is None:
        return df
    if MONTH_KEY_COL in df.columns:
        df = df.filter(f"{MONTH_KEY_COL} >= '{format_month(watermark)}'")
    return df.filter(F.col(CHANGE_TIME_COL) > timestamp_literal(watermark))


def filter_changed_in_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Return the rows changed in ``months``, using filters that allow partition pruning or predicate pushdown."""
    if not months:
        return df.filter(F.lit(False))
    if MONTH_KEY_COL in df.columns:
        return df.filter(F.col(MONTH_KEY_COL).isin(*months))
    start = month_start(min(months))
    end = month_start(shift_month(max(months), 1))
    in_range = (F.col(CHANGE_TIME_COL) >= timestamp_literal(start)) & (
        F.col(CHANGE_TIME_COL) < timestamp_literal(end)
    )
    return df.filter(in_range & month_of(CHANGE_TIME_COL).isin(*months))
