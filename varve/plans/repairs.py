"""Loads that recover late-arriving rows missed by a strict watermark."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from varve.functions.columns import with_load_metadata
from varve.functions.months import month_range
from varve.operators.latest import deduplicate_by_key
from varve.operators.watermarks import filter_changed_after, filter_changed_in_months
from varve.tables.upserts import find_missing_rows
from varve.tables.versioned import VersionedTable


def load_with_lookback(
    table: VersionedTable,
    source: DataFrame,
    key_cols: Sequence[str],
    lookback: timedelta,
    load_time: datetime,
) -> int:
    """Append the source rows changed after ``watermark - lookback`` that are missing from the table.

    ``key_cols`` identifies one version of a row, so rows with the same key have the same change time, and only
    the table's lookback window needs to be checked for duplicates. Returns the number of rows appended.
    """
    watermark = table.watermark()
    if watermark is None:
        new_rows_df = deduplicate_by_key(source, key_cols)
    else:
        lookback_start = watermark - lookback
        new_rows_df = find_missing_rows(
            filter_changed_after(source, lookback_start),
            table.read(after=lookback_start),
            key_cols,
        )
    return table.append(with_load_metadata(new_rows_df, load_time), skip_empty=True)


def backfill_months(
    table: VersionedTable,
    source: DataFrame,
    start_month: str,
    end_month: str,
    load_time: datetime,
) -> int:
    """Reload ``start_month`` to ``end_month`` (``yyyy-MM``, inclusive) in one commit. Other months are unchanged.

    Returns the number of rows in the reloaded partitions.
    """
    months = month_range(start_month, end_month)
    return table.replace_partitions(
        with_load_metadata(filter_changed_in_months(source, months), load_time), months
    )
