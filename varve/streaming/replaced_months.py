"""Handle month partitions in a landing folder that a backfill or full load may overwrite.

A stream reads an overwritten month's files as new rows, so a job that accumulates rows must first delete the data from
the old files. All old files are removed before any new one appears, so the target table tracks one sentinel file per
month. A month counts as replaced when its sentinel is missing and its folder holds other files; all months do when no
sentinel remains. Otherwise, data is retained for a month that was only removed from landing.
"""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL, MONTH_KEY_COL
from varve.functions.months import shift_month
from varve.storage import Folder
from varve.tables.versioned import VersionedTable

LANDING_FILE = "_landing_file"
SENTINEL_FILES_PROPERTY = "landingFiles"


def with_landing_file(stream: DataFrame) -> DataFrame:
    """Add each row's source file path to a file stream."""
    return stream.select("*", F.col("_metadata.file_path").alias(LANDING_FILE))


def get_sentinel_files(batch: DataFrame) -> dict[str, str]:
    """Return one file per month partition in a batch. Files elsewhere are ignored, as they are not replaced by month."""
    month = F.regexp_extract(LANDING_FILE, rf"/{MONTH_KEY_COL}=(\d+-\d+)/[^/]+$", 1)
    files = (
        batch.select(LANDING_FILE)
        .distinct()
        .groupBy(month)
        .agg(F.min(LANDING_FILE))
        .collect()
    )
    return {month: unquote(path) for month, path in files if month}


def prepare_table_for_batch(
    table: VersionedTable,
    sentinel_files: dict[str, str],
    time_column: str = CHANGE_TIME_COL,
) -> VersionedTable:
    """Delete the rows of replaced months, record the incoming batch's ``sentinel_files``, and return the table.

    ``time_column`` determines a stored row's month. This is idempotent and safe to retry after a crash at any point.
    """
    stored_sentinels = json.loads(
        table.log.latest().properties.get(SENTINEL_FILES_PROPERTY, "{}")
    )
    missing_months = {
        month
        for month, path in stored_sentinels.items()
        if not Folder(table.spark, path).exists()
    }
    rewritten_months = {
        month
        for month in missing_months
        if Folder(table.spark, stored_sentinels[month].rpartition("/")[0]).names()
    }
    replaced_months = sorted(
        missing_months
        if missing_months == stored_sentinels.keys()
        else rewritten_months
    )
    retained_sentinels = {
        month: path
        for month, path in stored_sentinels.items()
        if month not in replaced_months
    }
    if replaced_months:
        range_predicates = (
            f"{time_column} >= '{m}-01' AND {time_column} < '{shift_month(m, 1)}-01'"
            for m in replaced_months
        )
        table.delete(" OR ".join(range_predicates))
    if sentinel_files | retained_sentinels != stored_sentinels:
        table.set_properties(
            {SENTINEL_FILES_PROPERTY: json.dumps(sentinel_files | retained_sentinels)}
        )
    return table
