"""Reconcile a table with a full extract in every layer and restate its dependent reports.

Watermark-based loads miss deletes and corrections that keep the same change time, and they append an updated row
alongside its old version. A full-row comparison against a full extract detects all three cases.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import (
    LOAD_TIME_COL,
    MONTH_KEY_COL,
    quoted,
    with_load_metadata,
    timestamp_literal,
    with_month_key,
)
from varve.plans.gold import GOLD_REPORTS, GoldReport
from varve.plans.lake import Lake, Layer
from varve.plans.loads import find_dependent_reports
from varve.plans.silver import silver_rule
from varve.storage import StagingPath, get_shared_folder
from varve.tables.commits import Progress

logger = logging.getLogger(__name__)


def restate(
    lake: Lake,
    name: str,
    extract_df: DataFrame,
    load_time: datetime,
    reports: Mapping[str, GoldReport] = GOLD_REPORTS,
) -> None:
    """Sync landing, bronze and silver with the distinct rows of ``extract_df``, then rebuild dependent reports.

    Columns that the lake does not have are ignored. Only changed month partitions are rewritten, and their unchanged
    rows keep their load timestamp. Each report is restated in one commit. If no row differs nothing is written, and an
    interrupted run can be resumed by rerunning it.
    """
    silver_table = lake.silver.table(name)
    progress_key = f"restatement of {silver_table.snapshot().table_id}"
    _replace_changed_partitions(lake.landing, name, extract_df, load_time)
    _replace_changed_partitions(lake.bronze, name, lake.landing.read(name), load_time)
    cleaned_df = silver_rule(name).apply(lake.bronze.read(name))
    _replace_changed_partitions(
        lake.silver,
        name,
        cleaned_df,
        load_time,
        Progress(progress_key, silver_table.snapshot().version),
    )

    # Silver and each report record the latest restatement in their own commits, so each is applied exactly once.
    latest_position = silver_table.position_of(progress_key)
    for report_name in find_dependent_reports([name], lake.silver, reports):
        gold_table = lake.gold.table(report_name)
        report = reports[report_name]
        if gold_table.position_of(progress_key) != latest_position:
            report_df = with_load_metadata(
                report.build(*map(lake.silver.read, report.inputs)), load_time
            )
            rows_written = gold_table.overwrite(
                report_df,
                overwrite_schema=True,
                progress=Progress(progress_key, latest_position),
            )
            logger.info("gold %s: %d rows written", report_name, rows_written)


def _replace_changed_partitions(
    layer: Layer,
    name: str,
    source_df: DataFrame,
    load_time: datetime,
    *progress: Progress,
) -> None:
    """Overwrite the month partitions in which the stored table differs from the distinct rows of ``source_df``."""
    target_df = layer.read(name)
    compare_cols = [
        quoted(column) for column in target_df.columns if column != LOAD_TIME_COL
    ]
    combined_df = target_df.select(
        *compare_cols, LOAD_TIME_COL, F.lit(False).alias("_wanted")
    ).union(with_month_key(source_df).select(*compare_cols, F.lit(None), F.lit(True)))
    comparison_df = combined_df.groupBy(*compare_cols).agg(
        F.coalesce(F.min(LOAD_TIME_COL), timestamp_literal(load_time)).alias(
            LOAD_TIME_COL
        ),
        F.expr("count_if(NOT _wanted) AS _copies"),
        F.expr("max(_wanted) AS _stays"),
    )
    with StagingPath(get_shared_folder(layer.spark), "restatement-") as staging:
        comparison_df = staging.hold(comparison_df)
        changed_months = (
            comparison_df.filter("_copies != int(_stays)")
            .agg(F.collect_set(MONTH_KEY_COL))
            .first()[0]
        )
        if changed_months:
            restated_df = comparison_df.filter("_stays").select(
                *map(quoted, target_df.columns)
            )
            layer.table(name).replace_partitions(restated_df, changed_months, *progress)
    logger.info("%s %s: %d months restated", layer.name, name, len(changed_months))
