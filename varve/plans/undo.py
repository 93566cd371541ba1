"""Roll back the latest incremental run in every layer so that the next run reloads its rows."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from varve.functions.columns import LOAD_TIME_COL, MONTH_KEY_COL, timestamp_literal
from varve.operators.watermarks import filter_changed_in_months
from varve.plans.lake import Lake, Layer
from varve.plans.loads import Load
from varve.sources.literal import create_literal_df
from varve.storage import StagingPath, get_shared_folder
from varve.tables.commits import Commit
from varve.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)


class CannotUndoError(ValueError):
    """Raised when the run is not the latest or replaced rows that landing cannot restore. The lake is left unchanged."""


def undo_run(lake: Lake, run_time: datetime) -> None:
    """Restore every table to its state before the run with load time ``run_time``.

    The run's rows are identified by load timestamp, so the source is not read. Versioned tables are restored as a new
    version without copying data; in landing, the affected month partitions are rewritten without the run's rows.
    Unaffected tables are skipped, so the rollback is idempotent and can be rerun to finish an interrupted one.

    Raises:
        CannotUndoError: If a later run has written rows, or this run replaced existing rows.
    """
    tables = [
        layer.table(name)
        for layer in (lake.gold, lake.silver, lake.bronze)
        for name in layer.table_names()
    ]
    restore_points = [
        (table, _find_commit_before_run(table, run_time)) for table in tables
    ]
    months_by_table = _get_landing_months_for_run(lake.landing, run_time)

    for table, commit in restore_points:
        if commit.version == table.snapshot().version:
            continue
        if commit.exists:
            table.restore(commit.version)
        else:
            table.overwrite(create_literal_df(lake.spark, [], table.snapshot().schema))
        logger.info("%s: restored", table.path)

    def roll_back_landing_table(name: str) -> None:
        landing_table = lake.landing.table(name)
        is_from_run = F.col(LOAD_TIME_COL).eqNullSafe(timestamp_literal(run_time))
        remaining_df = filter_changed_in_months(
            landing_table.read(), months_by_table[name]
        ).filter(~is_from_run)
        with StagingPath(get_shared_folder(lake.spark), "undo-") as staging:
            landing_table.replace_partitions(
                staging.hold(remaining_df), months_by_table[name]
            )
        logger.info(
            "%s: %d months rewritten", landing_table.path, len(months_by_table[name])
        )

    with ThreadPoolExecutor(Load.parallel_tables) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(lake.spark)(roll_back_landing_table), name
            )
            for name in months_by_table
        ]
    for future in futures:
        future.result()


def _find_commit_before_run(table: VersionedTable, run_time: datetime) -> Commit:
    """Return the latest commit with no rows from the run, using only commit metadata."""
    commit = table.snapshot()
    while (last_load_time := commit.last_load()) and last_load_time >= run_time:
        if last_load_time > run_time:
            raise CannotUndoError(
                f"{table.path} holds rows of the later run at {last_load_time}; undo that first"
            )
        if (
            commit.operation in ("overwrite", "replace_partitions")
            and commit.rows_removed
        ):
            raise CannotUndoError(
                f"The run replaced rows of {table.path}; only an incremental run can be undone"
            )
        version = commit.version - 1 if commit.restored is None else commit.restored
        commit = table.snapshot(version) if version >= 0 else Commit()
    return commit


def _get_landing_months_for_run(
    landing: Layer, run_time: datetime
) -> dict[str, list[str]]:
    """Return the months containing the run's rows, by table. Parquet statistics let Spark skip other runs' files."""
    names = landing.table_names()
    metadata_dfs = [
        landing.read(name).select(
            F.lit(name).alias("name"), MONTH_KEY_COL, LOAD_TIME_COL
        )
        for name in names
    ]
    if not metadata_dfs:
        return {}
    recent_df = reduce(DataFrame.union, metadata_dfs).filter(
        F.col(LOAD_TIME_COL) >= timestamp_literal(run_time)
    )
    table_summaries = (
        recent_df.groupBy("name")
        .agg(F.collect_set(MONTH_KEY_COL), F.max(LOAD_TIME_COL))
        .collect()
    )
    for name, _, last_load_time in table_summaries:
        if last_load_time > run_time:
            raise CannotUndoError(
                f"{landing.path_of(name)} holds rows of the later run at {last_load_time}; undo that first"
            )
    return {name: months for name, months, _ in table_summaries}
