"""Read a table's change data feed and apply it incrementally to downstream tables."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.columns import quoted, timestamp_literal
from varve.operators.latest import latest_whole_rows
from varve.operators.merge import CHANGE_TYPE_COL, DELETE, INSERT, adds_row
from varve.sources.literal import create_literal_df
from varve.tables.commits import CHANGE_FEED_PROPERTY, Commit, Progress, Segment
from varve.tables.schemas import require_same_types
from varve.tables.segments import PARTITION_VALUE, WRITE_ID, partition_value
from varve.tables.upserts import IS_PRESENT, add_totals, build_sync_rule
from varve.tables.versioned import VersionedTable

COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGED_IN_VERSION = "changed_in_version"

_FEED_COLUMNS = f"{CHANGE_TYPE_COL} string, {COMMIT_VERSION} bigint, {COMMIT_TIMESTAMP} timestamp_ntz"


class ChangeFeedDisabledError(ValueError):
    """Raised when changes are requested for a version that did not have the change feed enabled."""


class _SegmentEvent(NamedTuple):
    """A whole segment added or removed by a commit, or a change data segment if ``change_type`` is None."""

    segment: Segment
    partition_by: str | None
    change_type: str | None
    version: int
    committed_at: datetime

    def scan_key(self) -> tuple:
        """Return a grouping key for events that can share a scan.

        Partially rewritten segments are scanned separately because their remaining files differ between versions.
        """
        partial_scan_key = (
            (self.version, self.change_type) if self.segment.remaining else None
        )
        return self.change_type is None, self.partition_by, partial_scan_key


def read_changes(
    table: VersionedTable, start_version: int, end_version: int | None = None
) -> DataFrame:
    """Read the changes from ``start_version`` to ``end_version``, inclusive, using the end version's schema.

    Appends produce inserts. An overwrite or restore deletes every old row and inserts every new one.
    A merge, update or delete emits only the changed rows, and compaction emits none. Scans are shared
    across versions to keep the query plan small over many appends and merges.
    """
    end_commit = table.snapshot(end_version)
    events_by_scan = defaultdict(list)
    previous = (
        table.snapshot(start_version - 1)
        if table.snapshot(start_version).version
        else Commit()
    )
    for commit in map(table.snapshot, range(start_version, end_commit.version + 1)):
        if not commit.change_feed_on:
            raise ChangeFeedDisabledError(
                f"{CHANGE_FEED_PROPERTY} was not set at version {commit.version} of {table.path}"
            )
        require_same_types(end_commit.schema, previous.schema)
        for event in _iter_segment_events(previous, commit):
            events_by_scan[event.scan_key()].append(event)
        previous = commit

    feed_schema = StructType([*end_commit.schema, *StructType.fromDDL(_FEED_COLUMNS)])
    change_dfs = [
        _read_event_rows(table, events, end_commit.schema)
        for events in events_by_scan.values()
    ]
    return reduce(
        DataFrame.unionByName,
        change_dfs,
        create_literal_df(table.spark, [], feed_schema),
    )


def replicate(
    table: VersionedTable, replica: VersionedTable, key_cols: Sequence[str]
) -> None:
    """Apply pending changes from ``table`` to ``replica``. ``table`` must be unique on ``key_cols``.

    The replica has an extra ``changed_in_version`` column. The checkpoint is stored in the replica's own
    commit, so a restart resumes from the last applied version.
    """
    changes_df, progress = _read_pending_changes(table, replica)
    if changes_df is None:
        return
    latest_changes_df = latest_whole_rows(
        changes_df.withColumn(IS_PRESENT, adds_row()),
        key_cols,
        [COMMIT_VERSION, IS_PRESENT],
    )
    assignments = {
        name: f"source.{quoted(name)}"
        for name in table.snapshot(progress.position).schema.names
    }
    replica.merge(
        latest_changes_df,
        build_sync_rule(
            key_cols, {**assignments, CHANGED_IN_VERSION: f"source.{COMMIT_VERSION}"}
        ),
        progress,
    )


def maintain_totals(
    table: VersionedTable,
    totals_table: VersionedTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    count_col: str,
) -> None:
    """Incrementally update sums grouped by ``key_cols`` from pending changes. The result matches a full rebuild.

    ``compute_deltas`` maps rows to their key columns and measures, multiplying each measure by the ``sign``
    column: 1 for an added row and -1 for a removed row. ``count_col`` names the row count measure.
    """
    changes_df, progress = _read_pending_changes(table, totals_table)
    if changes_df is not None:
        signed_df = changes_df.withColumn("sign", F.when(adds_row(), 1).otherwise(-1))
        add_totals(
            totals_table, compute_deltas(signed_df), key_cols, count_col, progress
        )


def _read_pending_changes(
    table: VersionedTable, target: VersionedTable
) -> tuple[DataFrame | None, Progress]:
    """Return the changes not yet applied to ``target`` (None if it is up to date) and the new checkpoint.

    A target with no checkpoint gets the current snapshot as inserts instead of the full history.
    """
    latest = table.snapshot()
    progress = Progress(latest.table_id, latest.version)
    applied_version = target.position_of(progress.writer)
    if applied_version is None:
        insert_metadata = {
            CHANGE_TYPE_COL: F.lit(INSERT),
            COMMIT_VERSION: F.lit(latest.version).cast("bigint"),
            COMMIT_TIMESTAMP: timestamp_literal(latest.committed_at),
        }
        return table.read(latest.version).withColumns(insert_metadata), progress
    return (
        read_changes(table, applied_version + 1, latest.version)
        if applied_version < latest.version
        else None
    ), progress


def _iter_segment_events(previous: Commit, commit: Commit) -> Iterator[_SegmentEvent]:
    commit_info = (commit.version, commit.committed_at)
    if commit.changes is not None:
        for segment in commit.changes:
            yield _SegmentEvent(segment, commit.partition_by, None, *commit_info)
    else:
        is_full_overwrite = commit.operation in ("overwrite", "restore")
        unchanged_segments = (
            set()
            if is_full_overwrite
            else set(previous.segments) & set(commit.segments)
        )
        for snapshot, change_type in ((previous, DELETE), (commit, INSERT)):
            for segment in set(snapshot.segments) - unchanged_segments:
                yield _SegmentEvent(
                    segment, snapshot.partition_by, change_type, *commit_info
                )


def _read_event_rows(
    table: VersionedTable, events: list[_SegmentEvent], schema: StructType
) -> DataFrame:
    """Read the events' segments and add the change feed columns by joining to a small event lookup table."""
    segments = list({event.segment for event in events})
    if events[0].change_type is None:
        df = table.data.scan_changes(segments, schema)
        change_type_col = f"stored.{CHANGE_TYPE_COL}"
    else:
        df = table.data.scan(segments, schema)
        change_type_col = f"label.{CHANGE_TYPE_COL}"
    events_df = create_literal_df(
        table.spark,
        [
            (segment.write, segment.value, *feed_values)
            for segment, _, *feed_values in events
        ],
        f"write string, value string, {_FEED_COLUMNS}",
    )
    df = df.select("*", partition_value(events[0].partition_by))
    join_condition = F.expr(
        f"stored.{WRITE_ID} = label.write AND stored.{PARTITION_VALUE} <=> label.value"
    )
    return (
        df.alias("stored")
        .join(events_df.alias("label"), join_condition)
        .selectExpr(
            *[f"stored.{quoted(name)}" for name in schema.names],
            change_type_col,
            COMMIT_VERSION,
            COMMIT_TIMESTAMP,
        )
    )
