"""Versioned Parquet table with a commit log and time travel to any version."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.months import utc_now
from varve.operators import merge
from varve.operators.merge import MergeRule
from varve.operators.watermarks import filter_changed_after, get_high_watermark
from varve.storage import StagingPath, Folder
from varve.tables.commits import (
    Commit,
    CommitLog,
    Progress,
    Segment,
    UnknownVersionError,
)
from varve.tables.rewrites import find_merge_target_files, find_files_to_rewrite
from varve.tables.schemas import (
    SchemaMismatchError,
    require_same_columns,
    resolve_append_schema,
)
from varve.tables.segments import FilesBySegment, SegmentFolder


class AmbiguousMergeError(ValueError):
    """Multiple source rows match one target row. ``keys`` holds the ambiguous keys; the table is unchanged."""

    def __init__(self, path: str, keys: DataFrame):
        super().__init__(f"Several source rows match one row of {path}")
        self.keys = keys


class VersionedTable:
    """A versioned table identified only by its path.

    Each write runs a regular Spark job into a new directory, then adds one small commit file. Readers rely
    only on the commit log, so they never see a partial write. Data files are immutable.
    Concurrent writers are not supported.

    ``partition_by``, ``properties`` and ``key`` configure the table created by the first write. Files are
    range-partitioned by key, so merging a few keys rewrites only a few files; a table without a key adopts
    the key of its first merge. A write is a no-op if the table has already reached the given ``progress``.
    For ``clustered``, see :func:`varve.tables.writing.rebalance_for_write`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.log = CommitLog(Folder(spark, f"{self.path}/commits"))
        self.data = SegmentFolder(Folder(spark, f"{self.path}/data"))
        self._unborn = Commit(
            partition_by=partition_by, key=key, properties=dict(properties or {})
        )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self.log.latest().exists

    def snapshot(self, version: int | None = None) -> Commit:
        """Return the table state at ``version``, defaulting to the latest."""
        commit = self.log.latest() if version is None else self.log.at(version)
        if not commit.exists:
            raise UnknownVersionError(f"There is no table at {self.path}")
        return commit

    def read(
        self, version: int | None = None, after: datetime | None = None
    ) -> DataFrame:
        """Read a version with its own schema, optionally keeping only rows changed strictly later than ``after``."""
        commit = self.snapshot(version)
        return filter_changed_after(
            self.data.rows(commit.segments_after(after), commit.schema), after
        )

    def watermark(self) -> datetime | None:
        """Return the maximum change timestamp, or None if the table is empty.

        The commit log records it for each write. Only partially replaced segments need to be scanned.
        """
        commit = self.log.latest()
        recorded = commit.recorded_watermark()
        to_scan = commit.segments_after(recorded)
        if not to_scan:
            return recorded
        return (
            get_high_watermark(
                filter_changed_after(self.data.rows(to_scan, commit.schema), recorded)
            )
            or recorded
        )

    def may_have_rows_after(self, watermark: datetime) -> bool:
        """Return False if commit metadata shows that no row changed after ``watermark``."""
        return bool(self.snapshot().segments_after(watermark))

    def position_of(self, writer: str) -> int | None:
        """Return the last position committed by ``writer``, or None if there is none."""
        return self.log.latest().progress.get(writer)

    def create(self, schema: StructType) -> None:
        """Create an empty table at version 0 with the given schema, unless it already exists."""
        if not self.exists():
            self.commit(replace(self._unborn, schema=schema), "create", [])

    def append(
        self,
        df: DataFrame,
        *,
        merge_schema: bool = False,
        skip_empty: bool = False,
        clustered: bool = False,
        key: Sequence[str] = (),
        progress: Progress | None = None,
    ) -> int:
        """Append ``df`` in one commit and return the number of rows added. Existing files are not rewritten.

        New columns are rejected unless ``merge_schema`` is set, in which case they are null for existing rows.
        With ``skip_empty``, empty input is not committed unless the commit would create the table.
        A table without a key adopts ``key``.
        """
        base = self._base(key)
        if base.has_applied(progress):
            return 0
        base = replace(
            base,
            schema=resolve_append_schema(
                base.schema, df.schema, merge_schema or not base.exists
            ),
        )
        written = self.data.write(df, base, clustered)
        if written.rows_added or not skip_empty or not base.exists:
            self.commit(
                base,
                "append",
                [*base.segments, *written.segments],
                written.rows_added,
                0,
                progress,
            )
        return written.rows_added

    def overwrite(
        self,
        df: DataFrame,
        *,
        overwrite_schema: bool = False,
        clustered: bool = False,
        progress: Progress | None = None,
    ) -> int:
        """Replace all rows in one commit and return the new row count. ``df`` may read from this table.

        Columns must match the table's unless ``overwrite_schema`` is set, which also reapplies ``partition_by``.
        """
        base = self._base()
        if base.has_applied(progress):
            return 0
        if overwrite_schema or not base.exists:
            existing_partition_by = (
                base.partition_by if base.partition_by in df.columns else None
            )
            base = replace(
                base,
                schema=df.schema,
                partition_by=self._unborn.partition_by or existing_partition_by,
            )
            base = replace(base, key=[name for name in base.key if name in df.columns])
        require_same_columns(base.schema, df.schema)
        written = self.data.write(df, base, clustered)
        self.commit(
            base,
            "overwrite",
            written.segments,
            written.rows_added,
            base.rows_total,
            progress,
        )
        return written.rows_added

    def replace_partitions(
        self, df: DataFrame, values: Collection[str], progress: Progress | None = None
    ) -> int:
        """Overwrite the partitions listed in ``values`` with the matching rows of ``df`` in one commit.

        Input rows for other partitions are ignored, and those partitions are neither read nor rewritten.
        """
        base = self.snapshot()
        if base.has_applied(progress):
            return 0
        if base.partition_by is None:
            raise SchemaMismatchError(f"{self.path} has no partitions")
        resolve_append_schema(base.schema, df.schema, may_grow=False)
        written = self.data.write(
            df.filter(F.col(base.partition_by).isin(*values)), base
        )
        retained = [segment for segment in base.segments if segment.value not in values]
        removed = self.data.rows(
            [segment for segment in base.segments if segment.value in values],
            base.schema,
        ).count()
        self.commit(
            base,
            "replace_partitions",
            [*retained, *written.segments],
            written.rows_added,
            removed,
            progress,
        )
        return written.rows_added

    def restore(self, version: int) -> None:
        """Restore an earlier version's rows and schema as a new version, without reading or copying data."""
        base = self.snapshot()
        target = self.snapshot(version)
        new_base = replace(
            base, schema=target.schema, partition_by=target.partition_by, key=target.key
        )
        self.commit(
            new_base,
            "restore",
            target.segments,
            target.rows_total,
            base.rows_total,
            restored=version,
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Upsert table properties in a new commit, or in the first commit if the table does not exist yet."""
        base = self._base()
        base = replace(base, properties={**base.properties, **properties})
        if base.exists:
            self.commit(base, "set_properties", base.segments)
        else:
            self._unborn = base

    def delete(self, condition: str) -> None:
        """Delete the rows matching the SQL ``condition`` in one commit."""
        self._edit_where(
            "delete", condition, lambda df: merge.delete_rows(df, condition)
        )

    def update(self, assignments: Mapping[str, str], condition: str = "true") -> None:
        """Set columns to SQL expressions for the rows matching ``condition`` in one commit."""
        self._edit_where(
            "update",
            condition,
            lambda df: merge.update_rows(df, assignments, condition),
        )

    def merge(
        self, source_df: DataFrame, rule: MergeRule, progress: Progress | None = None
    ) -> None:
        """Merge ``source_df`` according to ``rule`` in one commit. Only files with matching rows are rewritten.

        Raises:
            AmbiguousMergeError: If multiple source rows match one target row.
        """
        base = self._base(rule.on)
        if base.has_applied(progress):
            return
        if not base.exists:
            self.append(
                merge.get_rows_to_insert(source_df, rule),
                key=rule.on,
                progress=progress,
            )
            return
        with StagingPath(Folder(self.spark, self.path)) as staging:
            files, stable_source_df = find_merge_target_files(
                self.data, base, source_df, rule, staging
            )
            target_df = self.data.rows_of_files(files, base.schema)
            if (
                not rule.grouped
                and not merge.find_ambiguous_keys(
                    target_df, stable_source_df, rule
                ).isEmpty()
            ):
                raise AmbiguousMergeError(
                    self.path, merge.find_ambiguous_keys(target_df, source_df, rule)
                )
            self._commit_edit(
                base,
                "merge",
                files,
                merge.merge_rows(target_df, stable_source_df, rule),
                progress,
            )

    def commit(
        self,
        base: Commit,
        operation: str,
        segments: Iterable[Segment],
        rows_added: int = 0,
        rows_removed: int = 0,
        progress: Progress | None = None,
        changes: tuple[Segment, ...] | None = None,
        restored: int | None = None,
    ) -> None:
        """Commit ``segments`` as the next version after ``base``."""
        self.log.add(
            replace(
                base,
                version=base.version + 1,
                committed_at=max(base.committed_at, utc_now()),
                operation=operation,
                schema=base.schema.toNullable(),
                segments=tuple(segments),
                rows_added=rows_added,
                rows_removed=rows_removed,
                rows_total=base.rows_total + rows_added - rows_removed,
                changes=changes,
                restored=restored,
                progress={**base.progress, **dict([progress] if progress else [])},
            )
        )

    def _base(self, key: Sequence[str] = ()) -> Commit:
        latest = self.log.latest()
        base = latest if latest.exists else self._unborn
        return replace(base, key=base.key or key)

    def _edit_where(
        self,
        operation: str,
        condition: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        base = self.snapshot()
        files = find_files_to_rewrite(self.data, base, lambda df: df.filter(condition))
        self._commit_edit(
            base,
            operation,
            files,
            transform(self.data.rows_of_files(files, base.schema)),
        )

    def _commit_edit(
        self,
        base: Commit,
        operation: str,
        files: FilesBySegment,
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Replace the rows in ``files`` with the edited rows in ``df`` and commit. Keep the files if no row changed."""
        new_segments, added, removed, changes = self.data.write_edited(
            df, base, clustered=operation != "merge"
        )
        segments = (
            [*self.data.without(base.segments, files), *new_segments]
            if added or removed
            else base.segments
        )
        self.commit(base, operation, segments, added, removed, progress, tuple(changes))
