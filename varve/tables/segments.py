"""Parquet storage for versioned tables, laid out as ``_write=<id>/_kind=<rows or changes>/<partition>/``."""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.functions.columns import CHANGE_TIME_COL, LOAD_TIME_COL, quoted
from varve.operators.merge import CHANGE_TYPE_COL, adds_row, is_present
from varve.sources.literal import create_literal_df
from varve.storage import StagingPath, Folder, is_visible
from varve.tables.commits import Commit, Segment, whole_writes
from varve.tables.writing import (
    NO_SUCCESS_FILE,
    max_timestamp,
    observe_metrics,
    rebalance_for_write,
)

WRITE_ID = "_write"
PARTITION_VALUE = "_partition"

# A subset of a table's data file names, grouped by segment.
FilesBySegment = Mapping[Segment, Collection[str]]

_KIND = "_kind"
_ROWS = "rows"
_CHANGES = "changes"
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


class WriteResult(NamedTuple):
    """A write's new data segments, added and removed row counts, and change data segments."""

    segments: Sequence[Segment] = ()
    rows_added: int = 0
    rows_removed: int = 0
    changes: Sequence[Segment] = ()


class SegmentFolder:
    """Writes segments that are invisible to readers until committed, and reads any set of segments in one scan."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._spark = folder.spark
        self._file_list = cache(lambda name: json.loads(folder.read_text(name)))

    def write(
        self, df: DataFrame, commit: Commit, clustered: bool = False
    ) -> WriteResult:
        """Write ``df`` as new segments using the partitioning and key of ``commit``. Empty input leaves no files."""
        staging = StagingPath(self._folder, f"{WRITE_ID}=")
        df = rebalance_for_write(df, commit.partition_by, clustered, commit.key)
        df, observation = observe_metrics(
            df, added=F.count("*"), **_build_max_timestamp_metrics(df)
        )
        _write_sorted(df, f"{staging.path}/{_KIND}={_ROWS}", commit)
        rows_added, *max_timestamps = observation.get.values()
        if not rows_added:
            staging.discard()
            return WriteResult()
        return WriteResult(
            self._segments(staging.id, _ROWS, commit, max_timestamps), rows_added
        )

    def write_edited(
        self, df: DataFrame, commit: Commit, clustered: bool
    ) -> WriteResult:
        """Write the result of a merge, update or delete, plus change data if the feed is enabled, in one job."""
        staging = StagingPath(self._folder, f"{WRITE_ID}=")
        df, observation = observe_metrics(
            rebalance_for_write(df, commit.partition_by, clustered, commit.key),
            added=F.count_if(adds_row()),
            removed=F.count_if(~adds_row()),
            **_build_max_timestamp_metrics(df, is_present()),
        )
        if commit.change_feed_on:
            kinds = F.array(
                F.when(is_present(), _ROWS),
                F.when(F.col(CHANGE_TYPE_COL).isNotNull(), _CHANGES),
            )
            _write_sorted(
                df.withColumn(_KIND, F.explode(kinds)).filter(F.col(_KIND).isNotNull()),
                staging.path,
                commit,
                _KIND,
            )
        else:
            _write_sorted(
                df.filter(is_present()).drop(CHANGE_TYPE_COL),
                f"{staging.path}/{_KIND}={_ROWS}",
                commit,
            )
        rows_added, rows_removed, *max_timestamps = observation.get.values()
        if not rows_added and not rows_removed:
            staging.discard()
            return WriteResult()
        segments, change_segments = (
            self._segments(staging.id, kind, commit, max_timestamps)
            for kind in (_ROWS, _CHANGES)
        )
        return WriteResult(segments, rows_added, rows_removed, change_segments)

    def rows(self, segments: Sequence[Segment], schema: StructType) -> DataFrame:
        """Read ``segments`` using ``schema``."""
        return self.scan(segments, schema).selectExpr(*map(quoted, schema.names))

    def rows_of_files(self, files: FilesBySegment, schema: StructType) -> DataFrame:
        """Read individual data files using ``schema``."""
        paths = (
            f"{_get_segment_path(segment)}/{name}"
            for segment, names in files.items()
            for name in names
        )
        return self._load(paths, "parquet", schema.fields).selectExpr(
            *map(quoted, schema.names)
        )

    def scan(self, segments: Sequence[Segment], schema: StructType) -> DataFrame:
        """Read ``segments`` like :meth:`rows`, with an extra column for each row's write ID."""
        return self._load(self._paths(segments), "parquet", schema.fields)

    def scan_changes(
        self, segments: Sequence[Segment], schema: StructType
    ) -> DataFrame:
        """Read change data segments like :meth:`scan`, including the ``_change_type`` column."""
        return self._load(
            self._paths(segments, _CHANGES),
            "parquet",
            [*schema, StructField(CHANGE_TYPE_COL, StringType())],
        )

    def files(self, commit: Commit) -> DataFrame:
        """List a version's data files with their write ID, partition value and ``size_bytes``, without opening them."""
        partition_fields = (
            [commit.schema[commit.partition_by]] if commit.partition_by else []
        )
        fields = [*StructType.fromDDL(_FILE_COLUMNS), *partition_fields]
        files_df = self._load(self._paths(commit.segments), "binaryFile", fields)
        return files_df.select(
            WRITE_ID,
            partition_value(commit.partition_by),
            F.col("length").alias("size_bytes"),
        )

    def file_names(self, segment: Segment) -> list[str]:
        """Return the names of a segment's active data files."""
        if segment.remaining:
            return self._file_list(segment.remaining)[_get_segment_path(segment)]
        return list(filter(is_visible, self._folder.names(_get_segment_path(segment))))

    def location(self, segment: Segment) -> str:
        """Return the absolute path of a segment's directory."""
        return f"{self._folder.uri()}/{_get_segment_path(segment)}"

    def without(
        self, segments: Sequence[Segment], removed_files: FilesBySegment
    ) -> list[Segment]:
        """Return ``segments`` with ``removed_files`` excluded.

        The remaining files of the affected segments are listed in one small manifest, which later commits reference
        by name. Readers load only the listed files, so replaced files are never reopened.
        """
        remaining_files = {
            segment: sorted(set(self.file_names(segment)).difference(names))
            for segment, names in removed_files.items()
        }
        remaining_files, manifest_path = {
            segment: names for segment, names in remaining_files.items() if names
        }, f"_lists/{uuid.uuid4().hex}"
        if remaining_files:
            self._folder.write_text(
                manifest_path,
                json.dumps(
                    {
                        _get_segment_path(s): names
                        for s, names in remaining_files.items()
                    }
                ),
            )
        return [s for s in segments if s not in removed_files] + [
            s._replace(remaining=manifest_path) for s in remaining_files
        ]

    def _segments(
        self,
        write_id: str,
        kind: str,
        commit: Commit,
        max_timestamps: Sequence[datetime | None],
    ) -> list[Segment]:
        write_path = _get_write_path(write_id, kind)
        if commit.partition_by:
            partitions = [
                name for name in self._folder.names(write_path) if "=" in name
            ]
        else:
            partitions = [""] if self._folder.exists(write_path) else []
        iso_timestamps = [ts and ts.isoformat() for ts in max_timestamps]
        return [
            Segment(write_id, name, len(partitions), *iso_timestamps)
            for name in partitions
        ]

    def _paths(self, segments: Sequence[Segment], kind: str = _ROWS) -> Iterable[str]:
        full_write_ids = whole_writes(segments)
        for segment in segments:
            if segment.remaining:
                yield from (
                    f"{_get_segment_path(segment)}/{name}"
                    for name in self.file_names(segment)
                )
            else:
                yield (
                    _get_write_path(segment.write, kind)
                    if segment.write in full_write_ids
                    else _get_segment_path(segment, kind)
                )

    def _load(
        self, relative_paths: Iterable[str], file_format: str, fields: list[StructField]
    ) -> DataFrame:
        schema = StructType([*fields, StructField(WRITE_ID, StringType())])
        paths = [self._folder.path_of(path) for path in sorted(set(relative_paths))]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.load(
            paths, file_format, schema, basePath=self._folder.path
        )


def partition_value(partition_by: str | None) -> Column:
    """Return each row's partition value as a string column, matching :attr:`Segment.value`."""
    return (
        (F.col(quoted(partition_by)) if partition_by else F.lit(None))
        .cast("string")
        .alias(PARTITION_VALUE)
    )


def _build_max_timestamp_metrics(
    df: DataFrame, condition: Column | None = None
) -> dict[str, Column]:
    return {
        "newest": max_timestamp(df, CHANGE_TIME_COL, condition),
        "stamp": max_timestamp(df, LOAD_TIME_COL, condition),
    }


def _write_sorted(
    df: DataFrame, path: str, commit: Commit, *outer_partition_cols: str
) -> None:
    """Write each file sorted by key, so that key range filters can skip row groups."""
    partition_cols = [*outer_partition_cols, *filter(None, [commit.partition_by])]
    if commit.key:
        df = df.sortWithinPartitions(*map(quoted, [*partition_cols, *commit.key]))
    df.write.save(path, "parquet", partitionBy=partition_cols, **NO_SUCCESS_FILE)


def _get_write_path(write_id: str, kind: str) -> str:
    return f"{WRITE_ID}={write_id}/{_KIND}={kind}"


def _get_segment_path(segment: Segment, kind: str = _ROWS) -> str:
    return f"{_get_write_path(segment.write, kind)}/{segment.partition}".rstrip("/")
