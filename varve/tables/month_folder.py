"""A plain Parquet directory partitioned by month, directly readable by any engine."""

import json
import secrets
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.columns import MONTH_KEY_COL
from varve.functions.months import format_month
from varve.operators.watermarks import filter_changed_after, get_high_watermark
from varve.sources.literal import create_literal_df
from varve.storage import Folder, is_visible
from varve.tables.schemas import SchemaMismatchError, resolve_append_schema
from varve.tables.writing import (
    NO_SUCCESS_FILE,
    max_timestamp,
    observe_metrics,
    rebalance_for_write,
)

_MONTH_PREFIX = f"{MONTH_KEY_COL}="
_MARKER_PREFIX = "_loaded-"


class _WriteMarker(NamedTuple):
    """The table's schema and high watermark as of a completed write."""

    schema: StructType
    newest: datetime | None


class MonthFolder:
    """An unversioned Parquet table stored under ``<path>/month_key=yyyy-MM/``.

    Each completed write records the schema and maximum change timestamp in a hidden marker file. As a result,
    an empty table still has a schema, opening the table runs no Spark job, and a write interrupted while committing
    its files does not advance the watermark. Without markers, this metadata is inferred from the data files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether anything has been written to the directory."""
        return _has_content(self._folder.names())

    def schema(self) -> StructType:
        """Return the table schema, with the month key last."""
        return self._schema(self._folder.names())

    def read(self, after: datetime | None = None) -> DataFrame:
        """Read all rows, or those changed strictly later than ``after``, pruning older partitions before file listing."""
        entries = self._folder.names()
        if after is None:
            return self.spark.read.schema(self._schema(entries)).parquet(self.path)
        months = [
            month for month in _list_months(entries) if month >= format_month(after)
        ]
        return filter_changed_after(
            self._read_months(months, self._schema(entries)), after
        )

    def watermark(self) -> datetime | None:
        """Return the maximum change timestamp across completed writes, or None if there are no rows."""
        entries = self._folder.names()
        return self._state(entries).newest if _has_content(entries) else None

    def may_have_rows_after(self, watermark: datetime) -> bool:
        """Return False if no completed write contains a row changed after ``watermark``."""
        table_watermark = self._state(self._folder.names()).newest
        return table_watermark is not None and table_watermark > watermark

    def unfinished_rows(self) -> DataFrame | None:
        """Return rows past the watermark left by an interrupted write, or None if there are none."""
        if not self.exists():
            return None
        uncommitted_df = self.read(after=self.watermark())
        return None if uncommitted_df.isEmpty() else uncommitted_df

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> int:
        """Overwrite the whole table, including partitions absent from ``df``. Return the number of rows written."""
        rows_written, batch_watermark, _ = self._write(
            df, clustered, "overwrite", partitionOverwriteMode="static"
        )
        self._add_note(_WriteMarker(df.schema, batch_watermark))
        return rows_written

    def append(
        self, df: DataFrame, *, merge_schema: bool = False, clustered: bool = False
    ) -> int:
        """Append ``df`` and return the number of rows written. Empty input adds no data files."""
        previous_state = self._open_for_adding(df.schema)
        schema = resolve_append_schema(previous_state.schema, df.schema, merge_schema)
        if schema != previous_state.schema:
            self._add_note(previous_state._replace(schema=schema))
        rows_written, batch_watermark, _ = self._write(df, clustered, "append")
        if rows_written:
            self._add_note(
                _WriteMarker(
                    schema,
                    max(
                        filter(None, (previous_state.newest, batch_watermark)),
                        default=None,
                    ),
                )
            )
        return rows_written

    def replace_partitions(self, df: DataFrame, months: Collection[str]) -> int:
        """Overwrite only the ``months`` partitions with their rows from ``df``, truncating any absent from ``df``."""
        schema = resolve_append_schema(self.schema(), df.schema, may_grow=False)
        df = df.filter(F.col(MONTH_KEY_COL).isin(*months))
        rows_written, _, written_months = self._write(
            df, False, "overwrite", partitionOverwriteMode="dynamic"
        )
        for stale_month in (
            set(_list_months(self._folder.names()))
            .intersection(months)
            .difference(written_months)
        ):
            empty_df = create_literal_df(self.spark, [], schema).drop(MONTH_KEY_COL)
            empty_df.write.parquet(
                self._folder.path_of(_MONTH_PREFIX + stale_month), mode="overwrite"
            )
        self.settle()
        return rows_written

    def settle(self) -> None:
        """Mark all stored rows as committed, setting the watermark to their maximum change timestamp."""
        entries = self._folder.names()
        self._add_note(
            _WriteMarker(self._schema(entries), self._stored_watermark(entries))
        )

    def _open_for_adding(self, schema: StructType) -> _WriteMarker:
        entries = self._folder.names()
        if any(
            is_visible(name) and not name.startswith(_MONTH_PREFIX) for name in entries
        ):
            raise SchemaMismatchError(
                f"{self.path} is not partitioned by {MONTH_KEY_COL}; an append would hide its rows"
            )
        state = (
            self._state(entries)
            if _has_content(entries)
            else _WriteMarker(schema, None)
        )
        if not _list_markers(entries):
            self._add_note(state)
        return state

    def _write(
        self, df: DataFrame, clustered: bool, mode: str, **options: str
    ) -> tuple[int, datetime | None, list]:
        """Write ``df`` and return its row count, maximum change timestamp and distinct months."""
        df, observation = observe_metrics(
            rebalance_for_write(df, MONTH_KEY_COL, clustered),
            written=F.count("*"),
            newest=max_timestamp(df),
            months=F.collect_set(MONTH_KEY_COL),
        )
        # With the default attempt ID, this job would also commit pending files left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        df.write.save(
            self.path,
            "parquet",
            mode,
            MONTH_KEY_COL,
            **options,
            **attempt_options,
            **NO_SUCCESS_FILE,
        )
        return tuple(observation.get.values())

    def _read_months(self, months: list[str], schema: StructType) -> DataFrame:
        if not months:
            return create_literal_df(self.spark, [], schema)
        paths = [self._folder.path_of(_MONTH_PREFIX + month) for month in months]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)

    def _stored_watermark(self, entries: list[str]) -> datetime | None:
        """Compute the watermark from the data files by scanning one column of the latest non-empty partition."""
        schema = self._schema(entries)
        monthly_watermarks = (
            get_high_watermark(self._read_months([month], schema))
            for month in reversed(_list_months(entries))
        )
        return next(filter(None, monthly_watermarks), None)

    def _schema(self, entries: list[str]) -> StructType:
        return (
            self._last_note(entries).schema
            if _list_markers(entries)
            else self.spark.read.parquet(self.path).schema
        )

    def _state(self, entries: list[str]) -> _WriteMarker:
        return (
            self._last_note(entries)
            if _list_markers(entries)
            else _WriteMarker(self._schema(entries), self._stored_watermark(entries))
        )

    def _last_note(self, entries: list[str]) -> _WriteMarker:
        marker = json.loads(self._folder.read_text(_list_markers(entries)[-1]))
        return _WriteMarker(
            StructType.fromJson(marker["schema"]),
            marker["newest"] and datetime.fromisoformat(marker["newest"]),
        )

    def _add_note(self, marker: _WriteMarker) -> None:
        ordered_schema = StructType(
            sorted(
                marker.schema.toNullable(),
                key=lambda field: field.name == MONTH_KEY_COL,
            )
        )
        marker_json = json.dumps(
            {
                "schema": ordered_schema.jsonValue(),
                "newest": marker.newest and marker.newest.isoformat(),
            }
        )
        self._folder.write_text(
            f"{_MARKER_PREFIX}{len(_list_markers(self._folder.names())):06d}.json",
            marker_json,
        )


def _has_content(entries: list[str]) -> bool:
    return any(is_visible(name) or name.startswith(_MARKER_PREFIX) for name in entries)


def _list_months(entries: list[str]) -> list[str]:
    """Extract the month partition values from a sorted directory listing, excluding the null partition."""
    values = [
        name.removeprefix(_MONTH_PREFIX)
        for name in entries
        if name.startswith(_MONTH_PREFIX)
    ]
    return [value for value in values if value[0].isdigit()]


def _list_markers(entries: list[str]) -> list[str]:
    return [name for name in entries if name.startswith(_MARKER_PREFIX)]
