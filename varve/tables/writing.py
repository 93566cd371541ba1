"""Shaping and measuring rows on their way into files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from varve.functions.columns import CHANGE_TIME_COL, quoted

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_HASHABLE = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


def rebalance_for_write(
    rows: DataFrame,
    partition_by: str | None,
    clustered: bool = False,
    key: Sequence[str] = (),
) -> DataFrame:
    """Arrange rows so that they are written as well-sized files.

    A small partition gets one file instead of one per task, and a partition that holds much of the table
    is spread over as many tasks as its size needs. With a ``key``, each task gets a range of it, so that
    neighbouring keys share a file; the rows of a hot key are spread by their other values. Rows are
    ``clustered`` if each task's share already falls into few partitions, as when they are read from a table
    with the same layout. They need no shuffle.
    """
    if clustered or not (partition_by or key):
        return rows
    if not key:
        return rows.hint("rebalance", partition_by)
    values = [
        quoted(column.name)
        for column in rows.schema
        if isinstance(column.dataType, _HASHABLE)
    ]
    return rows.repartitionByRange(
        *map(quoted, filter(None, (partition_by, *key))), F.xxhash64(F.lit(0), *values)
    )


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """``rows``, and the aggregates ``metrics`` that writing them will yield without a second pass.

    Call it after the last shuffle: only in a job's final stage is a task that runs twice counted once.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def max_timestamp(
    rows: DataFrame, column: str = CHANGE_TIME_COL, counts: Column | None = None
) -> Column:
    """The aggregate for the greatest time in ``column`` among the rows that count; null without such a column."""
    time = (
        F.col(column) if column in map(str.lower, rows.columns) else F.lit(None)
    ).cast("timestamp_ntz")
    return F.max(time if counts is None else F.when(counts, time))
