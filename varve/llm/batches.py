"""Utilities for processing a task's Arrow batches in bounded memory."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty values."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def prepare_arrow_input(df: DataFrame, *columns: str) -> DataFrame:
    """Select the SQL expressions ``columns``, followed by :func:`text_bytes`, as input for ``mapInArrow``.

    With long texts, Spark's default batch size reaches 64 MB, and each task holds several copies in both the JVM and
    Python. This function therefore lowers the session's batch size limit unless one is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.select(*map(F.expr, columns), text_bytes())


def split_batches(
    batches: Batches,
    max_bytes: int = 1 << 20,
    max_rows: int = 2048,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows and ``max_bytes`` bytes in ``column``.

    A value larger than ``max_bytes`` is yielded as a single-row batch.
    """
    for batch in batches:
        byte_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch[column]).to_numpy())]
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
                - 1
                - start
            )
            size = int(min(max(rows_within_limit, 1), max_rows))
            yield batch.slice(start, size)
            start += size


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in the same table."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def get_data_buffer(column: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of a binary column's concatenated values. The column must not contain nulls."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ].tolist()
    return data[start:end]


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column in which row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = map(
        pa.py_buffer,
        ((offsets * values.itemsize).astype(np.int32), values.view(np.uint8)),
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row value counts of a column built by :func:`pack_binary_column`."""
    values = np.frombuffer(get_data_buffer(column), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns))


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields rows as tuples."""

    def generate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = func(batches)
        while chunk := list(itertools.islice(rows, 512)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    return df.mapInArrow(generate_batches, from_arrow_schema(schema))


def _column_to_list(column: pa.Array) -> list:
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    return column.to_numpy().tolist() if is_non_null_integer else column.to_pylist()
