"""One row per key out of appended versions and repeats.

These are aggregations and not windows, so a hot key shrinks to one row per task before the shuffle.
The ``order`` columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import quoted


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Each key's row with the greatest ``order``, plus any further aggregates over all the key's rows.

    Each column is picked by itself, so those that the caller does not use are never read.
    """
    return _pick_columns(rows, key, order, "max_by", extras)


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's row with the least ``order``; see :func:`latest_per_key`."""
    return _pick_columns(rows, key, order, "min_by", ())


def latest_whole_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """:func:`latest_per_key` for a caller that keeps every column. On rows with text it is about twice as fast."""
    return _pick_whole_row(
        rows,
        key,
        F.max_by(_value_struct(rows, key), F.expr(_sort_key_sql(order))),
        extras,
    )


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One of each key's rows: ``dropDuplicates`` at the speed of :func:`latest_whole_rows`."""
    return _pick_whole_row(rows, key, F.first(_value_struct(rows, key)), ())


def _pick_columns(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    pick: str,
    extras: Sequence[Column],
) -> DataFrame:
    picked = [
        F.expr(f"{pick}({name}, {_sort_key_sql(order)}) AS {name}")
        for name in _value_columns(rows, key)
    ]
    return rows.groupBy(*key).agg(*picked, *extras)


def _pick_whole_row(
    rows: DataFrame, key: Sequence[str], pick: Column, extras: Sequence[Column]
) -> DataFrame:
    picked = rows.groupBy(*key).agg(pick.alias("_row"), *extras)
    return picked.select(
        ["_row.*" if name == "_row" else quoted(name) for name in picked.columns]
    )


def _value_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(_value_columns(rows, key))})")


def _value_columns(rows: DataFrame, key: Sequence[str]) -> list[str]:
    return [quoted(name) for name in rows.columns if name not in key]


def _sort_key_sql(order: Sequence[str]) -> str:
    return (
        quoted(order[0])
        if len(order) == 1
        else f"struct({', '.join(map(quoted, order))})"
    )
