"""Joins that tolerate skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side after checking its size against
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits the skewed partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import quoted

WEIGHT_COL = "weight"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    lookup_key: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` using the ``on`` columns as join keys. Null keys never match.

    ``lookup_key`` is the name of a single ``on`` column in ``lookup_df``, if it differs.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join to a table that was just grouped by the join key does not
    qualify. Null-safe equality hashes differently from a grouping, so this join always does.
    """
    join_keys = [on] if isinstance(on, str) else on
    aliases = {name: f"_key_{name}" for name in join_keys}
    right_df = drop_nulls(
        lookup_df.withColumnsRenamed(
            {lookup_key: aliases[on]} if lookup_key else aliases
        ),
        aliases.values(),
    )
    condition = F.expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(aliases[name])}" for name in join_keys
        )
    )
    return (
        (drop_nulls(df, join_keys) if how == "inner" else df)
        .join(right_df, condition, how)
        .drop(*aliases.values())
    )


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def weighted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, *columns: str, key: str | None = None
) -> DataFrame:
    """Inner join that counts duplicate matches in a ``weight`` column instead of fanning out rows.

    ``columns`` are taken from ``lookup_df``. Weights multiply along a chain of such joins, so that
    :func:`weighted_sum` equals a plain sum after ordinary joins, at a cost that does not grow with the
    number of versions and duplicates per key.
    """
    match_counts = lookup_df.groupBy(key or on, *columns).agg(
        F.expr("count(*) AS _matches")
    )
    joined = lookup_join(df, match_counts, on, key, "inner")
    if WEIGHT_COL not in df.columns:
        return joined.withColumnRenamed("_matches", WEIGHT_COL)
    return joined.withColumn(WEIGHT_COL, F.expr(f"{WEIGHT_COL} * _matches")).drop(
        "_matches"
    )


def weighted_sum(expr: str) -> Column:
    """Sum a SQL expression, weighted by the match counts from :func:`weighted_join`."""
    return F.expr(f"sum(({expr}) * {WEIGHT_COL})")
