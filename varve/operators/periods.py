"""Build SCD Type 2 validity periods from row versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_validity_periods(
    versions_df: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's ``tracked_cols`` are unchanged, using null-safe comparison.

    The result has ``key_col``, ``valid_from``, ``valid_to`` (exclusive; null for the last period) and the
    tracked columns. A key must have one set of values per ``time_col`` value; duplicates are dropped.

    To limit skew, no task sorts all versions of a key. Changes are first detected per key and hour. Only the
    first and last change of each hour are then compared across hours, which is at most two rows per hour.
    """
    states_df = versions_df.select(
        key_col, F.col(time_col).alias("valid_from"), *tracked_cols
    ).distinct()
    hour_bucket = F.unix_date(F.to_date("valid_from")) * 24 + F.hour("valid_from")
    states_df = states_df.select(
        key_col,
        "valid_from",
        hour_bucket.alias("hour"),
        F.struct(*tracked_cols).alias("state"),
    )

    hourly_window = Window.partitionBy(key_col, "hour").orderBy("valid_from")
    changes_df = (
        states_df.withColumn("before", F.lag("state").over(hourly_window))
        .filter("NOT (state <=> before)")
        .withColumn("next_in_hour", F.lead("valid_from").over(hourly_window))
    )

    # Changes between an hour's first and last need no cross-hour comparison, so they stay partitioned by hour.
    interior_hour = F.expr(
        "IF(before IS NOT NULL AND next_in_hour IS NOT NULL, hour, NULL)"
    )
    cross_hour_window = Window.partitionBy(key_col, "settled_hour").orderBy(
        "valid_from"
    )
    is_start = F.col("before").isNotNull() | ~F.col("state").eqNullSafe(
        F.lag("state").over(cross_hour_window)
    )
    # If an hour's first version just continues the previous period, the next period starts at the following change.
    return (
        changes_df.withColumn("settled_hour", interior_hour)
        .withColumn("is_start", is_start)
        .withColumn("next_start", F.expr("IF(is_start, valid_from, next_in_hour)"))
        .filter("next_start IS NOT NULL")
        .withColumn(
            "valid_to",
            F.coalesce("next_in_hour", F.lead("next_start").over(cross_hour_window)),
        )
        .filter("is_start")
        .select(key_col, "valid_from", "valid_to", "state.*")
    )
