"""Detect daily loads whose volume, late-arrival rate or null rates deviate from the table's historical baseline."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.columns import ARRIVAL_TIME_COL, CHANGE_TIME_COL, quoted

ROW_COUNT_METRIC = "row_count"
LATE_RATE_METRIC = "late_rate"
NULL_RATE_METRIC = "null_rate"

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
# Small samples often underestimate the IQR, so the IQR of n days is scaled by 1 + this / n.
_SMALL_SAMPLE_CORRECTION = 6


def load_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and arrival day with its metrics, their baselines and any anomaly ``reasons``."""

    def pivot_metric(metric: str, value_col: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(value_col)))

    reason = F.expr(
        "IF(is_anomaly, concat_ws(' ', IF(score > 0, 'high', 'low'), column_name, metric), NULL)"
    )
    return (
        compute_anomaly_scores(tables)
        .groupBy("table_name", "load_day")
        .agg(
            pivot_metric(ROW_COUNT_METRIC, "observed")
            .cast("bigint")
            .alias(ROW_COUNT_METRIC),
            pivot_metric(ROW_COUNT_METRIC, "expected").alias(
                f"usual_{ROW_COUNT_METRIC}"
            ),
            pivot_metric(LATE_RATE_METRIC, "observed").alias(LATE_RATE_METRIC),
            pivot_metric(LATE_RATE_METRIC, "expected").alias(
                f"usual_{LATE_RATE_METRIC}"
            ),
            F.max(F.abs("score")).alias("worst_score"),
            F.bool_or("is_anomaly").alias("is_anomaly"),
            F.array_join(F.sort_array(F.collect_list(reason)), ", ").alias("reasons"),
        )
    )


def compute_anomaly_scores(
    tables: Mapping[str, DataFrame],
    history_days: int = 182,
    min_history: int = 8,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each metric per table and arrival day against the preceding ``history_days``.

    The metrics are the row count, the fraction of rows that arrived a day or more after being modified, and
    each column's null rate. ``expected`` is the median of the preceding days (same weekday only for row
    counts), so past incidents do not skew it. ``score`` is a robust z-score relative to that median, and is
    null until ``min_history`` comparable days are available. The standard deviation is floored at the
    expected sampling noise to avoid false positives on small loads.

    Each table is scanned once. All later steps operate on one row per day and metric.
    """
    metrics_df = reduce(
        DataFrame.union,
        (_compute_daily_metrics(name, df) for name, df in tables.items()),
    )
    weekday = F.when(F.col("metric") == ROW_COUNT_METRIC, F.dayofweek("load_day"))
    history_window = (
        Window.partitionBy("table_name", "metric", "column_name", weekday)
        .orderBy(F.unix_date("load_day"))
        .rangeBetween(-history_days, -1)
    )
    baseline_df = metrics_df.select(
        "*",
        F.count("observed").over(history_window).alias("days_seen"),
        F.percentile("observed", [0.25, 0.5, 0.75])
        .over(history_window)
        .alias("quartiles"),
    ).withColumn("expected", F.col("quartiles")[1])

    noise_floor = f"IF(metric = '{ROW_COUNT_METRIC}', sqrt(expected + 1), sqrt(rows * expected * (1 - expected) + 1) / rows)"
    robust_stddev = f"(quartiles[2] - quartiles[0]) / {_STANDARD_NORMAL_IQR} * (1 + try_divide({_SMALL_SAMPLE_CORRECTION}, days_seen))"
    stddev = f"greatest({robust_stddev}, {noise_floor})"
    score = F.expr(
        f"IF(days_seen >= {min_history}, (observed - expected) / {stddev}, NULL)"
    )
    return baseline_df.withColumn("score", score).selectExpr(
        "table_name",
        "load_day",
        "metric",
        "column_name",
        "observed",
        "expected",
        "score",
        f"coalesce(abs(score) >= {threshold}, false) AS is_anomaly",
    )


def _compute_daily_metrics(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per day and metric, filling gaps between arrival days with a row count of zero."""
    metrics = [
        _build_metric_struct(ROW_COUNT_METRIC, None, "count(*)"),
        _build_metric_struct(
            LATE_RATE_METRIC,
            None,
            f"count_if({ARRIVAL_TIME_COL} - {CHANGE_TIME_COL} >= INTERVAL 1 DAY) / count(*)",
        ),
        *[
            _build_metric_struct(
                NULL_RATE_METRIC, column, f"1 - count({quoted(column)}) / count(*)"
            )
            for column in df.columns
        ],
    ]
    daily_df = df.groupBy(
        F.lit(table_name).alias("table_name"),
        F.to_date(ARRIVAL_TIME_COL).alias("arrival_day"),
    ).agg(F.count("*").alias("rows"), F.array(*metrics).alias("metrics"))
    next_arrival = F.lead("arrival_day").over(
        Window.partitionBy("table_name").orderBy("arrival_day")
    )
    calendar_df = daily_df.withColumn(
        "until", F.coalesce(F.date_sub(next_arrival, 1), "arrival_day")
    ).withColumn("load_day", F.explode(F.sequence("arrival_day", "until")))
    filled_metrics = F.when(
        F.expr("load_day = arrival_day"), F.col("metrics")
    ).otherwise(F.array(_build_metric_struct(ROW_COUNT_METRIC, None, "0")))
    return calendar_df.select(
        "table_name", "load_day", "rows", F.inline(filled_metrics)
    )


def _build_metric_struct(metric: str, column: str | None, value_sql: str) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(column).cast("string").alias("column_name"),
        F.expr(f"CAST({value_sql} AS DOUBLE) AS observed"),
    )
