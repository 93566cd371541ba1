"""Per-column statistics for a data catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from varve.functions.columns import quoted
from varve.sources.literal import create_literal_df

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# Per-task sketches are first merged into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact null count and min/max values, and an approximate distinct count.

    All columns are profiled in a single scan, and each task shuffles only one summary row.
    """
    summaries = F.array(*map(_build_column_summary, rows.schema)).alias("summaries")
    return (
        rows.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(summaries)
        .select(F.inline("summaries"))
        .unionByName(_build_empty_summaries(rows), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
            F.min("min_time").alias("min_time"),
            F.max("max_time").alias("max_time"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.max("max_length").alias("max_length"),
        )
        .orderBy(F.array_position(F.lit(rows.columns), F.col("column_name")))
    )


def _build_empty_summaries(rows: DataFrame) -> DataFrame:
    """Return a zero-count summary for each column so that an empty table still gets a profile."""
    zero_counts = [(name, 0, 0) for name in rows.columns]
    return create_literal_df(
        rows.sparkSession,
        zero_counts,
        "column_name string, row_count bigint, null_count bigint",
    )


def _build_column_summary(field: StructField) -> Column:
    name = quoted(field.name)
    time_sql = (
        name if isinstance(field.dataType, TimestampNTZType | TimestampType) else None
    )
    amount_sql = name if isinstance(field.dataType, DecimalType) else None
    length_sql = (
        f"char_length({name})" if isinstance(field.dataType, StringType) else None
    )

    def build_agg_sql(function: str, value_sql: str | None, result_type: str) -> str:
        agg_sql = f"{function}({value_sql})" if value_sql else "NULL"
        return f"try_cast({agg_sql} AS {result_type})"

    stats = {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({name})",
        # Hash each value first, because the sketch supports few types and ignores empty strings.
        "sketch": f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_LOG_SIZE})",
        "min_time": build_agg_sql("min", time_sql, "timestamp_ntz"),
        "max_time": build_agg_sql("max", time_sql, "timestamp_ntz"),
        "min_amount": build_agg_sql("min", amount_sql, "decimal(18,4)"),
        "max_amount": build_agg_sql("max", amount_sql, "decimal(18,4)"),
        "max_length": build_agg_sql("max", length_sql, "int"),
    }
    stat_cols = [
        F.expr(stat_sql).alias(stat_name) for stat_name, stat_sql in stats.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *stat_cols)
