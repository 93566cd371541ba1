"""Column names and expressions shared across all layers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TIME_COL = "modifieddate"
ARRIVAL_TIME_COL = "arrived_at"
MONTH_KEY_COL = "month_key"
LOAD_TIME_COL = "last_update"

# Sentinel values for a missing key and for the end date of an open-ended period.
UNKNOWN_KEY = -1
OPEN_END_DATE = datetime(2099, 12, 12)

MONEY_TYPE = "decimal(10,2)"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, unaffected by the session or system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def month_of(column: str | Column) -> Column:
    """Format a date or timestamp as a ``yyyy-MM`` string, which sorts chronologically."""
    return F.date_format(column, "yyyy-MM")


def round_to_cents(column: str) -> Column:
    """Round an amount to cents, half away from zero. Return null on overflow."""
    return F.col(column).try_cast(MONEY_TYPE)


def coalesce_unknown_key(column: str) -> Column:
    """Replace nulls in a key column with ``UNKNOWN_KEY``, preserving the column name."""
    return F.coalesce(column, F.lit(UNKNOWN_KEY)).alias(column)


def with_month_key(df: DataFrame) -> DataFrame:
    """Derive the month partition key from the change time, unless already present from a stored table."""
    return (
        df
        if MONTH_KEY_COL in df.columns
        else df.withColumn(MONTH_KEY_COL, month_of(CHANGE_TIME_COL))
    )


def with_load_metadata(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the month key if missing, and add or replace the load timestamp."""
    return with_month_key(df).withColumn(LOAD_TIME_COL, timestamp_literal(load_time))
