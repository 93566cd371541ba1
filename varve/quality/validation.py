"""Validate order rows and quarantine invalid ones before they reach silver."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import MONEY_TYPE
from varve.plans.silver import to_silver
from varve.sources import catalog
from varve.tables.commits import Progress
from varve.tables.versioned import VersionedTable

REASONS_COLUMN = "reasons"

_AMOUNT_COLUMNS = ("subtotal", "taxamt", "freight", "totaldue")

# SQL conditions that make an order row invalid, keyed by rejection reason.
ORDER_REJECTION_RULES = {
    "amount_too_wide": " OR ".join(
        f"{name} IS NOT NULL AND try_cast({name} AS {MONEY_TYPE}) IS NULL"
        for name in _AMOUNT_COLUMNS
    ),
    "subtotal_missing": "subtotal IS NULL",
    "total_mismatch": "abs(totaldue - (subtotal + taxamt + freight)) > 0.01",
    "due_before_order": "duedate < orderdate",
    "ship_before_order": "shipdate < orderdate",
}


def with_rejection_reasons(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a ``reasons`` array naming the rules whose SQL condition is true. A null result is not a violation."""
    reasons = [
        F.when(F.expr(condition), F.lit(name)) for name, condition in rules.items()
    ]
    return df.withColumn(REASONS_COLUMN, F.array_compact(F.array(*reasons)))


def load_validated_orders(
    orders: DataFrame,
    silver: VersionedTable,
    quarantine: VersionedTable,
    load_time: datetime,
    progress: Progress | None = None,
) -> tuple[int, int]:
    """Append each order row to either ``silver`` or ``quarantine`` and return the row count written to each.

    Valid rows are cleaned for silver. Invalid rows are quarantined unchanged, with their rejection reasons.
    Passing ``progress`` makes the load idempotent, so retrying after a failure between the writes adds no duplicates.
    """
    checked_df = with_rejection_reasons(orders, ORDER_REJECTION_RULES)
    valid_df = to_silver(
        catalog.ORDERS, checked_df.filter(f"size({REASONS_COLUMN}) = 0"), load_time
    )
    # Invalid rows are rare and spread across partitions; rebalance to avoid one small file per task.
    invalid_df = checked_df.filter(f"size({REASONS_COLUMN}) > 0").hint("rebalance")
    return silver.append(valid_df, progress=progress), quarantine.append(
        invalid_df, progress=progress
    )


def summarize_quarantined_orders(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per order revision and rejection reason."""
    reasons_df = quarantine_df.select(
        "salesorderid", "revisionnumber", F.explode(REASONS_COLUMN).alias("reason")
    )
    return reasons_df.groupBy(*reasons_df.columns).agg(F.count("*").alias("row_count"))
