"""Reports on web orders, which arrive as JSON objects mapping order number to order value.

A body is valid if it is a single complete object and the last value of each key is a number. Documents are
processed without a shuffle, and amounts are converted directly from text to decimals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.exact_sums import rounded_sum
from varve.functions.json_objects import last_per_key, number_text, object_members

_AMOUNT_TYPE = "decimal(20,2)"


def order_entries(documents: DataFrame) -> DataFrame:
    """Return one row per valid document and order number, with the value rounded to cents (null on overflow)."""
    entries = _with_parsed_orders(documents).select("document_id", F.inline("orders"))
    return entries.select(
        "document_id",
        "order_number",
        rounded_sum("array(digits)", _AMOUNT_TYPE).alias("order_value"),
    )


def order_totals(documents: DataFrame) -> DataFrame:
    """Return each document's order count and total, rounded to cents after summing. Both are null if it is invalid."""
    total = rounded_sum("orders.digits", _AMOUNT_TYPE).alias("total_order_value")
    return _with_parsed_orders(documents).select(
        "document_id", F.array_size("orders").alias("order_count"), total
    )


def _with_parsed_orders(documents: DataFrame) -> DataFrame:
    """Parse each body into ``orders``, an array of (order_number, digits) structs, or null if the body is invalid."""
    orders = F.transform(
        last_per_key(object_members("body")),
        lambda member: F.struct(
            member["key"].alias("order_number"),
            number_text(member["value"]).alias("digits"),
        ),
    )
    parsed = documents.select("document_id", F.explode(F.array(orders)).alias("orders"))
    all_numeric = F.forall("orders", lambda order: order["digits"].isNotNull())
    return parsed.select(
        "document_id", F.when(all_numeric, F.col("orders")).alias("orders")
    )
