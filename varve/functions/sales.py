"""Shared business definitions that keep reports and models consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.columns import round_to_cents

CANCELLED_STATUS = 6
NO_DISCOUNT_OFFER = 1
DELAYED_AFTER_DAYS = 14

SALES_TOTAL_TYPE = "decimal(20,2)"


def display_name() -> Column:
    """Return a person's first and last name in upper case, or null if either is null."""
    return F.upper(F.concat("firstname", F.lit(" "), "lastname"))


def is_delayed() -> Column:
    """Return whether an order is due more than 14 days after it was placed, or null if it has no due date."""
    return F.expr(f"duedate - orderdate > INTERVAL {DELAYED_AFTER_DAYS} DAYS")


def total_sales() -> Column:
    """Sum a group's subtotals, each rounded to cents. Null or overflowing subtotals count as zero."""
    return F.coalesce(F.sum(round_to_cents("subtotal")), F.lit(0)).cast(
        SALES_TOTAL_TYPE
    )


def round_to_whole(amount: Column) -> Column:
    """Round an amount to a whole number, half away from zero."""
    return F.round(amount).cast("decimal(19,0)")


def line_amount() -> Column:
    """Compute quantity times price, net of discount, rounded once to four decimal places. Nulls count as zero.

    The multiplier (1 - discount) is expressed in basis points. As a fraction it would push the product's
    precision past 38 digits, and Spark would round it to six decimal places before the final rounding to four.
    """
    gross = F.expr("coalesce(orderqty * unitprice, 0)")
    basis_points = F.expr(
        "CAST((1 - coalesce(unitpricediscount, 0)) * 10000 AS DECIMAL(19,0))"
    )
    return (F.round(gross * basis_points) * F.expr("0.0001")).cast("decimal(28,4)")
