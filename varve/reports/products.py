"""Reports on order lines. Each function takes raw source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL, MONTH_KEY_COL, month_of
from varve.functions.sales import NO_DISCOUNT_OFFER, display_name
from varve.operators.joins import lookup_join
from varve.operators.latest import latest_per_key
from varve.reports.current import get_current_lines, get_current_orders
from varve.sources import catalog
from varve.sources.catalog import TableSource


def monthly_discount_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return total and discounted line counts and units per product and month."""
    is_discounted = f"specialofferid != {NO_DISCOUNT_OFFER}"
    monthly_totals = (
        get_current_lines(lines)
        .groupBy(
            F.col("productid").alias("product_id"),
            month_of(CHANGE_TIME_COL).alias(MONTH_KEY_COL),
        )
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("coalesce(sum(orderqty), 0) AS units"),
            F.expr(f"count_if({is_discounted}) AS discounted_lines"),
            F.expr(
                f"coalesce(sum(orderqty) FILTER (WHERE {is_discounted}), 0) AS discounted_units"
            ),
        )
    )
    return lookup_join(
        monthly_totals, _get_product_names(products), "product_id", "productid", "inner"
    ).select(
        "product_id",
        MONTH_KEY_COL,
        "product_name",
        "line_count",
        "units",
        "discounted_lines",
        "discounted_units",
    )


def sales_line_fact(tables: TableSource) -> DataFrame:
    """Return one row per current order line, enriched with order, customer, ship-to city, card type and product.

    Order-level lookups run once per order, before the join to its lines. Only the current version of each
    record is joined, so no line is dropped or duplicated. Unmatched join keys produce nulls.
    """
    persons = _get_latest_values(
        tables.read(catalog.PERSONS), "businessentityid", customer_name=display_name()
    )
    cities = _get_latest_values(
        tables.read(catalog.ADDRESSES), "addressid", city_sale=F.upper("city")
    )
    cards = _get_latest_values(
        tables.read(catalog.CARDS), "creditcardid", card_type=F.upper("cardtype")
    )
    customers = _get_latest_values(
        tables.read(catalog.CUSTOMERS), "customerid", personid=F.col("personid")
    )
    customers = lookup_join(customers, persons, "personid", "businessentityid")

    orders = get_current_orders(tables.read(catalog.ORDERS))
    orders = lookup_join(orders, cards, "creditcardid")
    orders = lookup_join(orders, cities, "shiptoaddressid", "addressid")
    orders = lookup_join(orders, customers, "customerid").select(
        "salesorderid",
        "orderdate",
        "status",
        "customerid",
        "customer_name",
        "city_sale",
        "card_type",
    )

    lines = get_current_lines(tables.read(catalog.ORDER_LINES))
    lines = lookup_join(
        lines.select("salesorderdetailid", "salesorderid", "productid", "orderqty"),
        orders,
        "salesorderid",
    )
    return lookup_join(
        lines, _get_product_names(tables.read(catalog.PRODUCTS)), "productid"
    )


def _get_product_names(products: DataFrame) -> DataFrame:
    return _get_latest_values(products, "productid", product_name=F.upper("name"))


def _get_latest_values(versions: DataFrame, key: str, **columns: Column) -> DataFrame:
    """Return each key with ``columns`` evaluated on its latest version."""
    projected = versions.withColumns(columns).select(key, CHANGE_TIME_COL, *columns)
    return latest_per_key(projected, [key], [CHANGE_TIME_COL]).drop(CHANGE_TIME_COL)
