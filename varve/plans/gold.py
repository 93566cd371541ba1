"""The seven standard sales reports of the gold layer, built from silver tables.

Silver retains all revisions and duplicates, and these reports count them all: a fact counts once per matching
row of each joined table. Each report includes the facts' change time in its grain, so that incremental loads
can append to it. Names are grouped as stored and then converted to upper case, so two rows may look like
duplicates. For metrics on current orders see :mod:`varve.reports`.

Facts are pre-aggregated before joins on low-cardinality keys. Aggregating by customer, address or card would
barely reduce the row count, so these are joined first and rely on Spark's skew handling. Where a table has
duplicate keys, matches are counted as weights to avoid join fan-out.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL
from varve.functions.sales import display_name, is_delayed, round_to_whole
from varve.operators.joins import lookup_join, weighted_join, weighted_sum
from varve.sources import catalog


def sales_by_country(
    orders: DataFrame, territories: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate sales count and amount by the country of the order's territory."""
    sales = with_country(
        _aggregate_order_measures(orders, "territoryid"), territories, countries
    )
    return (
        sales.groupBy("name", CHANGE_TIME_COL)
        .agg(
            weighted_sum("order_rows").alias("sales_quantity"),
            _total_sales().alias("total_sales"),
        )
        .select(
            F.upper("name").alias("country"),
            "sales_quantity",
            "total_sales",
            CHANGE_TIME_COL,
        )
    )


def sales_per_customer(
    orders: DataFrame, customers: DataFrame, persons: DataFrame
) -> DataFrame:
    """Sum the sales amount per person. Customers without a person record, such as stores, are excluded."""
    sales = weighted_join(
        _select_order_measures(orders, "customerid"),
        customers,
        "customerid",
        "personid",
    )
    sales = lookup_join(
        sales, _select_person_names(persons), "personid", "businessentityid", "inner"
    )
    return (
        sales.groupBy("personid", "firstname", "lastname", CHANGE_TIME_COL)
        .agg(_total_sales().alias("total"))
        .select(
            F.col("personid").alias("customer_id"),
            display_name().alias("customer_name"),
            "total",
            CHANGE_TIME_COL,
        )
    )


def sales_per_employee(
    orders: DataFrame, salespersons: DataFrame, employees: DataFrame, persons: DataFrame
) -> DataFrame:
    """Count sales per salesperson who is an employee. Orders without a salesperson are excluded."""
    join_key = "businessentityid"
    sales_employees = weighted_join(
        weighted_join(_select_person_names(persons), salespersons, join_key),
        employees,
        join_key,
    )
    sales = lookup_join(
        _aggregate_order_measures(orders, "salespersonid"),
        sales_employees,
        "salespersonid",
        join_key,
        "inner",
    )
    return (
        sales.groupBy(
            F.col("salespersonid").alias("employee_id"),
            "firstname",
            "lastname",
            CHANGE_TIME_COL,
        )
        .agg(weighted_sum("order_rows").alias("quantity_sales"))
        .select(
            "employee_id",
            display_name().alias("employee_name"),
            "quantity_sales",
            CHANGE_TIME_COL,
        )
    )


def sales_per_city_country(
    orders: DataFrame, addresses: DataFrame, states: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate sales count and amount by the city and country of the shipping address."""
    locations = addresses.select("addressid", "city", "stateprovinceid")
    sales = lookup_join(
        _select_order_measures(orders, "shiptoaddressid"),
        locations,
        "shiptoaddressid",
        "addressid",
        "inner",
    )
    sales = weighted_join(sales, states, "stateprovinceid", "countryregioncode")
    sales = weighted_join(sales, countries, "countryregioncode", "name")
    return (
        sales.groupBy("name", "city", CHANGE_TIME_COL)
        .agg(
            weighted_sum("order_rows").alias("quantity_sales"),
            _total_sales().alias("total_sales"),
        )
        .select(
            F.upper("name").alias("country_sale"),
            F.upper("city").alias("city_sale"),
            "quantity_sales",
            "total_sales",
            CHANGE_TIME_COL,
        )
    )


def quantity_sales_per_ship_method(
    orders: DataFrame, ship_methods: DataFrame
) -> DataFrame:
    """Count sales and delayed deliveries per ship method name, base charge and rate."""
    sales = _aggregate_order_measures(
        orders, "shipmethodid", F.count_if(is_delayed()).alias("delayed")
    )
    sales = weighted_join(
        sales, ship_methods, "shipmethodid", "name", "shipbase", "shiprate"
    )
    return (
        sales.groupBy(
            "name",
            F.col("shipbase").alias("ship_base"),
            F.col("shiprate").alias("ship_rate"),
            CHANGE_TIME_COL,
        )
        .agg(
            weighted_sum("order_rows").alias("quantity"),
            weighted_sum("delayed").alias("delayed_deliveries"),
        )
        .select(
            F.upper("name").alias("ship_name"),
            "ship_base",
            "ship_rate",
            "quantity",
            "delayed_deliveries",
            CHANGE_TIME_COL,
        )
    )


def sales_per_card_type(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Count sales per card type. Orders paid without a card are excluded."""
    counts = sales_per_stored_card_type(orders, cards)
    return counts.select(
        F.upper("cardtype").alias("card_type"), "sales_quantity", CHANGE_TIME_COL
    )


def sales_per_stored_card_type(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Count sales per card type, preserving its case so that type and change time form a unique key."""
    card_types = cards.select("creditcardid", "cardtype")
    sales = lookup_join(
        _select_order_measures(orders, "creditcardid"),
        card_types,
        "creditcardid",
        how="inner",
    )
    return sales.groupBy("cardtype", CHANGE_TIME_COL).agg(
        F.sum("order_rows").alias("sales_quantity")
    )


def quantity_sales_per_product(
    order_lines: DataFrame, offer_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum units per product, counting an order line once for each offer that lists its product.

    ``quantity_sales_discount`` counts lines that reference any offer, including the no-discount offer. For
    actual units and discounts see :func:`varve.reports.products.monthly_discount_lines`.
    """
    sales = order_lines.groupBy("productid", CHANGE_TIME_COL).agg(
        F.sum("orderqty").alias("units"), F.count("specialofferid").alias("offer_lines")
    )
    weighted_products = weighted_join(
        products.select("productid", "name"), offer_products, "productid"
    )
    sales = lookup_join(sales, weighted_products, "productid", how="inner")
    return (
        sales.groupBy(F.col("productid").alias("product_id"), "name", CHANGE_TIME_COL)
        .agg(
            weighted_sum("units").alias("quantity_sales"),
            weighted_sum("offer_lines").alias("quantity_sales_discount"),
        )
        .withColumn("product_name", F.upper("name"))
        .select(
            "product_id",
            "product_name",
            "quantity_sales",
            "quantity_sales_discount",
            CHANGE_TIME_COL,
        )
    )


def with_country(
    sales: DataFrame, territories: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add the ``name`` of the country of each row's territory, and the ``weight`` of the match."""
    sales = weighted_join(sales, territories, "territoryid", "countryregioncode")
    return weighted_join(sales, countries, "countryregioncode", "name")


def _total_sales() -> Column:
    """Return the weighted sum of subtotals, rounded to a whole number, or null if there are no values."""
    return round_to_whole(weighted_sum("subtotal"))


def _select_person_names(persons: DataFrame) -> DataFrame:
    return persons.select("businessentityid", "firstname", "lastname")


def _select_order_measures(orders: DataFrame, key_col: str) -> DataFrame:
    return orders.selectExpr(key_col, CHANGE_TIME_COL, "1L AS order_rows", "subtotal")


def _aggregate_order_measures(
    orders: DataFrame, key_col: str, *extra_aggs: Column
) -> DataFrame:
    base_aggs = F.count("*").alias("order_rows"), F.sum("subtotal").alias("subtotal")
    return orders.groupBy(key_col, CHANGE_TIME_COL).agg(*base_aggs, *extra_aggs)


class GoldReport(NamedTuple):
    """The definition of a registered gold report.

    Attributes:
        build: The function that builds the report.
        inputs: The silver tables passed to ``build``. The first is the fact table.
        quantity: The sales or unit count column, if any.
        amount: The monetary amount column, if any.
        follows_facts: Whether the rows for a given change time depend only on facts with that change time.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    quantity: str | None = None
    amount: str | None = None
    follows_facts: bool = True


GOLD_REPORTS = {
    "sales_by_country": GoldReport(
        sales_by_country,
        (catalog.ORDERS, catalog.TERRITORIES, catalog.COUNTRIES),
        quantity="sales_quantity",
        amount="total_sales",
    ),
    "sales_per_customer": GoldReport(
        sales_per_customer,
        (catalog.ORDERS, catalog.CUSTOMERS, catalog.PERSONS),
        amount="total",
    ),
    "sales_per_employee": GoldReport(
        sales_per_employee,
        (catalog.ORDERS, catalog.SALESPERSONS, catalog.EMPLOYEES, catalog.PERSONS),
        quantity="quantity_sales",
    ),
    "sales_per_city_country": GoldReport(
        sales_per_city_country,
        (catalog.ORDERS, catalog.ADDRESSES, catalog.STATES, catalog.COUNTRIES),
        quantity="quantity_sales",
        amount="total_sales",
    ),
    "quantity_sales_per_ship_method": GoldReport(
        quantity_sales_per_ship_method,
        (catalog.ORDERS, catalog.SHIP_METHODS),
        quantity="quantity",
    ),
    "sales_per_card_type": GoldReport(
        sales_per_card_type,
        (catalog.ORDERS, catalog.CARDS),
        quantity="sales_quantity",
    ),
    "quantity_sales_per_product": GoldReport(
        quantity_sales_per_product,
        (catalog.ORDER_LINES, catalog.OFFER_PRODUCTS, catalog.PRODUCTS),
        quantity="quantity_sales",
    ),
}

GOLD_INPUTS = tuple(
    dict.fromkeys(name for report in GOLD_REPORTS.values() for name in report.inputs)
)


def gold_report(
    name: str, reports: Mapping[str, GoldReport] = GOLD_REPORTS
) -> GoldReport:
    """Return the report registered under ``name``, or raise ``ValueError`` if there is none."""
    if name not in reports:
        raise ValueError(f"No gold report is registered as {name}")
    return reports[name]
