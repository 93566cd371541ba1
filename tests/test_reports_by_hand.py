"""Tests for the sales reports on a small synthetic dataset with hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.support import at, to_multiset
from varve.operators.watermarks import filter_changed_after
from varve.plans.gold import GOLD_REPORTS
from varve.plans.lake import Lake
from varve.plans.loads import Load, LoadMode
from varve.quality.keys import piled_up_versions
from varve.reports.products import monthly_discount_lines, sales_line_fact
from varve.sources import catalog
from varve.sources.catalog import TableSource
from varve.sources.literal import create_literal_df

MAY = at("2024-05-01")
JUNE = at("2024-06-01")
JULY = at("2024-07-01")

# Table schemas, excluding the trailing modifieddate column present in every row.
SCHEMAS = {
    catalog.ORDERS: (
        "salesorderid int, revisionnumber int, status int, customerid int, salespersonid int, territoryid int, "
        "shiptoaddressid int, shipmethodid int, creditcardid int, subtotal decimal(10,2), orderdate timestamp_ntz, "
        "duedate timestamp_ntz"
    ),
    catalog.ORDER_LINES: "salesorderdetailid int, salesorderid int, productid int, specialofferid int, orderqty int",
    catalog.CUSTOMERS: "customerid int, personid int",
    catalog.PERSONS: "businessentityid int, firstname string, lastname string",
    catalog.SALESPERSONS: "businessentityid int",
    catalog.EMPLOYEES: "businessentityid int",
    catalog.TERRITORIES: "territoryid int, countryregioncode string",
    catalog.COUNTRIES: "countryregioncode string, name string",
    catalog.STATES: "stateprovinceid int, countryregioncode string",
    catalog.ADDRESSES: "addressid int, city string, stateprovinceid int",
    catalog.SHIP_METHODS: "shipmethodid int, name string, shipbase int, shiprate int",
    catalog.CARDS: "creditcardid int, cardtype string",
    catalog.PRODUCTS: "productid int, name string",
    catalog.OFFER_PRODUCTS: "specialofferid int, productid int",
}
ROWS = {
    catalog.ORDERS: [
        (1, 0, 5, 10, 21, 1, 30, 1, 40, Decimal("10.25"), MAY, at("2024-05-15"), MAY),
        (2, 0, 5, 10, 21, 1, 30, 1, 41, Decimal("0.25"), MAY, at("2024-05-16"), MAY),
        (3, 0, 5, 11, 22, 1, 31, 1, 40, None, JUNE, None, JUNE),
        (4, 0, 5, 99, -1, 9, 99, 9, -1, Decimal("7.00"), JUNE, JULY, JUNE),
    ],
    catalog.ORDER_LINES: [
        (1, 1, 50, 1, 2, MAY),
        (2, 2, 50, None, 3, MAY),
        (3, 3, 51, 2, 4, JUNE),
    ],
    catalog.CUSTOMERS: [(10, 20, MAY), (10, 20, JUNE), (11, 22, MAY)],
    catalog.PERSONS: [
        (20, "Ada", "Moss", MAY),
        (21, "Bo", "Reed", MAY),
        (22, None, "Vale", MAY),
    ],
    catalog.SALESPERSONS: [(21, MAY), (22, MAY)],
    catalog.EMPLOYEES: [(21, MAY)],
    catalog.TERRITORIES: [(1, "AA", MAY)],
    catalog.COUNTRIES: [("AA", "Aland", MAY)],
    catalog.STATES: [(5, "AA", MAY)],
    catalog.ADDRESSES: [(30, "Ash", 5, MAY), (31, None, 5, MAY)],
    catalog.SHIP_METHODS: [(1, "Cart", 3, 4, MAY)],
    catalog.CARDS: [(40, "Gold", MAY), (41, "gold", MAY)],
    catalog.PRODUCTS: [(50, "Bell", MAY), (51, "Horn", MAY)],
    catalog.OFFER_PRODUCTS: [(1, 50, MAY), (2, 50, MAY)],
}
EXPECTED = {
    "sales_by_country": [("ALAND", 2, 11, MAY), ("ALAND", 1, None, JUNE)],
    # Customer 10 has two rows, so each of their orders counts twice.
    "sales_per_customer": [(20, "ADA MOSS", 21, MAY), (22, None, None, JUNE)],
    "sales_per_employee": [(21, "BO REED", 2, MAY)],
    "sales_per_city_country": [
        ("ALAND", "ASH", 2, 11, MAY),
        ("ALAND", None, 1, None, JUNE),
    ],
    "quantity_sales_per_ship_method": [
        ("CART", 3, 4, 2, 1, MAY),
        ("CART", 3, 4, 1, 0, JUNE),
    ],
    "sales_per_card_type": [("GOLD", 1, MAY), ("GOLD", 1, MAY), ("GOLD", 1, JUNE)],
    # Product 50 (Bell) matches two offers and counts twice; product 51 (Horn) matches none and is dropped.
    "quantity_sales_per_product": [(50, "BELL", 10, 2, MAY)],
}


class FakeTableSource(TableSource):
    """In-memory source that returns ``ROWS`` plus any rows added by a test."""

    def __init__(self, spark, added=None):
        self.spark, self.added = spark, added or {}

    def read(self, name, after=None):
        schema = f"{SCHEMAS[name]}, modifieddate timestamp_ntz"
        return filter_changed_after(
            create_literal_df(
                self.spark, ROWS[name] + self.added.get(name, []), schema
            ),
            after,
        )


@pytest.mark.parametrize("name", GOLD_REPORTS)
def test_gold_report_matches_expected_rows(spark, name):
    report = GOLD_REPORTS[name]
    assert to_multiset(
        report.build(*map(FakeTableSource(spark).read, report.inputs))
    ) == to_multiset(EXPECTED[name])


def test_line_reports_use_latest_dimension_versions_without_duplicates(spark, tmp_path):
    updates = {
        catalog.PRODUCTS: [(50, "Gong", JULY)],
        catalog.PERSONS: [(20, "Ada", "Fern", JULY)],
        catalog.ADDRESSES: [(30, "Elm", 5, JULY)],
        catalog.CARDS: [(40, None, JULY)],
    }
    bronze = Lake(spark, tmp_path).bronze
    names = [*updates, *catalog.VERSION_KEYS]
    Load(LoadMode.FULL, JUNE).fill(
        bronze, FakeTableSource(spark), names
    ).raise_on_problems()
    Load(LoadMode.INCREMENTAL, JULY).fill(
        bronze, FakeTableSource(spark, updates), names
    ).raise_on_problems()

    names = "customer_name", "city_sale", "card_type", "product_name"
    lines_df = sales_line_fact(bronze).select("salesorderdetailid", *names)
    assert to_multiset(lines_df) == to_multiset(
        [
            (1, "ADA FERN", "ELM", None, "GONG"),
            (2, "ADA FERN", "ELM", "GOLD", "GONG"),
            (3, None, None, None, "HORN"),
        ]
    )
    monthly_df = monthly_discount_lines(
        bronze.read(catalog.ORDER_LINES), bronze.read(catalog.PRODUCTS)
    )
    assert to_multiset(monthly_df) == to_multiset(
        [(50, "2024-05", "GONG", 2, 5, 0, 0), (51, "2024-06", "HORN", 1, 4, 1, 4)]
    )


def test_redelivered_version_with_different_values_counts_as_distinct_row(spark):
    source = FakeTableSource(
        spark, {catalog.CUSTOMERS: [(11, 22, MAY), (11, None, MAY)]}
    )
    counts_df = piled_up_versions(source).filter(f"table_name = '{catalog.CUSTOMERS}'")
    assert counts_df.first()[1:] == (5, 4, 2, 2, 3)
