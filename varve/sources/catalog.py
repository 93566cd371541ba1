"""The tables of the sales database and their names in the lake."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

# All tables ingested into the lake, as schema.table.
SOURCE_TABLES = (
    "sales.countryregioncurrency",
    "sales.creditcard",
    "sales.currency",
    "sales.currencyrate",
    "sales.customer",
    "sales.personcreditcard",
    "sales.salesorderdetail",
    "sales.salesorderheader",
    "sales.salesorderheadersalesreason",
    "sales.salesperson",
    "sales.salespersonquotahistory",
    "sales.salesreason",
    "sales.salestaxrate",
    "sales.salesterritory",
    "sales.salesterritoryhistory",
    "sales.shoppingcartitem",
    "sales.specialoffer",
    "sales.specialofferproduct",
    "sales.store",
    "humanresources.employee",
    "humanresources.department",
    "person.countryregion",
    "person.person",
    "person.stateprovince",
    "person.address",
    "purchasing.shipmethod",
    "production.product",
)

ORDERS = "sales_salesorderheader"
ORDER_LINES = "sales_salesorderdetail"
CUSTOMERS = "sales_customer"
CARDS = "sales_creditcard"
SALESPERSONS = "sales_salesperson"
TERRITORIES = "sales_salesterritory"
ASSIGNMENTS = "sales_salesterritoryhistory"
OFFERS = "sales_specialoffer"
OFFER_PRODUCTS = "sales_specialofferproduct"
STORES = "sales_store"
EMPLOYEES = "humanresources_employee"
COUNTRIES = "person_countryregion"
PERSONS = "person_person"
STATES = "person_stateprovince"
ADDRESSES = "person_address"
SHIP_METHODS = "purchasing_shipmethod"
PRODUCTS = "production_product"

# Tables that arrive as appended row versions, mapped to (key column, version ordering column).
# Rows that match on both columns are duplicates.
VERSION_KEYS = {
    ORDERS: ("salesorderid", "revisionnumber"),
    ORDER_LINES: ("salesorderdetailid", "modifieddate"),
    CUSTOMERS: ("customerid", "modifieddate"),
}


def lake_name(source_table: str) -> str:
    """Convert a source table name to a safe folder and view name, e.g. ``sales.store`` to ``sales_store``."""
    return source_table.replace(".", "_")


class TableSource(Protocol):
    """Interface for reading tables by name from a database, a folder of extracts or a lake layer."""

    def read(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a table, keeping only rows changed strictly later than ``after`` if it is given."""

    def may_have_rows_after(self, name: str, watermark: datetime) -> bool:
        """Return False only if it is known, without a scan, that no row changed after ``watermark``."""
        return True

    def is_clustered(self, name: str) -> bool:
        """Return whether the table's input partitions can be written by month without a shuffle."""
        return False
