"""Silver-layer queries for each source table. See :mod:`varve.plans.silver` for the cleaning rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from varve.plans.silver import to_silver
from varve.queries.common import (
    LAST_LOAD_TIME,
    LAST_LOAD_SQL,
    MONTH_KEY_SQL,
    narrow_decimal_sql,
    source_sql,
)
from varve.sources import catalog
from varve.sources.extracts import ExtractFolder

_STAMPS_SQL = f"{MONTH_KEY_SQL}, {LAST_LOAD_SQL} AS last_update"
_TAIL_SQL = f"rowguid, modifieddate, {_STAMPS_SQL}"


def _cleaned(
    spark: SparkSession, data_dir: str, name: str, load_time: datetime
) -> DataFrame:
    return to_silver(name, ExtractFolder(spark, data_dir).read(name), load_time)


def orders(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver orders, filling null keys with defaults and casting amounts to two decimal places."""
    return _cleaned(spark, data_dir, catalog.ORDERS, load_time)


ORDERS_SQL = f"""
    SELECT salesorderid, customerid, coalesce(salespersonid, -1) AS salespersonid, territoryid,
           billtoaddressid, shiptoaddressid, shipmethodid, coalesce(creditcardid, -1) AS creditcardid,
           coalesce(currencyrateid, -1) AS currencyrateid,
           {narrow_decimal_sql("subtotal")} AS subtotal, {narrow_decimal_sql("taxamt")} AS taxamt,
           {narrow_decimal_sql("freight")} AS freight, {narrow_decimal_sql("totaldue")} AS totaldue,
           orderdate, shipdate, duedate, {_TAIL_SQL}
    FROM sales_salesorderheader"""


def customers(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver customers, filling null person and store IDs with defaults."""
    return _cleaned(spark, data_dir, catalog.CUSTOMERS, load_time)


CUSTOMERS_SQL = f"""
    SELECT customerid, coalesce(personid, -1) AS personid, coalesce(storeid, -1) AS storeid, territoryid, {_TAIL_SQL}
    FROM sales_customer"""


def build_silver_persons(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver persons, dropping middle names and demographics."""
    return _cleaned(spark, data_dir, catalog.PERSONS, load_time)


PERSONS_SQL = f"SELECT businessentityid, persontype, firstname, lastname, {_TAIL_SQL} FROM person_person"


def build_silver_addresses(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver addresses, dropping the second address line."""
    return _cleaned(spark, data_dir, catalog.ADDRESSES, load_time)


ADDRESSES_SQL = f"SELECT addressid, stateprovinceid, addressline1, city, postalcode, {_TAIL_SQL} FROM person_address"


def build_silver_products(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver products with their selling period, using a far-future end date for those still on sale."""
    return _cleaned(spark, data_dir, catalog.PRODUCTS, load_time)


PRODUCTS_SQL = f"""
    SELECT productid, name, sellstartdate, coalesce(sellenddate, TIMESTAMP '2099-12-12') AS sellenddate, {_TAIL_SQL}
    FROM production_product"""


def build_silver_salespersons(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver salespersons, filling null territories and quotas with defaults and narrowing decimal columns."""
    return _cleaned(spark, data_dir, catalog.SALESPERSONS, load_time)


SALESPERSONS_SQL = f"""
    SELECT businessentityid, coalesce(territoryid, -1) AS territoryid, coalesce(salesquota, -1) AS salesquota, bonus,
           {narrow_decimal_sql("commissionpct", 3)} AS commissionpct, {narrow_decimal_sql("salesytd")} AS salesytd,
           {narrow_decimal_sql("saleslastyear")} AS saleslastyear, {_TAIL_SQL}
    FROM {source_sql(catalog.SALESPERSONS)}"""


def build_silver_territories(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver territories, casting sales amounts to two decimal places."""
    return _cleaned(spark, data_dir, catalog.TERRITORIES, load_time)


TERRITORIES_SQL = f"""
    SELECT territoryid, name, countryregioncode, territorygroup, {narrow_decimal_sql("salesytd")} AS salesytd,
           {narrow_decimal_sql("saleslastyear")} AS saleslastyear, costytd, costlastyear, {_TAIL_SQL}
    FROM {source_sql(catalog.TERRITORIES)}"""


def build_silver_assignments(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver territory assignments, using a far-future end date for open-ended assignments."""
    return _cleaned(spark, data_dir, catalog.ASSIGNMENTS, load_time)


ASSIGNMENTS_SQL = f"""
    SELECT businessentityid, territoryid, startdate, coalesce(enddate, TIMESTAMP '2099-12-12') AS enddate, {_TAIL_SQL}
    FROM {source_sql(catalog.ASSIGNMENTS)}"""


def build_silver_offers(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver special offers, filling null maximum quantities with zero."""
    return _cleaned(spark, data_dir, catalog.OFFERS, load_time)


OFFERS_SQL = f"""
    SELECT specialofferid, description, discountpct, offertype, category, minqty, coalesce(maxqty, 0) AS maxqty,
           startdate, enddate, {_TAIL_SQL}
    FROM {source_sql(catalog.OFFERS)}"""


def build_silver_stores(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver stores, keeping the store name and salesperson."""
    return _cleaned(spark, data_dir, catalog.STORES, load_time)


STORES_SQL = f"SELECT businessentityid, name, salespersonid, {_TAIL_SQL} FROM {source_sql(catalog.STORES)}"


def build_silver_employees(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver employees, dropping birth dates."""
    return _cleaned(spark, data_dir, catalog.EMPLOYEES, load_time)


EMPLOYEES_SQL = f"""
    SELECT businessentityid, nationalidnumber, jobtitle, gender, hiredate, {_TAIL_SQL}
    FROM {source_sql(catalog.EMPLOYEES)}"""


def build_silver_states(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver states, keeping the join keys that link addresses to countries and territories."""
    return _cleaned(spark, data_dir, catalog.STATES, load_time)


STATES_SQL = f"""
    SELECT stateprovinceid, stateprovincecode, countryregioncode, name, territoryid, {_TAIL_SQL}
    FROM {source_sql(catalog.STATES)}"""


def build_silver_order_lines(
    spark: SparkSession, data_dir: str, load_time: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Build silver order lines, adding the month key and load timestamp to otherwise unchanged rows."""
    return _cleaned(spark, data_dir, catalog.ORDER_LINES, load_time)


def passthrough_sql(name: str) -> str:
    """Return the SQL for a silver table that keeps all of its source columns."""
    return f"SELECT *, {_STAMPS_SQL} FROM {source_sql(name)}"


ORDER_LINES_SQL = passthrough_sql(catalog.ORDER_LINES)

CLEANED_TABLES_SQL = {
    catalog.ORDERS: ORDERS_SQL,
    catalog.CUSTOMERS: CUSTOMERS_SQL,
    catalog.PERSONS: PERSONS_SQL,
    catalog.ADDRESSES: ADDRESSES_SQL,
    catalog.PRODUCTS: PRODUCTS_SQL,
    catalog.SALESPERSONS: SALESPERSONS_SQL,
    catalog.TERRITORIES: TERRITORIES_SQL,
    catalog.ASSIGNMENTS: ASSIGNMENTS_SQL,
    catalog.OFFERS: OFFERS_SQL,
    catalog.STORES: STORES_SQL,
    catalog.EMPLOYEES: EMPLOYEES_SQL,
    catalog.STATES: STATES_SQL,
}
