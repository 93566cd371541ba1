"""The seven standard gold reports, computed directly from the extracts. See :mod:`varve.plans.gold`.

Each report's SQL is a template with a placeholder per source table, so it can also run against the source
data as of an earlier load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varve.plans.gold import GOLD_INPUTS, gold_report
from varve.plans.silver import CleanedSource
from varve.queries.common import narrow_decimal_sql, source_sql
from varve.sources.extracts import ExtractFolder


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales count and amount by country and modification time."""
    return _build_report(spark, data_dir, "sales_by_country")


def sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales amount by individual customer and modification time."""
    return _build_report(spark, data_dir, "sales_per_customer")


def sales_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by salesperson and modification time."""
    return _build_report(spark, data_dir, "sales_per_employee")


def sales_per_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales count and amount by ship-to city, country and modification time."""
    return _build_report(spark, data_dir, "sales_per_city_country")


def quantity_sales_per_ship_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and delayed deliveries by ship method and modification time."""
    return _build_report(spark, data_dir, "quantity_sales_per_ship_method")


def sales_per_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by card type and modification time."""
    return _build_report(spark, data_dir, "sales_per_card_type")


def quantity_sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by product and modification time. Each order line is counted once per offer on its product."""
    return _build_report(spark, data_dir, "quantity_sales_per_product")


def _build_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    silver = CleanedSource(ExtractFolder(spark, data_dir))
    report = gold_report(name)
    return report.build(*map(silver.read, report.inputs))


_WHOLE_SALES_SQL = (
    f"CAST(round(sum({narrow_decimal_sql('sale.subtotal')})) AS DECIMAL(19,0))"
)
_FULL_NAME_SQL = "upper(firstname || ' ' || lastname)"

_TEMPLATES_SQL = {
    "sales_by_country": """
        SELECT upper(nation.name) AS country, count(*) AS sales_quantity, {whole_sales} AS total_sales,
               sale.modifieddate
        FROM {sales_salesorderheader} sale
        JOIN {sales_salesterritory} territory USING (territoryid)
        JOIN {person_countryregion} nation USING (countryregioncode)
        GROUP BY nation.name, sale.modifieddate""",
    "sales_per_customer": """
        SELECT businessentityid AS customer_id, {full_name} AS customer_name, {whole_sales} AS total,
               sale.modifieddate
        FROM {sales_salesorderheader} sale
        JOIN {sales_customer} account USING (customerid)
        JOIN {person_person} person ON businessentityid = coalesce(personid, -1)
        GROUP BY ALL""",
    "sales_per_employee": """
        SELECT businessentityid AS employee_id, {full_name} AS employee_name, count(*) AS quantity_sales,
               sale.modifieddate
        FROM {sales_salesperson} seller
        JOIN {humanresources_employee} employee USING (businessentityid)
        JOIN {person_person} person USING (businessentityid)
        JOIN {sales_salesorderheader} sale ON businessentityid = coalesce(salespersonid, -1)
        GROUP BY ALL""",
    "sales_per_city_country": """
        SELECT upper(nation.name) AS country_sale, upper(city) AS city_sale, count(*) AS quantity_sales,
               {whole_sales} AS total_sales, sale.modifieddate
        FROM {sales_salesorderheader} sale
        JOIN {person_address} address ON addressid = shiptoaddressid
        JOIN {person_stateprovince} state USING (stateprovinceid)
        JOIN {person_countryregion} nation USING (countryregioncode)
        GROUP BY nation.name, city, sale.modifieddate""",
    "quantity_sales_per_ship_method": """
        SELECT upper(name) AS ship_name, shipbase AS ship_base, shiprate AS ship_rate, count(*) AS quantity,
               count(*) FILTER (duedate > orderdate + INTERVAL 336 HOUR) AS delayed_deliveries, sale.modifieddate
        FROM {sales_salesorderheader} sale
        JOIN {purchasing_shipmethod} carrier USING (shipmethodid)
        GROUP BY name, shipbase, shiprate, sale.modifieddate""",
    "sales_per_card_type": """
        SELECT upper(cardtype) AS card_type, count(*) AS sales_quantity, sale.modifieddate
        FROM {sales_salesorderheader} sale
        JOIN {sales_creditcard} card ON card.creditcardid = coalesce(sale.creditcardid, -1)
        GROUP BY cardtype, sale.modifieddate""",
    "quantity_sales_per_product": """
        SELECT productid AS product_id, upper(name) AS product_name, CAST(sum(orderqty) AS BIGINT) AS quantity_sales,
               count(line.specialofferid) AS quantity_sales_discount, line.modifieddate
        FROM {sales_salesorderdetail} line
        JOIN {sales_specialofferproduct} listing USING (productid)
        JOIN {production_product} product USING (productid)
        GROUP BY ALL""",
}


def report_sql(name: str, table_sql: Callable[[str], str] = source_sql) -> str:
    """Render a report's SQL template, using ``table_sql`` to resolve each source table."""
    sql_by_table = {table: table_sql(table) for table in GOLD_INPUTS}
    return _TEMPLATES_SQL[name].format(
        whole_sales=_WHOLE_SALES_SQL, full_name=_FULL_NAME_SQL, **sql_by_table
    )


SALES_BY_COUNTRY_SQL = report_sql("sales_by_country")
SALES_PER_CUSTOMER_SQL = report_sql("sales_per_customer")
SALES_PER_EMPLOYEE_SQL = report_sql("sales_per_employee")
SALES_PER_CITY_COUNTRY_SQL = report_sql("sales_per_city_country")
QUANTITY_SALES_PER_SHIP_METHOD_SQL = report_sql("quantity_sales_per_ship_method")
SALES_PER_CARD_TYPE_SQL = report_sql("sales_per_card_type")
QUANTITY_SALES_PER_PRODUCT_SQL = report_sql("quantity_sales_per_product")
