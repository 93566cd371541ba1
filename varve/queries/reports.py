"""Reports on current orders, lines and customers. See :mod:`varve.reports`."""

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import CHANGE_TIME_COL
from varve.queries.common import (
    CURRENT_LINES_SQL,
    CURRENT_ORDERS_SQL,
    LIVE_ORDERS_SQL,
    ORDER_MONTH_SQL,
    TOTAL_SALES_SQL,
    create_temp_table,
    source_sql,
)
from varve.reports import current, households, order_documents, products, sales
from varve.sources import catalog
from varve.sources.extracts import ORDER_DOCUMENTS, ExtractFolder
from varve.sources.literal import create_literal_df

STATUS_LABELS = [(1, "in process"), (2, "approved"), (5, "shipped"), (6, "cancelled")]


def get_current_lines_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line, with counts of its versions and dropped rows."""
    lines = ExtractFolder(spark, data_dir).read(catalog.ORDER_LINES)
    return current.current_lines_with_counts(
        lines.select(
            "salesorderdetailid",
            "salesorderid",
            "productid",
            "orderqty",
            "unitprice",
            CHANGE_TIME_COL,
        )
    )


CURRENT_LINES_WITH_COUNTS_SQL = f"""
    SELECT salesorderdetailid, salesorderid, productid, orderqty, unitprice, modifieddate, version_count, rows_dropped
    FROM {CURRENT_LINES_SQL}
    JOIN (
        SELECT salesorderdetailid, count(DISTINCT modifieddate) AS version_count, count(*) - 1 AS rows_dropped
        FROM sales_salesorderdetail GROUP BY ALL
    ) USING (salesorderdetailid)"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's person, store and territory."""
    return current.customer_periods(
        ExtractFolder(spark, data_dir).read(catalog.CUSTOMERS)
    )


CUSTOMER_HISTORY_SQL = """
    WITH versions AS (
        SELECT DISTINCT customerid, modifieddate, coalesce(personid, -1) AS personid,
                        coalesce(storeid, -1) AS storeid, territoryid
        FROM sales_customer),
    starts AS (
        SELECT * FROM versions
        WINDOW in_time AS (PARTITION BY customerid ORDER BY modifieddate)
        QUALIFY personid IS DISTINCT FROM lag(personid) OVER in_time
             OR storeid IS DISTINCT FROM lag(storeid) OVER in_time
             OR territoryid IS DISTINCT FROM lag(territoryid) OVER in_time)
    SELECT customerid, modifieddate AS valid_from,
           coalesce(lead(modifieddate) OVER in_time, TIMESTAMP '2099-12-12') AS valid_to,
           personid, storeid, territoryid, lead(modifieddate) OVER in_time IS NULL AS is_current
    FROM starts
    WINDOW in_time AS (PARTITION BY customerid ORDER BY modifieddate)"""


def product_discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and discounted lines and units per product and month, after deduplicating lines."""
    extracts = ExtractFolder(spark, data_dir)
    return products.monthly_discount_lines(
        extracts.read(catalog.ORDER_LINES), extracts.read(catalog.PRODUCTS)
    )


PRODUCT_DISCOUNT_LINES_SQL = f"""
    SELECT productid AS product_id, strftime(line.modifieddate, '%Y-%m') AS month_key, upper(name) AS product_name,
           count(*) AS line_count, CAST(coalesce(sum(orderqty), 0) AS BIGINT) AS units,
           count(*) FILTER (specialofferid <> 1) AS discounted_lines,
           CAST(coalesce(sum(orderqty) FILTER (specialofferid <> 1), 0) AS BIGINT) AS discounted_units
    FROM {CURRENT_LINES_SQL} line JOIN production_product USING (productid)
    GROUP BY ALL"""


def monthly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales of active orders by country and month, with country subtotals and a grand total."""
    extracts = ExtractFolder(spark, data_dir)
    return sales.monthly_country_rollup(
        *map(extracts.read, (catalog.ORDERS, catalog.TERRITORIES, catalog.COUNTRIES))
    )


MONTHLY_COUNTRY_ROLLUP_SQL = f"""
    SELECT CASE grouping(country, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
           country, order_month, count(*) AS order_count, {TOTAL_SALES_SQL}
    FROM (
        SELECT upper(nation.name) AS country, {ORDER_MONTH_SQL}, subtotal
        FROM {LIVE_ORDERS_SQL}
        JOIN {source_sql(catalog.TERRITORIES)} territory USING (territoryid)
        JOIN {source_sql(catalog.COUNTRIES)} nation USING (countryregioncode))
    GROUP BY ROLLUP (country, order_month)
    HAVING count(*) > 0"""


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by total sales for each territory and year."""
    return sales.top_customers(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS), top_n
    )


TOP_CUSTOMERS_SQL = f"""
    SELECT territoryid, order_year,
           CAST(row_number() OVER (PARTITION BY territoryid, order_year ORDER BY total_sales DESC, customerid) AS INT)
               AS sales_rank,
           customerid, order_count, total_sales
    FROM (
        SELECT coalesce(territoryid, -1) AS territoryid, CAST(year(orderdate) AS INT) AS order_year, customerid,
               count(*) AS order_count, {TOTAL_SALES_SQL}
        FROM {LIVE_ORDERS_SQL} GROUP BY ALL)
    QUALIFY sales_rank <= 10"""


def sales_by_assigned_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per salesperson, attributed to their assigned territory as of the order date."""
    extracts = ExtractFolder(spark, data_dir)
    return sales.sales_by_assigned_territory(
        extracts.read(catalog.ORDERS), extracts.read(catalog.ASSIGNMENTS)
    )


SALES_BY_ASSIGNED_TERRITORY_SQL = f"""
    SELECT salespersonid, assigned_territoryid, {ORDER_MONTH_SQL}, count(*) AS order_count, {TOTAL_SALES_SQL}
    FROM (
        SELECT sale.*, coalesce(assignment.territoryid, -1) AS assigned_territoryid
        FROM {LIVE_ORDERS_SQL} sale
        LEFT JOIN {source_sql(catalog.ASSIGNMENTS)} assignment
          ON businessentityid = salespersonid
         AND orderdate BETWEEN startdate AND coalesce(enddate, TIMESTAMP '2099-12-12')
        WHERE salespersonid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY salesorderid ORDER BY startdate DESC, assignment.territoryid NULLS LAST) = 1)
    GROUP BY ALL"""


def sales_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the denormalized gold fact table of current order lines."""
    table = create_temp_table(spark, "gold_sales_line_fact")
    table.overwrite(products.sales_line_fact(ExtractFolder(spark, data_dir)))
    return table.read()


SALES_LINE_FACT_SQL = f"""
    SELECT salesorderdetailid, salesorderid, productid, orderqty, orderdate, status, customerid,
           upper(firstname || ' ' || lastname) AS customer_name, upper(city) AS city_sale,
           upper(cardtype) AS card_type, upper(name) AS product_name
    FROM {CURRENT_LINES_SQL}
    LEFT JOIN {CURRENT_ORDERS_SQL} USING (salesorderid)
    LEFT JOIN (
        SELECT * FROM sales_customer
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY modifieddate DESC) = 1
    ) USING (customerid)
    LEFT JOIN person_person ON businessentityid = personid
    LEFT JOIN person_address ON addressid = shiptoaddressid
    LEFT JOIN sales_creditcard USING (creditcardid)
    LEFT JOIN production_product USING (productid)"""


def count_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current orders by status label."""
    labels = create_literal_df(spark, STATUS_LABELS, "status int, status_name string")
    return sales.orders_by_status(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS), labels
    )


ORDERS_BY_STATUS_SQL = f"""
    SELECT status, status_name, count(salesorderid) AS order_count
    FROM (VALUES {", ".join(map(str, STATUS_LABELS))}) known (status, status_name)
    FULL JOIN {CURRENT_ORDERS_SQL} USING (status)
    GROUP BY ALL"""


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with orders into households: connected components over shared cards or billing addresses."""
    return households.customer_groups(
        ExtractFolder(spark, data_dir).read(catalog.ORDERS)
    )


LINKED_CUSTOMERS_SQL = """
    WITH RECURSIVE uses AS (
        SELECT customerid, 'card' AS kind, creditcardid AS id FROM sales_salesorderheader WHERE creditcardid <> -1
        UNION
        SELECT customerid, 'address', billtoaddressid FROM sales_salesorderheader WHERE billtoaddressid <> -1),
    spokes AS (SELECT customerid AS a, min(customerid) OVER (PARTITION BY kind, id) AS b FROM uses),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached (customerid, origin) AS (
        SELECT customerid, customerid FROM sales_salesorderheader
        WHERE customerid NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = customerid WHERE b > origin)
    SELECT customerid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached
    GROUP BY customerid"""


def document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of the web orders in each JSON document."""
    return order_documents.order_totals(
        ExtractFolder(spark, data_dir).read(ORDER_DOCUMENTS)
    )


def flatten_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid JSON document into one row per web order."""
    return order_documents.order_entries(
        ExtractFolder(spark, data_dir).read(ORDER_DOCUMENTS)
    )


_DOCUMENT_MEMBERS_SQL = """
    WITH objects AS MATERIALIZED (
        SELECT document_id, body FROM order_documents
        WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
    members AS (
        SELECT document_id, member.key, CAST(member.value AS VARCHAR) AS digits,
               member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
        FROM objects, json_each(body) member
        QUALIFY row_number() OVER (PARTITION BY document_id, member.key ORDER BY member.id DESC) = 1),
    valid AS (SELECT document_id FROM objects EXCEPT SELECT document_id FROM members WHERE NOT is_number)"""

DOCUMENT_TOTALS_SQL = f"""{_DOCUMENT_MEMBERS_SQL}
    SELECT document_id, order_count, total_order_value
    FROM order_documents
    LEFT JOIN (
        SELECT document_id, CAST(count(key) AS INT) AS order_count,
               TRY_CAST(round(coalesce(sum(TRY_CAST(digits AS DECIMAL(38,12))), 0), 2) AS DECIMAL(20,2))
                   AS total_order_value
        FROM valid LEFT JOIN members USING (document_id)
        GROUP BY document_id
    ) USING (document_id)"""

DOCUMENT_ENTRIES_SQL = f"""{_DOCUMENT_MEMBERS_SQL}
    SELECT document_id, key AS order_number, TRY_CAST(digits AS DECIMAL(20,2)) AS order_value
    FROM members JOIN valid USING (document_id)"""
