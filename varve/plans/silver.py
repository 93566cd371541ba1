"""Cleaning rules for the silver tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from varve.functions.columns import (
    MONEY_TYPE,
    CHANGE_TIME_COL,
    OPEN_END_DATE,
    UNKNOWN_KEY,
    with_load_metadata,
)
from varve.operators.cleaning import CleaningRule
from varve.sources.catalog import TableSource


def _with_common_columns(column_names: str) -> tuple[str, ...]:
    """Split the space-separated column names and append the two columns that every cleaned table keeps."""
    return (*column_names.split(), "rowguid", CHANGE_TIME_COL)


# Tables loaded into silver with their columns and values unchanged.
PASSTHROUGH_TABLES = (
    "sales_countryregioncurrency",
    "sales_creditcard",
    "sales_currency",
    "sales_currencyrate",
    "sales_personcreditcard",
    "sales_salesorderdetail",
    "sales_salesorderheadersalesreason",
    "sales_salespersonquotahistory",
    "sales_salesreason",
    "sales_salestaxrate",
    "sales_shoppingcartitem",
    "sales_specialofferproduct",
    "humanresources_department",
    "person_countryregion",
    "purchasing_shipmethod",
)

# Selected columns, null defaults and decimal casts for each silver table.
SILVER_RULES = {
    **dict.fromkeys(PASSTHROUGH_TABLES, CleaningRule()),
    "sales_customer": CleaningRule(
        keep=_with_common_columns("customerid personid storeid territoryid"),
        defaults={"personid": UNKNOWN_KEY, "storeid": UNKNOWN_KEY},
    ),
    "sales_salesorderheader": CleaningRule(
        keep=_with_common_columns(
            "salesorderid customerid salespersonid territoryid billtoaddressid shiptoaddressid shipmethodid "
            "creditcardid currencyrateid subtotal taxamt freight totaldue orderdate shipdate duedate"
        ),
        defaults={
            "salespersonid": UNKNOWN_KEY,
            "creditcardid": UNKNOWN_KEY,
            "currencyrateid": UNKNOWN_KEY,
        },
        casts={
            "subtotal": MONEY_TYPE,
            "taxamt": MONEY_TYPE,
            "freight": MONEY_TYPE,
            "totaldue": MONEY_TYPE,
        },
    ),
    "sales_salesperson": CleaningRule(
        keep=_with_common_columns(
            "businessentityid territoryid salesquota bonus commissionpct salesytd saleslastyear"
        ),
        # -1 is a sentinel for "no quota"; filter it out before summing quotas.
        defaults={"territoryid": UNKNOWN_KEY, "salesquota": -1},
        casts={
            "commissionpct": "decimal(10,3)",
            "salesytd": MONEY_TYPE,
            "saleslastyear": MONEY_TYPE,
        },
    ),
    "sales_salesterritory": CleaningRule(
        keep=_with_common_columns(
            "territoryid name countryregioncode territorygroup salesytd saleslastyear costytd costlastyear"
        ),
        casts={"salesytd": MONEY_TYPE, "saleslastyear": MONEY_TYPE},
        also_named={"territorygroup": "group"},
    ),
    "sales_salesterritoryhistory": CleaningRule(
        keep=_with_common_columns("businessentityid territoryid startdate enddate"),
        defaults={"enddate": OPEN_END_DATE},
    ),
    "sales_specialoffer": CleaningRule(
        keep=_with_common_columns(
            "specialofferid description discountpct offertype category minqty maxqty startdate enddate"
        ),
        defaults={"maxqty": 0},
        also_named={"offertype": "type"},
    ),
    "sales_store": CleaningRule(
        keep=_with_common_columns("businessentityid name salespersonid")
    ),
    "humanresources_employee": CleaningRule(
        keep=_with_common_columns(
            "businessentityid nationalidnumber jobtitle gender hiredate"
        )
    ),
    "person_person": CleaningRule(
        keep=_with_common_columns("businessentityid persontype firstname lastname")
    ),
    "person_stateprovince": CleaningRule(
        keep=_with_common_columns(
            "stateprovinceid stateprovincecode countryregioncode name territoryid"
        )
    ),
    "person_address": CleaningRule(
        keep=_with_common_columns(
            "addressid stateprovinceid addressline1 city postalcode"
        )
    ),
    "production_product": CleaningRule(
        keep=_with_common_columns("productid name sellstartdate sellenddate"),
        defaults={"sellenddate": OPEN_END_DATE},
    ),
}


def silver_rule(name: str) -> CleaningRule:
    """Return the cleaning rule for a table, raising ``ValueError`` if none is registered."""
    if name not in SILVER_RULES:
        raise ValueError(f"No cleaning rule is registered for {name}")
    return SILVER_RULES[name]


def to_silver(name: str, df: DataFrame, load_time: datetime) -> DataFrame:
    """Apply the table's cleaning rule and add the month key and load timestamp."""
    return with_load_metadata(silver_rule(name).apply(df), load_time)


class CleanedSource(TableSource):
    """Source wrapper that applies the silver rules on read, so reports can be built without writing silver."""

    def __init__(self, source: TableSource):
        self._source = source

    def read(self, name: str, after: datetime | None = None) -> DataFrame:
        """Return the cleaned rows, optionally only those modified strictly later than ``after``."""
        return silver_rule(name).apply(self._source.read(name, after))
