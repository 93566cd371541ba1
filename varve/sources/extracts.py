"""Read tables from a folder of Parquet extracts when no source database is available."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.columns import ARRIVAL_TIME_COL, CHANGE_TIME_COL, timestamp_literal
from varve.operators.watermarks import filter_changed_after
from varve.sources import catalog
from varve.sources.catalog import TableSource, lake_name

# Source tables that are each delivered in a file named after the table.
STANDALONE_TABLES = (
    catalog.ORDERS,
    catalog.ORDER_LINES,
    catalog.CUSTOMERS,
    catalog.PERSONS,
    catalog.ADDRESSES,
    catalog.CARDS,
    catalog.PRODUCTS,
    catalog.OFFER_PRODUCTS,
)

# Small source tables are delivered in one combined file; these are the columns of each table.
COMBINED_LOOKUP_FILE = "source_lookups"
COMBINED_LOOKUP_COLUMNS = {
    "person.countryregion": "countryregioncode name",
    "person.stateprovince": "stateprovinceid stateprovincecode countryregioncode name territoryid rowguid",
    "sales.salesterritory": (
        "territoryid name countryregioncode territorygroup salesytd saleslastyear costytd costlastyear rowguid"
    ),
    "purchasing.shipmethod": "shipmethodid name shipbase shiprate rowguid",
    "sales.salesperson": "businessentityid territoryid salesquota bonus commissionpct salesytd saleslastyear rowguid",
    "humanresources.employee": "businessentityid nationalidnumber jobtitle gender birthdate hiredate rowguid",
    "sales.salesterritoryhistory": "businessentityid territoryid startdate enddate rowguid",
    "sales.store": "businessentityid name salespersonid description rowguid",
    "sales.specialoffer": (
        "specialofferid description offertype category discountpct minqty maxqty startdate enddate rowguid"
    ),
}
_COMBINED_LOOKUP_TABLES = {lake_name(table): table for table in COMBINED_LOOKUP_COLUMNS}

EXTRACTED_TABLES = (*STANDALONE_TABLES, *_COMBINED_LOOKUP_TABLES)

# File drops that are stored alongside the extracts but do not come from the database.
PRICE_LIST = "price_list"
CAR_FEED = "car_feed"
ORDER_DOCUMENTS = "order_documents"

# A later full extract of the credit card table.
LATER_CARDS = "sales_creditcard_later"


def filter_by_arrival(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the rows with an arrival time in ``[start, end)``. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(ARRIVAL_TIME_COL) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(ARRIVAL_TIME_COL) < timestamp_literal(end))
    return df


def split_by_arrival(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by arrival time into disjoint batches: one before each cutoff and one for the remainder."""
    return [
        filter_by_arrival(df, start, end)
        for start, end in zip((None, *cutoffs), (*cutoffs, None))
    ]


@dataclass(frozen=True)
class ExtractFolder(TableSource):
    """A table source backed by ``<path>/<name>.parquet`` files and the combined lookup file.

    ``stored_as`` maps a table name to its file name when the two differ.
    """

    spark: SparkSession
    path: str
    arrived_before: datetime | None = None
    stored_as: Mapping[str, str] = field(default_factory=dict)
    _files: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _locks: dict[str, threading.Lock] = field(default_factory=dict, repr=False)

    def table_names(self) -> tuple[str, ...]:
        """Return the names of the source tables in an extract."""
        return EXTRACTED_TABLES

    def as_of(self, timestamp: datetime | None) -> "ExtractFolder":
        """Return a source limited to rows that arrived before ``timestamp``, for replaying past loads."""
        return replace(self, arrived_before=timestamp)

    def read(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a table, keeping only rows changed strictly later than ``after`` if it is given."""
        if name in _COMBINED_LOOKUP_TABLES:
            table = _COMBINED_LOOKUP_TABLES[name]
            lookup_df = self._file(COMBINED_LOOKUP_FILE).filter(
                f"source_table = '{table}'"
            )
            df = lookup_df.selectExpr(
                *COMBINED_LOOKUP_COLUMNS[table].split(),
                CHANGE_TIME_COL,
                ARRIVAL_TIME_COL,
            )
        else:
            df = self._file(self.stored_as.get(name, name))
        return filter_changed_after(
            filter_by_arrival(df, None, self.arrived_before), after
        )

    def is_clustered(self, name: str) -> bool:
        """Return True for combined lookup tables, which are small enough for one task to read and write all months."""
        return name in _COMBINED_LOOKUP_TABLES

    def _file(self, name: str) -> DataFrame:
        """Return a file's memoized DataFrame, so listing and schema inference run once across tables and threads."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._files:
                self._files[name] = self.spark.read.parquet(
                    f"{self.path}/{name}.parquet"
                )
            return self._files[name]
