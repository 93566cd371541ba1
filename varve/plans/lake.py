"""Storage layout of the four lake layers and their tables."""

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import MONTH_KEY_COL, quoted, with_load_metadata
from varve.sources.catalog import TableSource
from varve.storage import Folder
from varve.tables.month_folder import MonthFolder
from varve.tables.registration import register
from varve.tables.versioned import VersionedTable

LANDING, BRONZE, SILVER, GOLD = LAYERS = ("landing", "bronze", "silver", "gold")


class WriteBatch(NamedTuple):
    """A batch of rows to write to a layer. For ``clustered`` see :func:`varve.tables.writing.rebalance_for_write`."""

    rows: DataFrame
    load_time: datetime
    clustered: bool = False

    def stamped(self) -> DataFrame:
        """Return the rows with load metadata columns added."""
        return with_load_metadata(self.rows, self.load_time)


class Layer(TableSource):
    """Versioned tables partitioned by month, each stored as ``<root>/<layer>_<name>``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def stored_name(self, name: str) -> str:
        """Return a table's folder name."""
        return f"{self.name}_{name}"

    def path_of(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.root}/{self.stored_name(name)}"

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return VersionedTable(self.spark, self.path_of(name), MONTH_KEY_COL)

    def table_names(self) -> list[str]:
        """List the tables that exist in this layer."""
        prefix = self.stored_name("")
        folders = Folder(self.spark, self.root).names()
        names = [
            folder.removeprefix(prefix)
            for folder in folders
            if folder.startswith(prefix)
        ]
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those changed strictly later than ``after``."""
        return self.table(name).read(after=after)

    def may_have_rows_after(self, name: str, watermark: datetime) -> bool:
        """Return False if a table is known to have no rows changed after ``watermark``."""
        return self.table(name).may_have_rows_after(watermark)

    def is_clustered(self, name: str) -> bool:
        """Return True, since every file in a layer contains a single month."""
        return True

    def register(self, database: str) -> None:
        """Register every table in the catalog as ``database.<folder name>``. Call again to expose later changes."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in self.table_names():
            register(self.table(name), f"{database}.{self.stored_name(name)}")

    def replace(self, name: str, batch: WriteBatch) -> int:
        """Overwrite a table's data and schema with ``batch`` and return the number of rows written."""
        return self.table(name).overwrite(
            batch.stamped(), overwrite_schema=True, clustered=batch.clustered
        )

    def extend(self, name: str, batch: WriteBatch, merge_schema: bool = False) -> int:
        """Append ``batch`` to a table and return the number of rows written. An empty batch is a no-op."""
        return self.table(name).append(
            batch.stamped(),
            merge_schema=merge_schema,
            skip_empty=True,
            clustered=batch.clustered,
        )

    def replace_months(
        self, name: str, batch: WriteBatch, months: Collection[str]
    ) -> int:
        """Overwrite the partitions for ``months`` with ``batch`` and return the number of rows written."""
        return self.table(name).replace_partitions(batch.stamped(), months)


class LandingLayer(Layer):
    """Plain Parquet folders partitioned by month, each stored as ``<root>/<name>``."""

    def stored_name(self, name: str) -> str:
        return name

    def table(self, name: str) -> MonthFolder:
        return MonthFolder(self.spark, self.path_of(name))

    def replace(self, name: str, batch: WriteBatch) -> int:
        return self.table(name).overwrite(batch.stamped(), clustered=batch.clustered)

    def extend(self, name: str, batch: WriteBatch, merge_schema: bool = False) -> int:
        """Append ``batch``, skipping rows written by an interrupted append, since folder appends are not atomic."""
        folder = self.table(name)
        partial_write_df = folder.unfinished_rows()
        if partial_write_df is None:
            return folder.append(
                batch.stamped(), merge_schema=merge_schema, clustered=batch.clustered
            )
        df = batch.rows
        remaining_batch = WriteBatch(
            df.exceptAll(partial_write_df.select(*map(quoted, df.columns))),
            batch.load_time,
        )
        rows_written = folder.append(
            remaining_batch.stamped(), merge_schema=merge_schema
        )
        folder.settle()
        return rows_written


class Lake:
    """The four layers, as subfolders of ``root``.

    A root with a ``{layer}`` placeholder, such as ``s3a://{layer}/sales``, gives each layer its own location.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        path_template = root if "{layer}" in root else root + "/{layer}"
        self.spark = spark
        self.landing = LandingLayer(
            spark, LANDING, path_template.replace("{layer}", LANDING)
        )
        self.bronze = Layer(spark, BRONZE, path_template.replace("{layer}", BRONZE))
        self.silver = Layer(spark, SILVER, path_template.replace("{layer}", SILVER))
        self.gold = Layer(spark, GOLD, path_template.replace("{layer}", GOLD))
        self.layers = (self.landing, self.bronze, self.silver, self.gold)


def open_table(spark: SparkSession, path: str) -> VersionedTable | MonthFolder:
    """Open the versioned table at ``path``, falling back to a plain Parquet folder if there is none."""
    versioned_table = VersionedTable(spark, path)
    return versioned_table if versioned_table.exists() else MonthFolder(spark, path)
