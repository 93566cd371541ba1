"""Read from and write to a relational database over JDBC."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from varve.functions.columns import CHANGE_TIME_COL
from varve.sources.catalog import SOURCE_TABLES, TableSource, lake_name

SETTINGS_PREFIX = "spark.varve.jdbc."

# Without a fetch size, some JDBC drivers buffer the entire result set in memory.
_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_SOURCE_TABLES_BY_LAKE_NAME = {lake_name(table): table for table in SOURCE_TABLES}


class _PartitionBounds(NamedTuple):
    """Minimum and maximum of a relation's partition column and change time, where available."""

    low: int | None = None
    high: int | None = None
    oldest: datetime | None = None
    newest: datetime | None = None

    def key_ranges(self, column: str | None, num_partitions: int) -> list[str]:
        """Return predicates that split all rows into equal-width ranges of the partition column."""
        return _build_range_predicates(
            column,
            [
                str(point)
                for point in _compute_split_points(self.low, self.high, num_partitions)
            ],
        )

    def time_ranges(self, column: str | None, num_partitions: int) -> list[str]:
        """Return predicates that split all rows into equal-width ranges of the change time."""
        split_points = (
            _compute_split_points(self.oldest, self.newest, num_partitions)
            if isinstance(self.newest, datetime)
            else []
        )
        return _build_range_predicates(
            column, [_format_jdbc_timestamp(point) for point in split_points]
        )


@dataclass(frozen=True)
class Database(TableSource):
    """A database configured with Spark's JDBC options: ``url``, ``user``, ``password``, ...

    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Create an instance from the ``spark.varve.jdbc.*`` settings, or return None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, options, connections) if "url" in options else None

    def table_names(self) -> tuple[str, ...]:
        """Return the lake names of all tables in the catalog."""
        return tuple(_SOURCE_TABLES_BY_LAKE_NAME)

    def read(
        self,
        name: str,
        after: datetime | None = None,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Read a table over parallel connections, using the schema reported by the database.

        The connections do not share a snapshot, so all of them are capped at the current maximum change
        time. Otherwise, a row missed by one connection could end up below the next watermark.

        Args:
            name: The lake name of a table in the catalog, or the database name of any table.
            after: Keep only rows changed strictly later. This filter is pushed down to the database.
            partition_column: The integer column to range-partition on; defaults to the table's first one.
                Rows where it is null are included. Skewed ranges, such as those with a hot key, are
                split further by change time.
        """
        table = _SOURCE_TABLES_BY_LAKE_NAME.get(name, name)
        schema = self._load(dbtable=table).schema
        integer_columns = (
            column.name
            for column in schema
            if isinstance(column.dataType, IntegralType)
        )
        partition_column = partition_column or next(integer_columns, None)
        has_change_time = after is not None or CHANGE_TIME_COL in map(
            str.lower, schema.names
        )
        key_column = (
            _quote_identifier(schema, partition_column) if partition_column else None
        )
        time_column = (
            _quote_identifier(schema, CHANGE_TIME_COL) if has_change_time else None
        )

        relation = f"{table} WHERE " + (
            "1 = 1"
            if after is None
            else f"{time_column} > {_format_jdbc_timestamp(after)}"
        )
        bounds = self._extent(relation, key_column, time_column)
        if isinstance(bounds.newest, datetime):
            relation += f" AND ({time_column} IS NULL OR {time_column} < {_format_jdbc_timestamp(bounds.newest + timedelta.resolution)})"
        key_ranges = bounds.key_ranges(key_column, self.connections)
        time_ranges = bounds.time_ranges(time_column, self.connections)
        predicates = self._parts(relation, key_ranges, time_ranges)
        properties = {
            option: str(value)
            for option, value in {**_DEFAULT_OPTIONS, **self.options}.items()
        }
        return self.spark.read.jdbc(
            properties.pop("url"),
            f"(SELECT * FROM {relation}) wanted",
            predicates=predicates,
            properties=properties,
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table, creating the table if needed. A retried task may write duplicate rows."""
        options = {
            **_DEFAULT_OPTIONS,
            **self.options,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        df.write.save(format="jdbc", mode="append", **options)

    def has_table(self, table: str) -> bool:
        """Return whether the table can be queried."""
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
            return True

    def execute(self, sql: str) -> None:
        """Execute a single statement that returns no rows."""
        with self._statement() as statement:
            statement.execute(sql)

    def count(self, table: str, condition: str) -> int:
        """Return the number of rows matching ``condition``, counted in the database."""
        with self._statement() as statement:
            result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {table} WHERE {condition}"
            )
            result.next()
            return result.getLong(1)

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **{**_DEFAULT_OPTIONS, **self.options, **options}
        )

    def _extent(
        self, relation: str, key_column: str | None, time_column: str | None
    ) -> _PartitionBounds:
        aggregates = (
            {"low": f"MIN({key_column})", "high": f"MAX({key_column})"}
            if key_column
            else {}
        )
        if time_column:
            aggregates |= {
                "oldest": f"MIN({time_column})",
                "newest": f"MAX({time_column})",
            }
        if not aggregates:
            return _PartitionBounds()
        columns = ", ".join(
            f"{expression} AS {name}" for name, expression in aggregates.items()
        )
        return _PartitionBounds(
            **dict(
                zip(
                    aggregates,
                    self._load(query=f"SELECT {columns} FROM {relation}").first(),
                )
            )
        )

    def _parts(
        self, relation: str, key_ranges: list[str], time_ranges: list[str]
    ) -> list[str]:
        """Build one predicate per connection, splitting skewed key ranges by time and balancing by row count."""
        if len(key_ranges) == 1 or len(time_ranges) == 1:
            return max(key_ranges, time_ranges, key=len)
        row_counts = self._sizes(relation, key_ranges)
        skewed_ranges = [
            key_range
            for key_range, count in row_counts.items()
            if count * self.connections > 2 * sum(row_counts.values())
        ]
        if skewed_ranges:
            row_counts = {
                key_range: count
                for key_range, count in row_counts.items()
                if key_range not in skewed_ranges
            }
            row_counts |= self._sizes(
                relation,
                [
                    f"{key_range} AND {time_range}"
                    for key_range in skewed_ranges
                    for time_range in time_ranges
                ],
            )
        partitions: list[list[str]] = [[] for _ in range(self.connections)]
        for predicate in sorted(row_counts, key=row_counts.get, reverse=True):
            min(
                partitions,
                key=lambda partition: (
                    sum(map(row_counts.get, partition)),
                    len(partition),
                ),
            ).append(predicate)
        return [" OR ".join(partition) for partition in partitions if partition]

    def _sizes(self, relation: str, predicates: list[str]) -> dict[str, int]:
        count_exprs = ", ".join(
            f"COUNT(CASE WHEN {predicate} THEN 1 END)" for predicate in predicates
        )
        with self._statement() as statement:
            result = statement.executeQuery(f"SELECT {count_exprs} FROM {relation}")
            result.next()
            return {
                predicate: result.getLong(index)
                for index, predicate in enumerate(predicates, 1)
            }

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        # DriverManager cannot see JDBC drivers loaded with --jars, so instantiate the configured driver directly.
        driver_class = self.options.get("driver")
        connect = (
            getattr(self.spark._jvm, driver_class)().connect
            if driver_class
            else java.sql.DriverManager.getConnection
        )
        connection = connect(self.options["url"], properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _compute_split_points(
    low: int | datetime | None, high: int | datetime | None, num_partitions: int
) -> list:
    """Return the boundaries that split a range into at most ``num_partitions`` equal-width ranges."""
    return (
        []
        if low == high
        else sorted(
            {
                high - (high - low) * step // num_partitions
                for step in range(1, num_partitions)
            }
        )
    )


def _build_range_predicates(
    column: str | None, split_points: Sequence[str]
) -> list[str]:
    """Build a predicate per range between ``split_points``. The outer ranges are unbounded; the first includes nulls."""
    if not split_points:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in itertools.pairwise(split_points)
    ]
    return [
        f"({column} < {split_points[0]} OR {column} IS NULL)",
        *inner_ranges,
        f"{column} >= {split_points[-1]}",
    ]


def _format_jdbc_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in JDBC escape syntax, which is portable across databases."""
    return f"{{ts '{timestamp.isoformat(sep=' ')}'}}"


def _quote_identifier(schema: StructType, name: str) -> str:
    """Resolve a column name case-insensitively and return it as a standard SQL quoted identifier."""
    columns_by_lower_name = {column.lower(): column for column in schema.names}
    if name.lower() not in columns_by_lower_name:
        raise ValueError(f"The table has no column {name}")
    return '"' + columns_by_lower_name[name.lower()].replace('"', '""') + '"'
