"""Register tables in the Spark catalog so they can be queried by name in SQL."""

import hashlib

from pyspark.sql import SparkSession

from varve.functions.columns import MONTH_KEY_COL, quoted, text_literal
from varve.storage import Folder
from varve.tables.commits import Commit, Segment
from varve.tables.month_folder import MonthFolder
from varve.tables.versioned import VersionedTable

_LOCATION_PROPERTY = "varve.location"
_SEGMENT = "_segment"


def register(table: MonthFolder | VersionedTable, name: str) -> None:
    """Create or refresh the catalog entry for a month folder or versioned table."""
    (register_folder if isinstance(table, MonthFolder) else register_version)(
        table, name
    )


def register_version(table: VersionedTable, name: str) -> None:
    """Register ``name`` as a view of the table's current version, without copying data.

    The view filters an external table down to that version's files, so readers only need the catalog and
    partition pruning by month still works. Calling this again atomically updates the view to the latest version.

    Raises:
        ValueError: If the name is already registered for a different table or view.
    """
    spark = table.spark
    commit = table.snapshot()
    location = Folder(table.spark, table.path).uri()
    if (
        spark.catalog.tableExists(name)
        and _get_table_property(spark, name, _LOCATION_PROPERTY) != location
    ):
        raise ValueError(
            f"{name} is already registered for something other than {table.path}"
        )

    def build_in_predicate(expr: str, values: list[str]) -> str:
        return (
            f"{expr} IN ({', '.join(map(text_literal, values))})" if values else "false"
        )

    full_segment_ids = [
        _get_segment_id(segment) for segment in commit.segments if not segment.remaining
    ]
    remaining_file_ids = [
        f"{_get_segment_id(s)}/{file}"
        for s in commit.segments
        if s.remaining
        for file in table.data.file_names(s)
    ]
    version_predicate = build_in_predicate(
        _SEGMENT, list(map(_get_segment_id, commit.segments))
    )
    if remaining_file_ids:
        file_id_expr = f"concat({_SEGMENT}, '/', _metadata.file_name)"
        version_predicate += f" AND ({build_in_predicate(_SEGMENT, full_segment_ids)} OR {build_in_predicate(file_id_expr, remaining_file_ids)})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {text_literal(location)}) AS "
        f"SELECT {', '.join(map(quoted, commit.schema.names))} FROM {_register_segment_table(table, commit, name)} "
        f"WHERE {version_predicate}"
    )


def register_folder(folder: MonthFolder, name: str) -> None:
    """Register a month folder as an external table, without copying data.

    Calling this again picks up newly appended partitions and files.

    Raises:
        ValueError: If the name is already registered for a different table or view.
    """
    spark = folder.spark
    location = Folder(spark, folder.path).uri()
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({folder.schema().toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY ({MONTH_KEY_COL}) LOCATION {text_literal(location)}"
        )
    elif _get_table_location(folder, name) != location:
        raise ValueError(
            f"{name} is already registered for something other than {folder.path}"
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _get_table_location(folder: MonthFolder, name: str) -> str | None:
    location_row = (
        folder.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    return location_row and Folder(folder.spark, location_row.data_type).uri()


def _register_segment_table(
    table: VersionedTable, commit: Commit, view_name: str
) -> str:
    """Register an external table with the commit's schema and one partition per segment, and return its name."""
    schema_ddl = commit.schema.toDDL()
    partition_cols = [_SEGMENT, *map(quoted, filter(None, [commit.partition_by]))]
    name = f"{view_name}__files_{_hash_text(f'{commit.table_id} {schema_ddl} {partition_cols}')[:8]}"
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {_SEGMENT} string) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {text_literal(Folder(table.spark, table.path).uri())}"
    )
    clauses = []
    for segment in commit.segments:
        values = [
            text_literal(_get_segment_id(segment)),
            "NULL" if segment.value is None else text_literal(segment.value),
        ]
        partition_spec = ", ".join(
            f"{column} = {value}" for column, value in zip(partition_cols, values)
        )
        clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {text_literal(table.data.location(segment))}"
        )
    if clauses:
        table.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    return name


def _get_segment_id(segment: Segment) -> str:
    return _hash_text(f"{segment.write}/{segment.partition}")


def _hash_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)
