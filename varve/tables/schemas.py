"""Schema enforcement and evolution for table writes."""

from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a write is incompatible with the table's schema or layout. The table is left unchanged."""


def resolve_append_schema(
    table_schema: StructType, incoming_schema: StructType, may_grow: bool
) -> StructType:
    """Return the table schema after an append. Columns missing from ``incoming_schema`` are read as null."""
    require_same_types(table_schema, incoming_schema)
    new_fields = [
        field
        for field in incoming_schema
        if field.name.lower() not in _get_column_types(table_schema)
    ]
    if new_fields and not may_grow:
        names = ", ".join(field.name for field in new_fields)
        raise SchemaMismatchError(
            f"The table has no column {names}; pass merge_schema=True to add it"
        )
    return StructType([*table_schema.fields, *new_fields])


def require_same_types(table_schema: StructType, other_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a column has different types in the two schemas."""
    table_types = _get_column_types(table_schema)
    mismatches = [
        f"{name} ({table_types[name]}, {dtype})"
        for name, dtype in _get_column_types(other_schema).items()
        if table_types.get(name, dtype) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"A column cannot have two types: {', '.join(mismatches)}"
        )


def require_same_columns(table_schema: StructType, incoming_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if column names or types differ from the table's, ignoring column order."""
    if _get_column_types(table_schema) != _get_column_types(incoming_schema):
        raise SchemaMismatchError(
            f"The table holds {table_schema.simpleString()}, not {incoming_schema.simpleString()}; "
            "pass overwrite_schema=True to replace its schema"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
