"""Merge, update and delete as DataFrame operators.

Each returns the target's columns plus ``_change_type``: null for an unchanged row, and otherwise
``insert``, ``delete``, or a pair of ``update_preimage`` and ``update_postimage``. A single pass yields both
the new table contents (:func:`is_present`) and the change feed. No-op updates are not recorded as changes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.columns import quoted
from varve.operators.joins import drop_nulls

CHANGE_TYPE_COL = "_change_type"
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


@dataclass(frozen=True)
class MergeRule:
    """The clauses of a merge. Values and conditions are SQL over ``target.<column>`` and ``source.<column>``.

    Attributes:
        on: The merge key columns.
        update: Column assignments for matched rows; None reuses the insert assignments.
        insert: Column assignments for new rows; None uses every source column. Unassigned columns are null.
        update_when: Condition for updating a matched row.
        delete_when: Condition for deleting a matched row. Evaluated before ``update_when``.
        insert_when: Condition for inserting an unmatched source row.
        grouped: Whether both sides are known to have one row per key, as after an aggregation.
            Null keys then match each other, and no key can be ambiguous or skewed.
    """

    on: Sequence[str]
    update: Mapping[str, str] | None = None
    insert: Mapping[str, str] | None = None
    update_when: str = "true"
    delete_when: str = "false"
    insert_when: str = "true"
    grouped: bool = False

    def insert_values(self, source: DataFrame) -> Mapping[str, str]:
        """Return the insert assignments, mapping column names to SQL expressions."""
        if self.insert is not None:
            return self.insert
        return {name: f"source.{quoted(name)}" for name in source.columns}

    def update_values(self, source: DataFrame) -> Mapping[str, str]:
        """Return the update assignments, mapping column names to SQL expressions."""
        return self.update if self.update is not None else self.insert_values(source)


def adds_row() -> Column:
    """Return true for inserts and postimages, false for deletes and preimages, and null for unchanged rows."""
    return F.expr(f"{CHANGE_TYPE_COL} IN ('{INSERT}', '{POSTIMAGE}')")


def is_present() -> Column:
    """Return whether a row is in the table after the change."""
    return F.coalesce(adds_row(), F.lit(True))


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the keys for which multiple source rows match a target row, with row counts for both sides."""
    duplicate_keys_df = (
        source.groupBy(*rule.on)
        .agg(F.expr("count(*) AS source_rows"))
        .filter("source_rows > 1")
    )
    return duplicate_keys_df.join(
        target.groupBy(*rule.on).agg(F.expr("count(*) AS target_rows")), list(rule.on)
    )


def get_matched_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the target rows that match a source row."""
    source_keys_df = _deduplicate_join_keys(source.select(*rule.on), rule)
    return target.alias("target").join(
        source_keys_df.alias("source"), _join_condition(rule), "semi"
    )


def get_rows_to_insert(source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the rows that the merge would insert into an empty target."""
    select_exprs = [
        f"{expr} AS {quoted(name)}" for name, expr in rule.insert_values(source).items()
    ]
    return source.alias("source").filter(rule.insert_when).selectExpr(*select_exprs)


def merge_rows(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge ``source`` into ``target``. The source must have no ambiguous keys."""
    preimage = _column_refs(target.schema, "target.")
    postimage = _resolve_assignments(
        target.schema, rule.update_values(source), preimage
    )
    insert_exprs = _resolve_assignments(
        target.schema, rule.insert_values(source), dict.fromkeys(preimage, "NULL")
    )
    merge_sql = f"""
        CASE WHEN target IS NULL THEN array({_row_image_sql(insert_exprs, INSERT)})
             WHEN source IS NULL THEN array({_row_image_sql(preimage, None)})
             WHEN {rule.delete_when} THEN array({_row_image_sql(preimage, DELETE)})
             ELSE {_conditional_update_sql(rule.update_when, preimage, postimage)}
        END"""
    joined_df = _full_outer_join(target, source, rule).filter(
        f"target IS NOT NULL OR ({rule.insert_when})"
    )
    return joined_df.selectExpr(f"inline({merge_sql})")


def update_rows(
    target: DataFrame, assignments: Mapping[str, str], condition: str
) -> DataFrame:
    """Set columns to SQL expressions in the rows for which ``condition`` is true."""
    preimage = _column_refs(target.schema, "")
    return target.selectExpr(
        f"inline({_conditional_update_sql(condition, preimage, _resolve_assignments(target.schema, assignments, preimage))})"
    )


def delete_rows(target: DataFrame, condition: str) -> DataFrame:
    """Mark the rows for which ``condition`` is true as deleted."""
    return target.withColumn(CHANGE_TYPE_COL, F.when(F.expr(condition), DELETE))


def _full_outer_join(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the full outer join of both sides as the struct columns ``target`` and ``source``."""
    nested_target_df = _nest_as_struct(target, "target")
    nested_source_df = _nest_as_struct(source, "source")
    condition = _join_condition(rule)
    if rule.grouped:
        return nested_target_df.join(nested_source_df, condition, "full")
    # Spark cannot split skewed partitions in a full outer join, so union a left join and an anti join instead.
    existing_df = nested_target_df.join(
        _nest_as_struct(_deduplicate_join_keys(source, rule), "source"),
        condition,
        "left",
    )
    unmatched_df = nested_source_df.join(
        _nest_as_struct(
            _deduplicate_join_keys(target.select(*rule.on), rule), "target"
        ),
        condition,
        "anti",
    )
    return existing_df.unionByName(unmatched_df, allowMissingColumns=True)


def _nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.selectExpr(f"struct(*) AS {name}")


def _deduplicate_join_keys(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return one row per matchable join key, so that the right side of the join is not skewed."""
    return df if rule.grouped else drop_nulls(df, rule.on).dropDuplicates(list(rule.on))


def _join_condition(rule: MergeRule) -> Column:
    """Build a null-safe join condition. See :func:`varve.operators.joins.lookup_join` for the rationale."""
    return F.expr(
        " AND ".join(f"target.{key} <=> source.{key}" for key in map(quoted, rule.on))
    )


def _column_refs(schema: StructType, prefix: str) -> dict[str, str]:
    return {name: prefix + quoted(name) for name in schema.names}


def _resolve_assignments(
    schema: StructType, assignments: Mapping[str, str], defaults: Mapping[str, str]
) -> dict[str, str]:
    unknown_cols = set(assignments) - set(schema.names)
    if unknown_cols:
        raise ValueError(f"The target has no column {', '.join(sorted(unknown_cols))}")
    exprs = {**defaults, **assignments}
    return {
        field.name: f"CAST({exprs[field.name]} AS {field.dataType.simpleString()})"
        for field in schema
    }


def _conditional_update_sql(
    condition: str, preimage: Mapping[str, str], postimage: Mapping[str, str]
) -> str:
    unchanged_sql = " AND ".join(
        f"{preimage[name]} <=> {postimage[name]}" for name in preimage
    )
    images_sql = f"array({_row_image_sql(preimage, PREIMAGE)}, {_row_image_sql(postimage, POSTIMAGE)})"
    return f"IF(({condition}) AND NOT ({unchanged_sql}), {images_sql}, array({_row_image_sql(preimage, None)}))"


def _row_image_sql(exprs: Mapping[str, str], change_type: str | None) -> str:
    columns_sql = ", ".join(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    change_type_sql = f"'{change_type}'" if change_type else "CAST(NULL AS STRING)"
    return f"struct({columns_sql}, {change_type_sql} AS {CHANGE_TYPE_COL})"
