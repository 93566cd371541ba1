"""Common upsert and merge patterns for versioned tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import quoted
from varve.operators.latest import deduplicate_by_key, latest_whole_rows
from varve.operators.merge import MergeRule
from varve.tables.commits import Progress
from varve.tables.versioned import VersionedTable

IS_PRESENT = "_is_present"


def build_source_newer_condition(order_cols: Sequence[str]) -> str:
    """Build a merge condition that is true when the source row sorts after the target row by ``order_cols``."""

    def build_sort_key(alias: str) -> str:
        return f"struct({', '.join(f'{alias}.{quoted(name)}' for name in order_cols)})"

    return f"{build_sort_key('source')} > {build_sort_key('target')}"


def build_upsert_latest_rule(
    key_cols: Sequence[str], order_cols: Sequence[str]
) -> MergeRule:
    """Build a merge rule that keeps the latest row per key by ``order_cols``. Both sides must have unique keys."""
    return MergeRule(
        on=key_cols, update_when=build_source_newer_condition(order_cols), grouped=True
    )


def build_sync_rule(
    key_cols: Sequence[str], assignments: Mapping[str, str]
) -> MergeRule:
    """Build a merge rule that upserts ``assignments`` when ``_is_present`` is true and deletes the row otherwise.

    The source must have one row per key.
    """
    is_present = f"source.{IS_PRESENT}"
    return MergeRule(
        on=key_cols,
        insert=assignments,
        insert_when=is_present,
        delete_when=f"NOT {is_present}",
        grouped=True,
    )


def sync_with_snapshot(
    table: VersionedTable, snapshot_df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Sync a table with a full snapshot of its source, merging only the rows that differ.

    Unlike a watermark-based load, this detects deletes. Unlike an overwrite, it keeps unchanged rows
    out of the change feed. Both sides must be unique on ``key_cols``.
    """
    if not table.exists():
        table.append(snapshot_df)
        return
    columns = [quoted(name) for name in snapshot_df.columns]
    combined_df = snapshot_df.withColumn(IS_PRESENT, F.lit(True)).union(
        table.read().select(*columns, F.lit(False))
    )
    row_counts_df = combined_df.groupBy(*columns).agg(
        F.max(IS_PRESENT).alias(IS_PRESENT), F.count("*").alias("_sides")
    )
    diff_df = latest_whole_rows(
        row_counts_df.filter("_sides = 1").drop("_sides"), key_cols, [IS_PRESENT]
    )
    table.merge(
        diff_df,
        build_sync_rule(
            key_cols, {name: f"source.{quoted(name)}" for name in snapshot_df.columns}
        ),
    )


def add_totals(
    table: VersionedTable,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    progress: Progress | None = None,
) -> None:
    """Add ``deltas_df`` to a table of totals by ``key_cols``, deleting groups whose ``count_col`` reaches zero.

    All non-key columns are summed and keep their data type; they must not be null.
    """
    measure_types = {
        name: dtype for name, dtype in deltas_df.dtypes if name not in key_cols
    }
    totals_df = deltas_df.groupBy(*key_cols).agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in measure_types.items()]
    )
    sum_exprs = {
        name: f"target.{quoted(name)} + source.{quoted(name)}" for name in measure_types
    }
    rule = MergeRule(
        on=key_cols,
        update=sum_exprs,
        delete_when=f"{sum_exprs[count_col]} = 0",
        insert_when=f"source.{quoted(count_col)} != 0",
        grouped=True,
    )
    table.merge(totals_df, rule, progress)


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``source_df`` whose keys are not in ``target_df``, deduplicated by key.

    ``target_df`` is first semi-joined to the source keys, so it is not shuffled if the batch is small enough to broadcast.
    """
    deduplicated_df = deduplicate_by_key(source_df, key_cols)
    existing_keys_df = target_df.select(*key_cols).join(
        deduplicated_df.select(*key_cols), list(key_cols), "semi"
    )
    return deduplicated_df.join(existing_keys_df, list(key_cols), "anti")
