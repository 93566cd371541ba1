"""Find the files affected by a merge, update or delete, so that only those are rewritten."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from varve.functions.columns import quoted
from varve.operators.merge import MergeRule, get_matched_rows
from varve.storage import StagingPath
from varve.tables.commits import Commit
from varve.tables.segments import (
    PARTITION_VALUE,
    WRITE_ID,
    FilesBySegment,
    SegmentFolder,
    partition_value,
)
from varve.tables.writing import observe_metrics


def find_files_to_rewrite(
    segment_folder: SegmentFolder,
    commit: Commit,
    row_filter: Callable[[DataFrame], DataFrame],
) -> FilesBySegment:
    """Return the files containing at least one row that passes ``row_filter``.

    Only the columns the filter needs are scanned, and each file name is collected once.
    """
    scan_df = segment_folder.scan(commit.segments, commit.schema)
    files = defaultdict(list)
    if commit.segments:
        segment_lookup = {
            (segment.write, segment.value): segment for segment in commit.segments
        }
        with_file_df = scan_df.select(
            "*",
            partition_value(commit.partition_by),
            F.col("_metadata.file_name").alias("_file"),
        )
        for write_id, partition, file_name in (
            row_filter(with_file_df)
            .select(WRITE_ID, PARTITION_VALUE, "_file")
            .distinct()
            .collect()
        ):
            files[segment_lookup[write_id, partition]].append(file_name)
    return files


def find_merge_target_files(
    segment_folder: SegmentFolder,
    commit: Commit,
    source_df: DataFrame,
    rule: MergeRule,
    staging: StagingPath,
) -> tuple[FilesBySegment, DataFrame]:
    """Return the target files with rows matching ``source_df``, along with the materialized source.

    The source is read more than once, so it is materialized in ``staging`` to keep the reads consistent. The
    min/max bounds of its integer join keys, collected during that write, enable Parquet row group skipping.
    """
    integer_keys = [
        quoted(key)
        for key in rule.on
        if isinstance(commit.schema[key].dataType, IntegralType)
    ]
    bounds_exprs = [
        f"array(min(bigint({key})), max(bigint({key})))" for key in integer_keys
    ]
    source_df, observation = observe_metrics(
        source_df, extents=F.expr(f"array({', '.join(bounds_exprs)})")
    )
    source_df = staging.hold(source_df)

    def filter_matched_rows(target_df: DataFrame) -> DataFrame:
        for key, (low, high) in zip(integer_keys, observation.get["extents"]):
            target_df = target_df.filter(
                F.col(key).between(low, high) | F.col(key).isNull()
            )
        return get_matched_rows(target_df, source_df, rule)

    return find_files_to_rewrite(segment_folder, commit, filter_matched_rows), source_df
