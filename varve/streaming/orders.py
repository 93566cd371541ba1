"""Streaming jobs over landed order files.

The jobs track files and keys rather than a watermark, so late-arriving rows are not dropped. Rows landed again by a
backfill or full load are not double-counted.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varve.functions.columns import (
    CHANGE_TIME_COL,
    MONTH_KEY_COL,
    round_to_cents,
    month_of,
    with_load_metadata,
    timestamp_literal,
    with_month_key,
)
from varve.functions.months import utc_now
from varve.functions.sales import round_to_whole
from varve.operators.joins import weighted_sum
from varve.operators.latest import deduplicate_by_key, latest_whole_rows
from varve.operators.merge import MergeRule
from varve.plans.gold import with_country
from varve.plans.silver import silver_rule
from varve.quality.validation import load_validated_orders
from varve.reports.current import ORDER_KEY, ORDER_REVISION
from varve.sources import catalog
from varve.storage import StagingPath, Folder
from varve.streaming.replaced_months import (
    LANDING_FILE,
    prepare_table_for_batch,
    with_landing_file,
    get_sentinel_files,
)
from varve.streaming.runner import StreamRun
from varve.tables.commits import Progress
from varve.tables.upserts import find_missing_rows, build_upsert_latest_rule
from varve.tables.versioned import VersionedTable


def stream_silver_orders(
    orders: DataFrame,
    silver: VersionedTable,
    run: StreamRun,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Append cleaned, deduplicated order revisions to ``silver``, keeping their revision numbers.

    Rows are stamped with ``load_time``, which defaults to the batch's processing time in UTC.
    """
    dedup_key = [*ORDER_KEY, *ORDER_REVISION]

    def append_new_revisions(batch: DataFrame, progress: Progress) -> None:
        with StagingPath(Folder(silver.spark, silver.path)) as staging:
            if silver.exists():
                batch = staging.hold(batch)
                new_rows = find_missing_rows(
                    batch, find_duplicate_candidates(silver, batch), dedup_key
                )
            else:
                new_rows = deduplicate_by_key(batch, dedup_key)
            silver.append(
                with_load_metadata(new_rows, load_time or utc_now()),
                key=ORDER_KEY,
                progress=progress,
            )

    return run.start(
        silver_rule(catalog.ORDERS).apply(orders, also_keep=ORDER_REVISION),
        append_new_revisions,
        [silver],
    )


def find_duplicate_candidates(silver: VersionedTable, batch: DataFrame) -> DataFrame:
    """Return the stored orders that rows in the batch could duplicate.

    A duplicate has the same id and change time as the original, so each month is filtered to the batch's range of
    both. This enables row group skipping in files sorted by id.
    """
    bound_exprs = (
        agg_func(column)
        for column in (*ORDER_KEY, CHANGE_TIME_COL)
        for agg_func in (F.min, F.max)
    )
    monthly_bounds = (
        batch.groupBy(month_of(CHANGE_TIME_COL)).agg(*bound_exprs).dropna().collect()
    )
    range_predicates = (
        (F.col(MONTH_KEY_COL) == month)
        & F.col(*ORDER_KEY).between(min_id, max_id)
        & F.col(CHANGE_TIME_COL).between(
            timestamp_literal(min_time), timestamp_literal(max_time)
        )
        for month, min_id, max_id, min_time, max_time in monthly_bounds
    )
    commit = silver.snapshot()
    batch_months = {month for month, *_ in monthly_bounds}
    segments = [
        segment
        for segment in commit.segments
        if commit.partition_by != MONTH_KEY_COL or segment.value in batch_months
    ]
    return silver.data.rows(segments, commit.schema).filter(
        reduce(operator.or_, range_predicates, F.lit(False))
    )


def stream_validated_orders(
    orders: DataFrame,
    silver: VersionedTable,
    quarantine: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Append cleaned valid orders to ``silver``, and invalid orders with their rejection reasons to ``quarantine``."""

    def route_batch(batch: DataFrame, progress: Progress) -> None:
        sentinel_files = get_sentinel_files(batch)
        tables = prepare_table_for_batch(
            silver, sentinel_files
        ), prepare_table_for_batch(quarantine, sentinel_files)
        load_validated_orders(batch.drop(LANDING_FILE), *tables, utc_now(), progress)

    return run.start(with_landing_file(orders), route_batch, [silver, quarantine])


def stream_current_orders(
    orders: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each order's highest revision into ``table``, with its month key.

    Cancelled orders stay in the table so that a late-arriving lower revision cannot reactivate them.
    Use :func:`varve.reports.current.exclude_cancelled` to get the active orders.
    """

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        latest_revisions = latest_whole_rows(batch, ORDER_KEY, ORDER_REVISION)
        table.merge(
            with_month_key(latest_revisions),
            build_upsert_latest_rule(ORDER_KEY, ORDER_REVISION),
            progress,
        )

    return run.start(orders, upsert_batch, [table])


def stream_daily_country_sales(
    orders: DataFrame,
    territories: DataFrame,
    countries: DataFrame,
    gold: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain sales counts and totals per country and modification date in ``gold``.

    Running totals are stored in the table, with ``exact_sales`` at cent precision alongside the rounded total.
    Streaming state would write a file per shuffle partition in every batch for only a few thousand rows.
    """
    exact_sales = "coalesce(target.exact_sales + source.exact_sales, target.exact_sales, source.exact_sales)"
    update_exprs = {
        "sales_quantity": "target.sales_quantity + source.sales_quantity",
        "total_sales": f"round({exact_sales})",
        "exact_sales": exact_sales,
    }
    rule = MergeRule(on=["country", "modified_day"], update=update_exprs, grouped=True)

    def merge_batch_totals(batch: DataFrame, progress: Progress) -> None:
        table = prepare_table_for_batch(gold, get_sentinel_files(batch), "modified_day")
        table.merge(
            _aggregate_daily_country_sales(batch, territories, countries),
            rule,
            progress,
        )

    return run.start(
        with_landing_file(orders.select("territoryid", "subtotal", CHANGE_TIME_COL)),
        merge_batch_totals,
        [gold],
    )


def _aggregate_daily_country_sales(
    orders: DataFrame, territories: DataFrame, countries: DataFrame
) -> DataFrame:
    daily_totals = orders.groupBy(
        "territoryid", F.to_date(CHANGE_TIME_COL).alias("modified_day")
    ).agg(
        F.count("*").alias("order_rows"),
        F.sum(round_to_cents("subtotal")).alias("subtotal"),
    )
    return (
        with_country(daily_totals, territories, countries)
        .groupBy(F.upper("name").alias("country"), "modified_day")
        .agg(
            weighted_sum("order_rows").alias("sales_quantity"),
            round_to_whole(weighted_sum("subtotal")).alias("total_sales"),
            weighted_sum("subtotal").cast("decimal(28,2)").alias("exact_sales"),
        )
    )
