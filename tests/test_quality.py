"""Tests that the data quality checks detect injected faults without false positives."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import at
from varve.quality import anomalies, keys, lateness
from varve.queries import quality
from varve.sources import catalog
from varve.sources.extracts import ExtractFolder
from varve.sources.literal import create_literal_df


def test_injected_load_anomalies_are_flagged(spark):
    start = at("2024-01-01")
    spike_day = 100
    outage_day = 108
    backlog_day = 115
    null_day = 121
    rows = []
    for day in range(130):
        arrived_at = start + timedelta(days=day)
        baseline_count = 60 + day % 5 if arrived_at.weekday() < 5 else 20
        modified_at = arrived_at - timedelta(days=3 * (day == backlog_day))
        rows += [(None if day == null_day else 1, modified_at, arrived_at)] * {
            spike_day: 200,
            outage_day: 0,
        }.get(day, baseline_count)
    df = create_literal_df(
        spark, rows, "id int, modifieddate timestamp_ntz, arrived_at timestamp_ntz"
    )
    flagged = anomalies.load_anomalies({"orders": df}).where("is_anomaly").collect()
    assert {(load.load_day - start.date()).days: load.reasons for load in flagged} == {
        spike_day: "high row_count",
        outage_day: "low row_count",
        backlog_day: "high late_rate",
        null_day: "high id null_rate",
    }


def test_sample_backlog_days_are_flagged_with_few_false_positives(
    spark, large_extracts
):
    loads = quality.load_anomalies(spark, large_extracts).toPandas()
    backlog = loads[loads.load_day.between(date(2024, 9, 18), date(2024, 10, 1))]
    assert (
        len(backlog) == 3 * 14 and backlog.reasons.str.contains("high late_rate").all()
    )
    baseline = loads[loads.load_day < date(2024, 7, 1)]
    for metric in (
        anomalies.ROW_COUNT_METRIC,
        anomalies.LATE_RATE_METRIC,
        anomalies.NULL_RATE_METRIC,
    ):
        assert baseline.reasons.str.contains(metric).mean() < 0.02


def test_reconciliation_detects_missing_row_offset_by_duplicate(spark):
    def create_orders_df(*rows):
        order_rows = [
            (key, Decimal(key), at(f"2024-0{month}-01")) for month, key in rows
        ]
        return create_literal_df(
            spark,
            order_rows,
            "id int, amount decimal(18,4), modifieddate timestamp_ntz",
        )

    source_df = create_orders_df((1, 1), (1, 2), (2, 3), (2, 4), (3, 5), (3, 5), (4, 6))
    target_df = create_orders_df((1, 1), (1, 2), (2, 3), (2, 3), (3, 5), (5, 7))
    assert lateness.find_mismatched_months(source_df, target_df, ["id"]) == [
        "2024-02",
        "2024-03",
        "2024-04",
        "2024-05",
    ]
    assert sorted(
        lateness.reconcile_months(source_df, target_df, ["id"], "amount").collect()
    ) == [
        ("2024-01", 2, 2, 0, True),
        ("2024-02", 2, 2, 4, False),
        ("2024-03", 2, 1, 5, False),
        ("2024-04", 1, 0, 6, False),
    ]


def test_key_checks_report_zero_counts_for_empty_tables(spark, small_extracts):
    empty_source = ExtractFolder(spark, small_extracts).as_of(at("1990-01-01"))
    for check, checked_keys in (
        (keys.join_losses, keys.GOLD_FOREIGN_KEYS),
        (keys.piled_up_versions, catalog.VERSION_KEYS),
    ):
        assert [row[1:] for row in check(empty_source).collect()] == [
            (0, 0, 0, 0, 0)
        ] * len(checked_keys)
