"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import at, get_final_plan
from varve.functions.columns import MONTH_KEY_COL, with_month_key
from varve.operators.joins import weighted_join
from varve.operators.merge import MergeRule, merge_rows
from varve.plans import gold as gold_plans
from varve.queries import gold, reports, silver, sql_access
from varve.streaming.orders import find_duplicate_candidates
from varve.tables import inspection
from varve.tables.versioned import VersionedTable

ROW_COUNT = 120_000


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE size and skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_weighted_join_uses_skew_join_for_hot_key(spark, as_if_large, skewed):
    joined_df = weighted_join(
        skewed, spark.range(ROW_COUNT).selectExpr("id DIV 2 AS key"), "key"
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.sum("weight"))
    )


@pytest.mark.parametrize("hot_side", ["target", "source"])
def test_merge_uses_skew_join_for_hot_key(spark, as_if_large, skewed, hot_side):
    uniform_df = spark.range(1, ROW_COUNT).selectExpr("id AS key", "0L AS value")
    merge_inputs = {"target": uniform_df, "source": uniform_df, hot_side: skewed}
    assert "skew=true" in get_final_plan(
        merge_rows(**merge_inputs, rule=MergeRule(on=["key"]))
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, tmp_path, as_if_large, skewed
):
    table = VersionedTable(spark, tmp_path, MONTH_KEY_COL)
    table.append(
        skewed.withColumn(
            MONTH_KEY_COL, F.expr("IF(key % 1000 = 1, '2024-01', '2024-02')")
        )
    )
    file_counts = {
        row.partition: row.file_count
        for row in inspection.describe_partitions(table).collect()
    }
    assert file_counts["2024-01"] == 1 and file_counts["2024-02"] >= 4


def test_cleaning_avoids_shuffle_and_prunes_dropped_columns(spark, small_extracts):
    plan = get_final_plan(silver.build_silver_persons(spark, small_extracts))
    assert "Exchange" not in plan and "demographics" not in plan


def test_sql_report_pushes_watermark_filter_down_to_scan(
    spark, small_extracts, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    report_df = sql_access.run_report_by_path(spark, small_extracts, at("2024-09-15"))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(modifieddate,2024-09-15",
        get_final_plan(report_df),
    )
    assert (
        min(
            re.findall(
                r"salesorderdetail\S*month_key=([\d-]+)",
                " ".join(report_df.inputFiles()),
            )
        )
        == "2024-09"
    )


def test_duplicate_lookup_prunes_partitions_and_pushes_down_batch_bounds(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    date_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id)) AS modifieddate"
    df = spark.range(100).selectExpr("id AS salesorderid", date_expr)
    table = VersionedTable(spark, tmp_path, MONTH_KEY_COL)
    table.append(with_month_key(df))
    candidates_df = find_duplicate_candidates(
        table, df.filter("salesorderid IN (3, 5, 70)")
    )
    pushed_filters = re.search(
        r"PushedFilters: \[([^\]]*)", get_final_plan(candidates_df)
    )[1]
    assert (
        "LessThanOrEqual(salesorderid,5)" in pushed_filters
        and "GreaterThanOrEqual(modifieddate,2024-03-11" in pushed_filters
    )
    assert (len(candidates_df.inputFiles()), candidates_df.count()) == (2, 4)


@pytest.mark.parametrize(
    "job",
    [gold.sales_per_customer, gold.sales_per_city_country, gold.sales_per_card_type],
)
def test_orders_are_not_preaggregated_on_high_cardinality_join_key(
    spark, small_extracts, as_if_large, job
):
    plan = get_final_plan(job(spark, small_extracts))
    assert len(re.findall(r"Exchange hashpartitioning\(.*modifieddate", plan)) == 1


def test_sales_per_customer_uses_skew_join_for_hot_key(spark, as_if_large, skewed):
    orders = skewed.selectExpr(
        "key AS customerid", "value AS modifieddate", "1.5 AS subtotal"
    )
    customers = spark.range(ROW_COUNT).selectExpr("id AS customerid", "id AS personid")
    persons = spark.range(ROW_COUNT).selectExpr(
        "id AS businessentityid", "'a' AS firstname", "'b' AS lastname"
    )
    assert "skew=true" in get_final_plan(
        gold_plans.sales_per_customer(orders, customers, persons)
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_extracts):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(reports.top_customers(spark, small_extracts)),
    )


@pytest.mark.parametrize(
    "job",
    [
        gold.sales_per_customer,
        gold.sales_per_employee,
        gold.sales_per_city_country,
        gold.quantity_sales_per_product,
        reports.customer_history,
        reports.sales_by_assigned_territory,
        reports.document_totals,
    ],
)
def test_report_avoids_forced_broadcast_cross_join_single_partition_and_python_udfs(
    spark, small_extracts, as_if_large, job
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python",
        get_final_plan(job(spark, small_extracts)),
    )
