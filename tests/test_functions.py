"""Tests for column expressions, month arithmetic and strict JSON parsing."""

import json
from decimal import Decimal

import pytest

from tests.support import at, to_multiset
from varve.functions import columns, months, sales
from varve.sources.literal import create_literal_df


def values(spark, rows, schema, expression):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_round_to_cents_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    amounts = [
        (Decimal(text),)
        for text in ("2.345", "-2.345", "99999999.9949", "99999999.995")
    ] + [(None,)]
    expected = [Decimal("2.35"), Decimal("-2.35"), Decimal("99999999.99"), None, None]
    assert (
        values(spark, amounts, "amount decimal(18,4)", columns.round_to_cents("amount"))
        == expected
    )


def test_with_load_metadata_overwrites_load_time_and_ignores_time_zone(spark):
    dst_gap_time = at("2024-09-08 00:30")
    input_df = create_literal_df(
        spark, [(at("2024-08-31 23:59:59.999999"),)], "modifieddate timestamp_ntz"
    )
    result_df = columns.with_load_metadata(
        columns.with_load_metadata(input_df, at("2020-01-01")), dst_gap_time
    )
    assert to_multiset(result_df) == to_multiset(
        [(at("2024-08-31 23:59:59.999999"), "2024-08", dst_gap_time)]
    )


def test_is_delayed_requires_strictly_more_than_fourteen_days(spark):
    order_date = at("2024-09-01")
    rows = [
        (order_date, at("2024-09-15")),
        (order_date, at("2024-09-15 00:00:00.000001")),
        (order_date, None),
    ]
    schema = "orderdate timestamp_ntz, duedate timestamp_ntz"
    assert values(spark, rows, schema, sales.is_delayed()) == [False, True, None]


def test_line_amount_is_rounded_only_once(spark):
    rows = [
        (1, Decimal("0.0001"), Decimal("0.5001")),
        (1, Decimal("0.0001"), Decimal("0.5")),
        (2, Decimal(3), None),
    ]
    schema = "orderqty int, unitprice decimal(18,4), unitpricediscount decimal(18,4)"
    assert values(spark, rows, schema, sales.line_amount()) == [0, Decimal("0.0001"), 6]


def test_month_arithmetic_crosses_year_boundary():
    assert months.month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert months.shift_month("2024-01", -13) == "2022-12"
    with pytest.raises(ValueError, match="lies before"):
        months.month_range("2024-02", "2024-01")
