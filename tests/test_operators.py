"""Tests for the generic operators against plain Python reference results."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import at, to_multiset
from varve.operators import merge
from varve.operators.cleaning import CleaningRule
from varve.operators.components import connected_components
from varve.operators.joins import lookup_join, weighted_join
from varve.operators.latest import earliest_per_key, latest_per_key
from varve.operators.merge import MergeRule
from varve.operators.periods import build_validity_periods
from varve.operators.watermarks import (
    filter_changed_after,
    filter_changed_in_months,
    get_high_watermark,
)
from varve.sources.literal import create_literal_df

PRICES_SCHEMA = "name string, price int"


def test_cleaning_rule_selects_fills_casts_and_renames_columns(spark):
    schema = "id bigint, amount decimal(18,4), `group` string, ends timestamp_ntz, note string"
    df = create_literal_df(
        spark,
        [(None, Decimal("99.95"), "north", None, "x"), (3, None, None, None, "y")],
        schema,
    )
    rule = CleaningRule(
        keep=["region", "id", "amount", "ends"],
        defaults={"id": -1, "ends": at("2099-12-12")},
        casts={"amount": "decimal(3,1)"},
        also_named={"region": "group"},
    )
    cleaned_df = rule.apply(df)
    assert [dtype for _, dtype in cleaned_df.dtypes] == [
        "string",
        "bigint",
        "decimal(3,1)",
        "timestamp_ntz",
    ]
    assert to_multiset(cleaned_df) == to_multiset(
        [("north", -1, None, at("2099-12-12")), (None, 3, None, at("2099-12-12"))]
    )


def test_latest_per_key_does_not_fill_nulls_from_older_versions(spark):
    versions = [
        (1, 1, 9, "old"),
        (1, 2, 1, "new"),
        (1, 2, 2, None),
        (1, 2, 2, None),
        (None, 1, 1, "keyless"),
    ]
    df = create_literal_df(spark, versions, "id int, major int, minor int, text string")
    assert to_multiset(latest_per_key(df, ["id"], ["major", "minor"])) == to_multiset(
        [versions[2], versions[4]]
    )
    assert to_multiset(earliest_per_key(df, ["id"], ["major"])) == to_multiset(
        [versions[0], versions[4]]
    )


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_literal_df(spark, [(1,), (2,), (None,)], "id int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "code int, label string"
    )
    assert to_multiset(lookup_join(df, lookup_df, "id", "code")) == to_multiset(
        [(1, "one"), (2, None), (None, None)]
    )
    assert to_multiset(
        lookup_join(df, lookup_df, "id", "code", "inner")
    ) == to_multiset([(1, "one")])


def test_weighted_join_weights_match_inner_join_row_counts(spark):
    rng = random.Random(3)
    keys = [None, 1, 2, 3]
    fact_rows = [(row_id, rng.choice(keys)) for row_id in range(30)]
    bridge_rows, dim_rows = (
        [(rng.choice(keys), rng.choice(keys)) for _ in range(20)] for _ in range(2)
    )
    joined_df = create_literal_df(spark, fact_rows, "n int, a int")
    joined_df = weighted_join(
        joined_df, create_literal_df(spark, bridge_rows, "a int, b int"), "a", "b"
    )
    joined_df = weighted_join(
        joined_df, create_literal_df(spark, dim_rows, "b int, c int"), "b", "c"
    )
    combinations = itertools.product(fact_rows, bridge_rows, dim_rows)
    expected = Counter(
        (n, a, b, c)
        for (n, a), (a2, b), (b2, c) in combinations
        if a and b and (a, b) == (a2, b2)
    )
    assert {
        (row.n, row.a, row.b, row.c): row.weight for row in joined_df.collect()
    } == expected


def test_watermark_is_exclusive_and_none_for_empty_input(spark):
    timestamps = [
        at("2024-08-31 23:59:59.999999"),
        at("2024-09-01"),
        at("2024-09-01 00:00:00.000001"),
        at("2024-10-01"),
    ]
    df = create_literal_df(
        spark,
        [(timestamp,) for timestamp in [*timestamps, None]],
        "modifieddate timestamp_ntz",
    )
    assert get_high_watermark(df) == timestamps[-1]
    assert get_high_watermark(df.limit(0)) is None
    assert to_multiset(filter_changed_after(df, timestamps[1])) == to_multiset(
        [(timestamps[2],), (timestamps[3],)]
    )
    assert filter_changed_after(df, None).count() == 5
    assert to_multiset(
        filter_changed_in_months(df, ["2024-08", "2024-10"])
    ) == to_multiset([(timestamps[0],), (timestamps[3],)])


@pytest.mark.parametrize("gap", [timedelta(minutes=13), timedelta(hours=5)])
def test_validity_periods_match_reference_implementation(spark, gap):
    rng = random.Random(5)
    timestamps = [at("2024-09-07 22:00") + gap * step for step in range(25)]
    states = {
        (rng.randrange(25), rng.choice(timestamps)): rng.choice([None, 1, 1])
        for _ in range(500)
    }
    expected = []
    for (key, timestamp), state in sorted(states.items()):
        same_key = expected and expected[-1][0] == key
        if same_key and expected[-1][3] == state:
            continue
        if same_key:
            expected[-1][2] = timestamp
        expected.append([key, timestamp, None, state])

    versions = [(*version, state) for version, state in states.items()] * 2
    df = create_literal_df(spark, versions, "id int, changed timestamp_ntz, value int")
    assert to_multiset(
        build_validity_periods(df, "id", "changed", ["value"])
    ) == to_multiset(expected)


def test_connected_components_finds_long_chain_and_star_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    chain = random.Random(7).sample(range(-500, 500), 1000)
    star = range(1000, 1400)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], neighbor) for neighbor in star],
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {5000},
        set(star),
        set(chain),
    ]


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], "a bigint, b bigint")
    ).isEmpty()


def test_merge_emits_each_change_type(spark):
    target_df = create_literal_df(
        spark,
        [("a", 1), ("a", 2), ("b", 2), ("c", 3), ("e", 5), (None, 6)],
        PRICES_SCHEMA,
    )
    source_df = create_literal_df(
        spark,
        [("a", 9), ("b", 2), ("c", 0), ("d", 4), ("d", 4), ("f", 0), (None, 7)],
        PRICES_SCHEMA,
    )
    rule = MergeRule(
        on=["name"], delete_when="source.price = 0", insert_when="source.price > 0"
    )
    assert to_multiset(merge.merge_rows(target_df, source_df, rule)) == to_multiset(
        [
            ("a", 1, merge.PREIMAGE),
            ("a", 2, merge.PREIMAGE),
            *[("a", 9, merge.POSTIMAGE)] * 2,
            ("b", 2, None),
            ("c", 3, merge.DELETE),
            *[("d", 4, merge.INSERT)] * 2,
            ("e", 5, None),
            (None, 6, None),
            (None, 7, merge.INSERT),
        ]
    )


def test_grouped_merge_matches_null_keys(spark):
    target_df = create_literal_df(spark, [(None, 1)], PRICES_SCHEMA)
    source_df = create_literal_df(spark, [(None, 2)], PRICES_SCHEMA)
    rule = MergeRule(
        on=["name"], update={"price": "target.price + source.price"}, grouped=True
    )
    assert to_multiset(merge.merge_rows(target_df, source_df, rule)) == to_multiset(
        [(None, 1, merge.PREIMAGE), (None, 3, merge.POSTIMAGE)]
    )


def test_updating_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="no column cost"):
        merge.update_rows(
            create_literal_df(spark, [], PRICES_SCHEMA), {"cost": "1"}, "true"
        )
