"""Tests for valid JSON edge cases in order documents and car records against Python's parser. All input is synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.support import to_multiset
from varve.reports.order_documents import order_entries, order_totals
from varve.sources.literal import create_literal_df

SUM_CASES = [
    "",
    "0.0049999999999999999999",
    "1e25 -1e25 5",
    "0e50",
    "-0.005",
    "0.005 -1e-400",
    "-0.005 1e-400",
    "-0.005 1e-400 -10e-401",
    "0.00499999999999999999999 1e-23",
    "1e400 -1E+400 0.125",
    "1e400 1",
    f"1e60 -{'9' * 60}.25",
    "999999999999999999.994999999999999999999",
    "999999999999999999.995",
    f"{'7' * 1200} -{'7' * 1199}0",
]


def reference_rounded_sum(values: list[Decimal]) -> Decimal | None:
    with localcontext(prec=5000, rounding=ROUND_HALF_UP):
        total = sum(values, Decimal(0)).quantize(Decimal("0.01"))
        return total if abs(total) < 10**18 else None


def test_totals_and_entries_are_exact_for_arbitrary_precision_numbers(spark):
    rng = random.Random(1)
    cases = [text.split() for text in SUM_CASES]
    for _ in range(300):
        numbers = [
            f"{rng.randint(-99, 99)}.{rng.getrandbits(70)}e{rng.randint(-30, 30)}"
            for _ in range(4)
        ]
        cases.append(
            numbers
            + [
                f"-{number}".replace("--", "")
                for number in numbers
                if rng.random() < 0.6
            ]
        )
    bodies = [
        "{"
        + ", ".join(f'"{key}": {number}' for key, number in enumerate(numbers))
        + "}"
        for numbers in cases
    ]
    parsed = dict(
        enumerate(
            json.loads(body, parse_float=Decimal, parse_int=Decimal) for body in bodies
        )
    )

    documents_df = create_literal_df(
        spark, enumerate(bodies), "document_id bigint, body string"
    )
    expected_totals = [
        (doc_id, len(orders), reference_rounded_sum(list(orders.values())))
        for doc_id, orders in parsed.items()
    ]
    expected_entries = [
        (doc_id, key, reference_rounded_sum([value]))
        for doc_id, orders in parsed.items()
        for key, value in orders.items()
    ]
    assert to_multiset(order_totals(documents_df)) == to_multiset(expected_totals)
    assert to_multiset(order_entries(documents_df)) == to_multiset(expected_entries)


def test_sentinel_characters_are_not_parsed_as_number_or_end_of_document(spark):
    bodies = ['{"a":"\ufdd012"}', r'{"a":"\ufdd012"}', '{"a":1},{"\ufdd1":""}', None]
    documents_df = create_literal_df(
        spark, enumerate(bodies), "document_id bigint, body string"
    )
    assert to_multiset(order_totals(documents_df)) == to_multiset(
        (doc_id, None, None) for doc_id in range(4)
    )
