"""Generate small synthetic extracts in which nearly every value is an edge case.

Keys have low cardinality to produce duplicates, one-to-many matches and unmatched rows. Timestamps fall on or
next to load times and month ends, and amounts fall on rounding and overflow boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from varve.sources.extracts import COMBINED_LOOKUP_COLUMNS, COMBINED_LOOKUP_FILE

_BOUNDARY_DATES = "2023-12-31 2024-02-29 2024-08-01 2024-08-16 2024-09-01 2024-09-08 2024-09-15 2024-09-22 2024-11-01".split()
_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(day) + timedelta(microseconds=offset)
    for day in _BOUNDARY_DATES
    for offset in (-1, 0, 0, 1)
]
_AMOUNTS = "0 0.0049 0.005 -0.005 0.495 0.5 -0.5 2.345 10 10.01 10.0101".split()
_AMOUNTS += "99999999.9949 99999999.995 -99999999.995".split()
_TEXTS = [
    "",
    " ",
    "ash",
    "Ash",
    "ash ",
    "Élan",
    "élan",
    "Вера",
    "o'neil",
    'a"b\\c',
    "two\nlines",
    "😀",
]

_CAR_LINES = [
    "",
    "   ",
    "not json",
    "[1, 2]",
    '[{"idcar": 1}]',
    "7",
    "null",
    "{}",
    '{"idcar": 1, "name": "cut',
    '{"idcar": 1} trailing',
    '{"idcar": 1}{"idcar": 2}',
    "{'idcar': 1}",
    '{"idcar": null, "name": "x"}',
    '{"idcar": "1", "name": "text id"}',
    '{"idcar": 1.0, "name": "fraction"}',
    '{"idcar": 2147483648}',
    '{"idcar": true}',
    '{"idcar": -2147483648, "price": 12.50, "situation": " SOLD "}',
    '{"idcar": 1, "name": "A: 5", "price": "100.5", "situation": "sold"}',
    '{"idcar": 1, "price": "1,5", "situation": ""}',
    '{"idcar": 2, "name": "\\u00e9\\"", "price": 29170, "situation": null}',
    ' {"extra": {"idcar": 9, "list": [1, 2]}, "price": "12345678901", "idcar": 2} ',
    '{"idcar": 3, "name": 42, "price": "1.005", "situation": "Reserved"}',
]
_JSON_BODIES = [
    "",
    "{}",
    "[]",
    "3",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1.005, "b": -2.005, "A": 0.004, " a": 3}',
    '{"a": 0.004, "b": 0.001}',
    '{"a": "text", "a": 2}',
    '{"a": 2, "a": "text"}',
    '{"a": null}',
    '{"a": "1"}',
    '{"a": [1]}',
    '{"a": 1e2, "b": 25E-3}',
    '{"a": 1000000000000000000, "b": -1}',
]
_VALUES_BY_COLUMN = {
    "revisionnumber": [0, 1, 2, 3],
    "status": [1, 2, 5, 5, 6, 9],
    "batch_no": [-1, 0, 0, 1, 2, 3, 7],
    "price": [-1, 0, 249, 250, 251],
    "countryregioncode": ["AA", "aa", "BB"],
    "source_table": list(COMBINED_LOOKUP_COLUMNS),
    "file_name": ["a.json", "b c.json", "_d=1.json"],
    "json_line": _CAR_LINES,
    "body": _JSON_BODIES,
    "salesorderid": range(-1, 60),
    "salesorderdetailid": range(-1, 90),
    "customerid": range(-1, 12),
    "unitpricediscount": [Decimal(rate) for rate in ("0", "0.0001", "0.5", "1", "1.5")],
}


class _TableSpec(NamedTuple):
    """A table's row count, non-null columns and key columns. Duplicate rows are allowed if ``repeats`` is set."""

    rows: int
    filled: str
    identity: str
    repeats: bool = False


_TABLE_SPECS = {
    "sales_salesorderheader": _TableSpec(
        200, "customerid orderdate status", "salesorderid revisionnumber", True
    ),
    "sales_salesorderdetail": _TableSpec(
        200, "productid salesorderid", "salesorderdetailid modifieddate", True
    ),
    "sales_customer": _TableSpec(60, "", "customerid modifieddate", True),
    "person_person": _TableSpec(12, "", "businessentityid"),
    "person_address": _TableSpec(12, "", "addressid"),
    "sales_creditcard": _TableSpec(12, "", "creditcardid"),
    "production_product": _TableSpec(12, "", "productid"),
    "sales_specialofferproduct": _TableSpec(15, "", "specialofferid productid"),
    COMBINED_LOOKUP_FILE: _TableSpec(
        120, "source_table", "source_table modifieddate arrived_at"
    ),
    "price_list": _TableSpec(90, "batch_no", "entry_id"),
    "car_feed": _TableSpec(150, "file_name json_line", "line_id"),
    "order_documents": _TableSpec(90, "", "document_id"),
    "sales_creditcard_later": _TableSpec(12, "", "creditcardid"),
}


def write_extracts(reference_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Write extracts to ``output_dir`` using the schemas of the files in ``reference_dir``."""
    rng = random.Random(seed)
    for name, spec in _TABLE_SPECS.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(_rows(schema, spec, rng), schema),
            output_dir / f"{name}.parquet",
        )


def _rows(schema: pa.Schema, spec: _TableSpec, rng: random.Random) -> list[dict]:
    key_columns = spec.identity.split()
    non_null_columns = {
        *key_columns,
        *spec.filled.split(),
        "modifieddate",
        "arrived_at",
    }
    first_row_by_key, rows = {}, []
    for _ in range(spec.rows):
        row = {
            column.name: (
                rng.choice(_get_candidate_values(column))
                if column.name in non_null_columns or rng.random() > 0.15
                else None
            )
            for column in schema
        }
        # Most rows arrive soon after they are modified, so that incremental loads pick some up.
        if "modifieddate" in row:
            row["arrived_at"] = row["modifieddate"] + timedelta(
                days=rng.choice([0, 0, 0, 7, 45])
            )
        first_row = first_row_by_key.setdefault(
            tuple(row[name] for name in key_columns), row
        )
        if spec.repeats or first_row is row:
            rows.append(first_row)
    return rows


def _get_candidate_values(column: pa.Field):
    if column.name in _VALUES_BY_COLUMN:
        return _VALUES_BY_COLUMN[column.name]
    if column.name in ("entry_id", "line_id", "document_id"):
        return range(10**6)
    if pa.types.is_integer(column.type):
        return range(-1, 6)
    if pa.types.is_timestamp(column.type):
        return _BOUNDARY_TIMESTAMPS
    if pa.types.is_date(column.type):
        return [date(1970, 1, 1), date(2024, 2, 29)]
    if pa.types.is_decimal(column.type):
        return [Decimal(amount) for amount in _AMOUNTS]
    return [True, False] if pa.types.is_boolean(column.type) else _TEXTS
