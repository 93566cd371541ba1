"""Exact sums of numbers that are given as text, with any number of digits, by built-in functions.

Everyday amounts are added as decimals. Numbers that no decimal holds are cut into groups of nine digits, each with its
*place*: the power of a billion that it stands for. Only groups other than zero exist, so ``1e400`` is a single one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE_DECIMAL_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,12})?\z"


def rounded_sum(numbers: str, result_type: str) -> Column:
    """The sum of the SQL array ``numbers`` of JSON numbers, rounded once, halves away from zero.

    ``result_type`` is a decimal with at most eight decimals and 28 digits before them. The result is null if it does
    not fit, if the array is null, or if an exponent is 10**18 or more.
    """
    addend = "decimal(37,12)"
    everyday = f"""aggregate({numbers}, CAST(0 AS {addend}),
        (total, number) -> CAST(total + CAST(number AS {addend}) AS {addend}))"""
    groups = f"sort_array(flatten(transform({numbers}, number -> {_digit_groups_sql('number')})))"
    return F.expr(
        f"""IF(forall({numbers}, number -> number RLIKE r'{_SIMPLE_DECIMAL_PATTERN}'),
            try_cast({everyday} AS {result_type}),
            try_cast({_let("groups", groups, _sum_billionths_sql("groups"))} || 'e-9' AS {result_type}))"""
    )


def _digit_groups_sql(number: str) -> str:
    """The ``place`` and signed ``value`` of each group of a number."""
    power = rf"""coalesce(
        bigint(try_cast(coalesce(nullif(regexp_extract({number}, '[eE](.*)'), ''), '0') AS decimal(18,0))),
        IF({number} RLIKE '[eE]-', -{10**18}, NULL)) - length(regexp_extract({number}, r'\.([0-9]*)'))"""
    padded = f"regexp_replace({number}, '[eE].*|[-.]', '') || repeat('0', int(pmod(nvl(power, 0), 9)))"
    groups = f"""transform(regexp_extract_all(reverse({padded}), '.{{1,9}}', 0), (digits, higher) -> named_struct(
        'place', (power - pmod(power, 9)) DIV 9 + higher,
        'value', IF(startswith({number}, '-'), -1, 1) * bigint(reverse(digits))))"""
    return _let("power", power, f"filter({groups}, part -> part.value != 0)")


def _sum_billionths_sql(groups: str) -> str:
    """The sum of sorted groups in billionths, cut off towards zero, which leaves any coarser rounding as it is."""
    last = "array(named_struct('place', -1L, 'value', 0L))"
    # From the highest place down. A total that outgrows the type is beyond what the lower groups could cancel.
    high = f"""aggregate(
        reverse(filter({groups}, part -> part.place >= -1)) || {last},
        named_struct('place', {2**62}L, 'total', CAST(0 AS decimal(38,0))),
        (above, part) -> named_struct('place', part.place, 'total', try_add(part.value, try_cast(
            above.total || repeat('0', 9 * int(least(above.place - part.place, 5))) AS decimal(38,0))))).total"""
    # From the lowest place up, rounding down and noting whether anything was lost.
    unit = f"array(1L, {10**9}L, {10**18}L)[int(least(part.place - below.place, 2))]"
    low = f"""aggregate(
        filter({groups}, part -> part.place < -1) || {last},
        named_struct('place', -{2**62}L, 'carry', 0L, 'lost', false),
        (below, part) -> named_struct(
            'place', part.place,
            'carry', (below.carry - pmod(below.carry, {unit})) DIV {unit} + part.value,
            'lost', below.lost OR below.carry % {unit} != 0))"""
    total = _let(
        "floored",
        f"try_add({high}, low.carry)",
        "floored + int(floored < 0 AND low.lost)",
    )
    return f"IF(exists({groups}, part -> part.place IS NULL), NULL, {_let('low', low, total)})"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"
