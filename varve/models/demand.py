"""Monthly demand forecasts per product.

Most products sell too little to fit their own trend, so a product's forecast is its exponentially
smoothed share of total units, times the recent monthly average of total units. The decay factor is tuned
on a holdout at the end of the history. Fitting is one weighted sum per product, however many there are.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import CHANGE_TIME_COL, MONTH_KEY_COL
from varve.functions.months import month_start, shift_month
from varve.operators.latest import earliest_per_key
from varve.reports.current import LINE_KEY
from varve.storage import materialize

# Candidate weights of a month relative to the next: 0 uses only the last month, 1 weights all months equally.
# The first is the default when the history is too short to distinguish them.
DECAYS = (0.7, 0.85, 0.5, 1.0, 0.25, 0.0)
LEVEL_MONTHS = 3


def forecast_demand(
    order_lines: DataFrame, first_month: str, horizon: int = 3
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` per product for ``horizon`` months starting at ``first_month``.

    An order line counts in the month of its earliest version. Only months before ``first_month`` are used for
    fitting, and only products with an order line in those months get a forecast.
    """
    start = month_start(first_month)
    month_offset_sql = f"(year({CHANGE_TIME_COL}) - {start.year}) * 12 + month({CHANGE_TIME_COL}) - {start.month}"
    monthly = (
        earliest_per_key(order_lines, LINE_KEY, [CHANGE_TIME_COL])
        .groupBy("productid", F.expr(month_offset_sql).alias("step"))
        .agg(F.expr("coalesce(sum(orderqty), 0) AS units"))
    )
    monthly = materialize(monthly.filter(f"step < {horizon}"), "monthly-demand")
    history = monthly.filter("step < 0")
    totals = dict(history.groupBy("step").sum("units").collect())

    forecast = _forecast(totals, _select_best_decay(history, totals, horizon), origin=0)
    actuals = [
        F.struct(
            F.lit(shift_month(first_month, step)).alias(MONTH_KEY_COL),
            _units_at(step).alias("actual_units"),
        )
        for step in range(horizon)
    ]
    return (
        monthly.groupBy("productid")
        .agg(
            F.min("step").alias("first_step"),
            F.array(*actuals).alias("months"),
            forecast.alias("forecast_units"),
        )
        .filter("first_step < 0")
        .select("productid", F.inline("months"), "forecast_units")
    )


def _select_best_decay(
    history: DataFrame, totals: Mapping[int, int], horizon: int
) -> float:
    """Return the decay with the lowest absolute forecast error on a holdout of the last ``horizon`` months."""
    errors = [
        sum(
            F.abs(_forecast(totals, decay, -horizon) - _units_at(step))
            for step in range(-horizon, 0)
        )
        for decay in DECAYS
    ]
    product_errors = history.groupBy("productid").agg(F.array(*errors).alias("errors"))
    total_errors = product_errors.agg(
        *[F.sum(F.col("errors")[index]) for index in range(len(DECAYS))]
    ).first()
    return min(
        DECAYS, key=lambda decay: round(total_errors[DECAYS.index(decay)] or 0.0, 6)
    )


def _forecast(totals: Mapping[int, int], decay: float, origin: int) -> Column:
    """Build an aggregate expression that forecasts a product's monthly units from its history before ``origin``."""
    totals_by_lag = {
        origin - 1 - step: units
        for step, units in sorted(totals.items())
        if step < origin
    }
    smoothed_total = sum(units * decay**lag for lag, units in totals_by_lag.items())
    if smoothed_total <= 0:
        return F.max(F.lit(0.0))
    level_months = min(LEVEL_MONTHS, max(totals_by_lag) + 1)
    level = sum(totals_by_lag.get(lag, 0) for lag in range(level_months)) / level_months
    smoothed_sql = (
        f"sum(IF(step < {origin}, units * pow({decay}D, {origin - 1} - step), 0))"
    )
    return F.expr(
        f"greatest(round({smoothed_sql} * {level / smoothed_total!r}D, 6), 0D)"
    )


def _units_at(step: int) -> Column:
    return F.expr(f"sum(IF(step = {step}, units, 0))")
