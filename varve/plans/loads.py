"""Per-layer loads and the pipeline that runs a source through all four layers.

A full load overwrites a table. An incremental load appends the rows changed strictly after the table's high
watermark, or all rows if it has none. Since a table's content is its only state, an interrupted run can be
resumed by rerunning it. Incremental loads miss late-arriving rows at or before the watermark; backfill the
affected months to load them.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.util import inheritable_thread_target

from varve.functions.columns import MONTH_KEY_COL, with_month_key
from varve.functions.months import month_range, format_month
from varve.operators.cleaning import CleaningRule
from varve.operators.watermarks import filter_changed_after, filter_changed_in_months
from varve.plans.gold import GOLD_REPORTS, GoldReport, gold_report
from varve.plans.lake import GOLD, LAYERS, SILVER, WriteBatch, Lake, Layer
from varve.plans.outcomes import FAILED, OK, SKIPPED, LoadReport, TableOutcome
from varve.plans.silver import silver_rule
from varve.sources.catalog import TableSource

logger = logging.getLogger(__name__)


class LoadMode(StrEnum):
    """Whether a load overwrites its tables, appends to them, or overwrites selected month partitions."""

    FULL = "full"
    INCREMENTAL = "incremental"
    BACKFILL = "backfill"


class _TableTransform(NamedTuple):
    """The transformation that builds a table from upstream tables. See :class:`varve.plans.gold.GoldReport`."""

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    follows_facts: bool = True


@dataclass(frozen=True)
class Load:
    """Configuration for a single load run.

    Attributes:
        mode: Full, incremental or backfill.
        load_time: The timestamp stored in ``last_update`` on every written row.
        months: The months, as ``yyyy-MM``, that a backfill overwrites.
        merge_schema: Whether an incremental load adds new input columns to the schema instead of rejecting them.
        parallel_tables: The number of tables submitted to Spark concurrently, so that small tables can use
            executors that a large one leaves idle.
        reports: The gold report definitions, by name.
    """

    mode: LoadMode
    load_time: datetime
    months: Collection[str] = ()
    merge_schema: bool = False
    parallel_tables: int = 8
    reports: Mapping[str, GoldReport] = field(default_factory=GOLD_REPORTS.copy)

    def __post_init__(self) -> None:
        if (LoadMode(self.mode) == LoadMode.BACKFILL) != bool(self.months):
            raise ValueError("A backfill needs months, and no other load takes them")

    def fill(
        self, layer: Layer, upstream: TableSource, table_names: Iterable[str]
    ) -> LoadReport:
        """Load the given tables from ``upstream`` into ``layer``.

        Landing and bronze copy a table, silver cleans it and gold builds the report of that name. A failed
        table is logged and reported without stopping the others.
        """
        with ThreadPoolExecutor(self.parallel_tables) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(layer.spark)(self._try_table),
                    layer,
                    upstream,
                    name,
                )
                for name in table_names
            ]
        return LoadReport(future.result() for future in futures)

    def run(
        self,
        source: TableSource,
        lake: Lake,
        table_names: Sequence[str],
        layers: Sequence[str] = LAYERS,
    ) -> LoadReport:
        """Load the given source tables through ``layers`` in order, each reading the previous layer's output.

        Gold builds the reports that depend on any of those tables. A table whose input failed to load in this
        run is skipped, because using stale input would advance its watermark past rows it would then never load.
        If an entire layer fails, all downstream layers are therefore skipped.
        """
        stages = (
            (source, lake.landing, table_names),
            (lake.landing, lake.bronze, table_names),
            (lake.bronze, lake.silver, table_names),
            (
                lake.silver,
                lake.gold,
                find_dependent_reports(table_names, lake.silver, self.reports),
            ),
        )
        outcomes, stale_tables = [], set()
        for upstream, layer, target_tables in stages:
            if layer.name not in layers:
                continue
            stale_inputs = {
                name: stale_tables.intersection(self._inputs(layer, name))
                for name in target_tables
            }
            layer_outcomes = list(
                self.fill(
                    layer,
                    upstream,
                    [name for name in target_tables if not stale_inputs[name]],
                )
            )
            layer_outcomes += [
                _skipped_outcome(layer, name, inputs)
                for name, inputs in stale_inputs.items()
                if inputs
            ]
            stale_tables = {
                outcome.table_name for outcome in layer_outcomes if outcome.status != OK
            }
            outcomes += layer_outcomes
        return LoadReport(outcomes)

    def _try_table(
        self, layer: Layer, upstream: TableSource, name: str
    ) -> TableOutcome:
        try:
            outcome = self._load_table(layer, upstream, name)
        except Exception as error:
            logger.exception("%s %s failed", layer.name, name)
            return TableOutcome(
                layer.name, name, FAILED, error=f"{name}: {_summarise_error(error)}"
            )
        logger.info("%s %s: %d rows written", layer.name, name, outcome.rows_written)
        return outcome

    def _load_table(
        self, layer: Layer, upstream: TableSource, name: str
    ) -> TableOutcome:
        build, (fact_table, *dimension_tables), can_prefilter_facts = self._recipe(
            layer, name
        )

        def build_batch(
            after: datetime | None = None, months: Collection[str] = ()
        ) -> WriteBatch:
            def filter_months(df: DataFrame) -> DataFrame:
                return filter_changed_in_months(df, months) if months else df

            if can_prefilter_facts:
                df = build(
                    filter_months(upstream.read(fact_table, after)),
                    *map(upstream.read, dimension_tables),
                )
            else:
                df = filter_months(
                    filter_changed_after(
                        build(*map(upstream.read, (fact_table, *dimension_tables))),
                        after,
                    )
                )
            return WriteBatch(
                df,
                self.load_time,
                layer.name != GOLD and upstream.is_clustered(fact_table),
            )

        watermark = (
            None if self.mode == LoadMode.FULL else layer.table(name).watermark()
        )
        if self.mode == LoadMode.FULL:
            rows_written = layer.replace(name, build_batch())
        elif self.mode == LoadMode.BACKFILL:
            months = _fill_month_gap(self.months, watermark)
            rows_written = layer.replace_months(
                name, build_batch(months=months), months
            )
        elif (
            watermark is None
            or not can_prefilter_facts
            or upstream.may_have_rows_after(fact_table, watermark)
        ):
            rows_written = layer.extend(name, build_batch(watermark), self.merge_schema)
        else:
            rows_written = 0
        return TableOutcome(layer.name, name, OK, rows_written, watermark)

    def _inputs(self, layer: Layer, name: str) -> Sequence[str]:
        return gold_report(name, self.reports).inputs if layer.name == GOLD else (name,)

    def _recipe(self, layer: Layer, name: str) -> _TableTransform:
        if layer.name == GOLD:
            report = gold_report(name, self.reports)
            return _TableTransform(report.build, report.inputs, report.follows_facts)
        if layer.name == SILVER:
            return _TableTransform(
                partial(_clean_with_month_key, silver_rule(name)), (name,)
            )
        return _TableTransform(lambda df: df, (name,))


def _fill_month_gap(months: Collection[str], watermark: datetime | None) -> list[str]:
    """Return ``months`` plus every month from the watermark to the latest one, so the watermark skips no data."""
    if watermark is None or max(months) <= format_month(watermark):
        return sorted(months)
    return sorted({*months, *month_range(format_month(watermark), max(months))})


def find_dependent_reports(
    table_names: Collection[str], silver: Layer, reports: Mapping[str, GoldReport]
) -> list[str]:
    """Return the reports that read any of ``table_names`` and whose other inputs already exist in silver."""
    return [
        report_name
        for report_name, report in reports.items()
        if any(name in table_names for name in report.inputs)
        and all(
            name in table_names or silver.table(name).exists() for name in report.inputs
        )
    ]


def _clean_with_month_key(rule: CleaningRule, rows: DataFrame) -> DataFrame:
    return rule.apply(with_month_key(rows), also_keep=[MONTH_KEY_COL])


def _skipped_outcome(
    layer: Layer, name: str, stale_inputs: Collection[str]
) -> TableOutcome:
    reason = f"{name}: its input {', '.join(sorted(stale_inputs))} was not loaded"
    logger.warning("%s %s", layer.name, reason)
    return TableOutcome(layer.name, name, SKIPPED, error=reason)


def _summarise_error(error: Exception) -> str:
    """Return an error's type and message without the Java stack trace, which is logged separately."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
