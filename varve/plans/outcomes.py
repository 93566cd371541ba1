"""Per-table load outcomes."""

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from varve.sources.literal import create_literal_df

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

_SCHEMA = "layer string, table_name string, status string, rows_written bigint, watermark timestamp_ntz, error string"


class LoadFailedError(RuntimeError):
    """Raised when some tables in a load failed or were skipped. All other tables loaded successfully."""


class TableOutcome(NamedTuple):
    """The result for one table in one layer. ``watermark`` is its value before the load, or None for a full load."""

    layer: str
    table_name: str
    status: str
    rows_written: int = 0
    watermark: datetime | None = None
    error: str | None = None


class LoadReport:
    """The outcomes of a load, in the order the tables were requested."""

    def __init__(self, outcomes: Iterable[TableOutcome] = ()):
        self.outcomes = list(outcomes)

    def __iter__(self) -> Iterator[TableOutcome]:
        return iter(self.outcomes)

    def problems(self) -> list[TableOutcome]:
        """Return the outcomes of the tables that failed or were skipped."""
        return [outcome for outcome in self if outcome.status != OK]

    def raise_on_problems(self) -> "LoadReport":
        """Raise :class:`LoadFailedError` unless every table was loaded."""
        if self.problems():
            raise LoadFailedError(
                "; ".join(
                    f"{outcome.layer} {outcome.error}" for outcome in self.problems()
                )
            )
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the outcomes as a DataFrame with one row per layer and table."""
        return create_literal_df(spark, self.outcomes, _SCHEMA)
