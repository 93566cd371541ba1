"""Declarative cleaning rules: column selection, null defaults and type casts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import quoted


@dataclass(frozen=True)
class CleaningRule:
    """A single projection over a table. It never drops, adds or merges rows, so it needs no shuffle.

    Attributes:
        keep: The output columns in order; None keeps every column.
        defaults: The fill value for nulls, by column. The column keeps its type.
        casts: The target type, by column. A value that cannot be cast becomes null instead of failing the load.
        also_named: An alternative source column name, by column, used when the expected name is missing.
    """

    keep: Sequence[str] | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)
    also_named: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame, also_keep: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned DataFrame, with the ``also_keep`` columns after those in ``keep``."""
        columns = df.columns if self.keep is None else [*self.keep, *also_keep]
        return df.select([self._cleaned(df, name) for name in columns])

    def _cleaned(self, df: DataFrame, name: str) -> Column | str:
        source_name = name if name in df.columns else self.also_named.get(name, name)
        if source_name == name and name not in self.defaults and name not in self.casts:
            return quoted(name)
        column = F.col(quoted(source_name))
        if name in self.defaults:
            column = F.coalesce(
                column,
                F.lit(str(self.defaults[name])).cast(df.schema[source_name].dataType),
            )
        if name in self.casts:
            column = column.try_cast(self.casts[name])
        return column.alias(name)
