"""Deterministic, size-bounded sampling of training data, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash() -> Column:
    """Hash ``doc_id`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)


def sample_bottom_k(
    df: DataFrame, limit: int, sample_key: Column | None = None
) -> DataFrame:
    """Return up to ``limit`` rows with the smallest sample keys. Ties across the cutoff are all excluded.

    The cutoff is computed from the keys alone and applied as a filter, which avoids shuffling the text.
    """
    sample_key = uniform_hash() if sample_key is None else sample_key
    smallest_keys_df = (
        df.select(sample_key.alias("drawn")).orderBy("drawn").limit(limit + 1)
    )
    count, cutoff = smallest_keys_df.agg(F.count("*"), F.max("drawn")).first()
    return df if count <= limit else df.filter(sample_key < cutoff)
