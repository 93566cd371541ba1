"""Fixed-size bitmap filters that avoid shuffling rows with no matching join key.

Each key hashes to one bit, so false positives are possible but false negatives are not. A saturated filter is still
correct, but prunes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import lookup_join

FILTER_BITS = 1 << 24


def build_bitmap_filter(df: DataFrame, hash_sql: str) -> DataFrame:
    """Build a bitmap of the values of the expression ``hash_sql``, as one row of 64 ``bits`` per non-empty ``cell``."""
    cell = F.expr(f"pmod({hash_sql}, {FILTER_BITS}) DIV 64").alias("cell")
    return df.groupBy(cell).agg(
        F.expr(f"bit_or(shiftleft(1L, int(pmod({hash_sql}, 64)))) AS bits")
    )


def prefilter_by_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Return rows whose ``key`` is in ``lookup_df``, plus false positives; ``how="anti"`` returns the complement."""
    hash_sql = f"xxhash64({key})"
    keys = lookup_df.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    is_bit_set = F.expr(
        f"cell = pmod({hash_sql}, {FILTER_BITS}) DIV 64 AND getbit(bits, int(pmod({hash_sql}, 64))) = 1"
    )
    return df.join(F.broadcast(build_bitmap_filter(keys, hash_sql)), is_bit_set, how)


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup_join` where few rows match. Reads both inputs twice, but most rows skip the shuffle."""
    candidates, unmatched = (
        prefilter_by_key(df, lookup_df, key, how) for how in ("semi", "anti")
    )
    return lookup_join(candidates, lookup_df, key).unionByName(
        unmatched, allowMissingColumns=True
    )
