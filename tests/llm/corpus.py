"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.sources.literal import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row place spans kept text_hash words found matches score fingerprint component_id cell seed position term start "
    "window drawn own set piece rank bucket before count block part entry n domain directory license labels"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name that an operator might use internally, to test for name collisions."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_words(count: int, seed: object) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(generate_words(count, seed))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
