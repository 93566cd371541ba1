"""Pack token chunks into training sequences using shortest-pack-first histogram packing (SPFHP).

Implements Krell et al., "Efficient sequence packing without cross-contamination" (2021). The packing plan is computed
from the length histogram, whose size is bounded by the sequence length regardless of corpus size. The plan is a list of
patterns, such as "7,000 sequences of one 900-token chunk and two 62-token chunks". Chunks are assigned to slots by rank.
"""

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.batches import Batches
from varve.llm.tokens import ID_TYPE
from varve.storage import materialize

PackingPattern = tuple[int, ...]


def pack(chunks: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``; other columns are passed through. Sequences are numbered
    from zero and filled contiguously. Chunks of equal length are distinguished by id and start, and each duplicate row
    gets its own slot. Empty input produces no sequences.

    Raises:
        ValueError: If a length is null or not between 1 and ``max_tokens``.
    """
    chunks_df = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_tokens}"
        )

    # Safe to broadcast: at most three patterns per length, each with fewer than sqrt(2 * max_tokens) distinct lengths.
    columns = [
        "slot_length",
        "first_rank",
        "n_ranks",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    plan = pd.DataFrame(
        _iter_slots(compute_packing_patterns(histogram, max_tokens)),
        columns=columns,
        dtype="int64",
    )
    slots_df = F.broadcast(
        chunks.sparkSession.createDataFrame(pa.Table.from_pandas(plan))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + n_ranks"
    )
    return (
        _rank_within_length(chunks_df, histogram, max_tokens)
        .join(slots_df, join_condition)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def compute_packing_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[tuple[PackingPattern, int]]:
    """Return ``(pattern, sequence count)`` pairs, where a pattern lists the chunk lengths in one sequence.

    Lengths are processed in descending order and added to the currently shortest packs. Chunks that fit in no existing
    pack start new packs, each holding as many chunks of that length as possible.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []

    def push_pattern(pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= max_tokens:
            _, pattern, count = heapq.heappop(pack_heap)
            n_assigned = min(count, remaining)
            push_pattern((*pattern, length), n_assigned)
            push_pattern(pattern, count - n_assigned)
            remaining -= n_assigned
        per_pack = max_tokens // length
        push_pattern((length,) * per_pack, remaining // per_pack)
        push_pattern((length,) * (remaining % per_pack), 1)
    return [(pattern, count) for _, pattern, count in sorted(pack_heap, reverse=True)]


def build_sequences(
    packed_df: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into rows of ``sequence_id``, ``input_ids`` and chunk ``lengths``.

    A sequence is padded to ``max_tokens`` unless its length is a power of two.
    """

    def pad_sequences(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpadded = (
                np.frombuffer(b"".join(chunks.as_py()), ID_TYPE)
                for chunks in batch["ids"]
            )
            padded = [
                (
                    ids
                    if len(ids).bit_count() == 1
                    else np.pad(ids, (0, max_tokens - len(ids)), constant_values=pad_id)
                )
                for ids in unpadded
            ]
            yield batch.set_column(
                1, "input_ids", pa.array(padded, pa.list_(pa.int32()))
            )

    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    sequences_df = grouped_df.selectExpr(
        "sequence_id", "parts.ids AS ids", "CAST(parts.length AS array<int>) AS lengths"
    )
    return sequences_df.mapInArrow(
        pad_sequences, "sequence_id bigint, input_ids array<int>, lengths array<int>"
    )


def _iter_slots(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the assigned rank range and the starting sequence and offset for each length in each pattern."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in itertools.groupby(pattern):
            per_sequence = len(list(repeats))
            first_rank = next_rank.get(length, 0)
            yield length, first_rank, per_sequence * count, per_sequence, first_sequence, offset
            next_rank[length] = first_rank + per_sequence * count
            offset += per_sequence * length
        first_sequence += count


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], max_tokens: int
) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its zero-based ``rank`` among chunks of the same ``length``.

    Lengths can be heavily skewed, so the ``n`` chunks of each length are salted into ``sqrt(n)`` buckets. Rows are
    numbered within each bucket, then offset by the cumulative size of the preceding buckets.
    """
    bucket_counts = ", ".join(
        str(math.isqrt(histogram.get(length, 1))) for length in range(max_tokens + 1)
    )
    bucket_expr = (
        f"pmod(xxhash64(doc_id, start), array({bucket_counts})[int(length)]) AS bucket"
    )
    salted_df = chunks.selectExpr("length", bucket_expr, "struct(*) AS piece")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("piece.doc_id", "piece.start")
    )
    numbered_df = salted_df.withColumn("place", row_number).join(
        offsets_df, ["length", "bucket"]
    )
    return numbered_df.selectExpr("piece", "length", "before + place - 1 AS rank")
