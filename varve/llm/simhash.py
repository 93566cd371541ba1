"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``r`` only if some variant is within ``ceil(r / 2)`` of both. Each distinct
fingerprint therefore emits all variants within half the radius, and fingerprints that share a variant are compared.

At radius 4 a fingerprint has 2,081 variants. Variants are partitioned by their bit prefix, called a *cell*. All of a
fingerprint's variants in one cell are shuffled as a single row and expanded by the receiving task. The prefix length
grows with the corpus, and cells skewed by large clusters of near-duplicates are split on a longer prefix before the
shuffle.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    Batches,
    prepare_arrow_input,
    split_batches,
    rebatch_by_key,
)
from varve.llm.words import WHITE_SPACE, TokenizedTexts, owners, concat_ranges
from varve.operators.components import connected_components
from varve.operators.joins import lookup_join
from varve.storage import StagingPath, materialize, get_shared_folder

HASH_SEED = 42
# Minimum cell prefix length in bits, and the number of bits added when splitting an oversized cell.
CELL_BITS = 12


def group_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, bigint ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labelled with its
    smallest id. Texts without words have fingerprint zero and are linked as usual. Duplicate rows are preserved. A row
    with a null id joins a component but never supplies its label. Other columns are ignored. Empty input returns no rows.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(documents, shingle_words), "fingerprints"),
        max_distance,
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_cell_variants: int = 2_000_000
) -> DataFrame:
    """Group the materialized output of :func:`compute_fingerprints` as described in :func:`group_by_simhash`.

    ``max_cell_variants`` caps the number of variants in any cell a task processes. It does not affect the result.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    with StagingPath(
        get_shared_folder(fingerprints.sparkSession), "simhash-"
    ) as staging:
        distinct_df = staging.hold(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges_df = _find_hamming_edges(
            distinct_df.select("fingerprint"), max_distance, max_cell_variants, staging
        )
        joined_df = lookup_join(
            distinct_df, connected_components(edges_df), "fingerprint", "node"
        )
        members_df = staging.hold(
            joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        labels_df = members_df.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        groups_df = materialize(
            lookup_join(members_df, labels_df, "component").select(
                "fingerprint", "component_id"
            ),
            "groups",
        )
    return lookup_join(fingerprints, groups_df, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id are dropped. If several rows share a retained id, the one whose text sorts last is kept.
    """
    groups_df = group_by_simhash(documents, shingle_words, max_distance)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    canonical_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text DESC)"
    )
    return (
        canonical_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` of each text.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of the XXH64
    hashes of the space-joined shingles, counting duplicates. A text with too few words is treated as a single shingle.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = _compute_simhashes(batch["text"].to_pylist(), shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts_df = prepare_arrow_input(documents, "bigint(doc_id) AS doc_id")
    return texts_df.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def _compute_simhashes(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    words = TokenizedTexts([b" ".join(text.split()) for text in texts], WHITE_SPACE)
    shingle_counts = np.maximum(words.counts() - shingle_words + 1, words.counts() > 0)
    text_indices = owners(shingle_counts)
    first_word = words.bounds[text_indices] + concat_ranges(shingle_counts)
    last_word = (
        np.minimum(first_word + shingle_words, words.bounds[text_indices + 1]) - 1
    )
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    data, digest = words.data, xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_cell_variants: int, staging: StagingPath
) -> DataFrame:
    """Return fingerprint edges ``(a, b)`` that give the same connected components as all pairs within ``radius``."""
    max_flips = (radius + 1) // 2
    cells_df = fingerprints.selectExpr("fingerprint", "0L AS flips")
    edge_dfs = []
    total_variants = fingerprints.count() * sum(
        math.comb(64, count) for count in range(max_flips + 1)
    )
    initial_bits = max(
        CELL_BITS, (4 * total_variants // max_cell_variants).bit_length()
    )
    for parent_bits, prefix_bits in itertools.pairwise(
        (0, *range(initial_bits, 64, CELL_BITS), 64)
    ):
        cells_df = _split_cells(cells_df, parent_bits, prefix_bits, max_flips)
        sizes_df = cells_df.groupBy("cell").agg(
            F.expr(
                f"sum({_variants_left_sql(64 - prefix_bits, max_flips)}) AS variants"
            )
        )
        oversized_df = staging.hold(
            sizes_df.filter(
                f"variants > {max_cell_variants} AND {prefix_bits} < 64"
            ).select("cell")
        )
        all_within_limit = oversized_df.isEmpty()
        within_limit_df = (
            cells_df
            if all_within_limit
            else cells_df.join(oversized_df, "cell", "left_anti")
        )
        find_collisions = partial(
            _find_variant_collisions, open_bits=64 - prefix_bits, radius=radius
        )
        edge_dfs.append(
            within_limit_df.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(find_collisions, "a bigint, b bigint")
        )
        if all_within_limit:
            break
        cells_df = cells_df.join(oversized_df, "cell", "left_semi")
    return reduce(DataFrame.union, edge_dfs).distinct()


def _split_cells(
    cells_df: DataFrame, parent_bits: int, prefix_bits: int, max_flips: int
) -> DataFrame:
    """Extend the prefix from ``parent_bits`` to ``prefix_bits``, with one row per mask within the remaining flip budget."""
    masks = ", ".join(
        f"{mask}L"
        for mask in _flip_masks(
            range(64 - prefix_bits, 64 - parent_bits), max_flips
        ).view(np.int64)
    )
    allowed_masks = f"slice(array({masks}), 1, {_variants_left_sql(prefix_bits - parent_bits, max_flips)})"
    exploded_df = cells_df.selectExpr(
        "fingerprint", "flips", f"explode({allowed_masks}) AS mask"
    )
    cell_expr = (
        f"shiftrightunsigned(fingerprint ^ flips ^ mask, {64 - prefix_bits}) AS cell"
    )
    return exploded_df.selectExpr(cell_expr, "fingerprint", "flips | mask AS flips")


def _variants_left_sql(n_bits: int, max_flips: int) -> str:
    """Build a SQL expression counting the variants over ``n_bits`` more bits, given the row's existing ``flips``."""
    sizes = [
        sum(math.comb(n_bits, count) for count in range(max_flips - n_flips + 1))
        for n_flips in range(max_flips + 1)
    ]
    return f"array({', '.join(map(str, sizes))})[bit_count(flips)]"


def _flip_masks(bit_positions: range, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of ``bit_positions`` set, in ascending order of popcount."""
    subsets = (
        subset
        for count in range(max_flips + 1)
        for subset in itertools.combinations(bit_positions, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _find_variant_collisions(
    batches: Batches, open_bits: int, radius: int
) -> Iterator[pa.RecordBatch]:
    """Expand each complete cell's variants and pair fingerprints that share a variant with the one nearest to it.

    If the variant is the midpoint of a matching pair, the nearest is within ``radius`` of both, preserving connectivity.
    """
    max_flips = (radius + 1) // 2
    mask_groups = [
        _flip_masks(range(open_bits), max_flips - n_flips)
        for n_flips in range(max_flips + 1)
    ]
    for batch in rebatch_by_key(batches, "cell"):
        row_fingerprints, flips = (
            batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "flips")
        )
        fingerprints, fingerprint_ids = np.unique(row_fingerprints, return_inverse=True)
        rows_by_flips = [
            np.flatnonzero(np.bitwise_count(flips) == n_flips)
            for n_flips in range(max_flips + 1)
        ]
        variants = np.concatenate(
            [
                ((row_fingerprints ^ flips)[rows, None] ^ masks).ravel()
                for rows, masks in zip(rows_by_flips, mask_groups)
            ]
        )
        source_ids = np.concatenate(
            [
                np.repeat(fingerprint_ids[rows], len(masks))
                for rows, masks in zip(rows_by_flips, mask_groups)
            ]
        )

        order = np.argsort(variants)
        same_as_next = np.append(np.diff(variants[order]) == 0, False)
        collision_indices = order[same_as_next | np.roll(same_as_next, 1)]
        variants = variants[collision_indices]
        source_ids = source_ids[collision_indices]
        _, group_starts, group_sizes = np.unique(
            variants, return_index=True, return_counts=True
        )
        distance_keys = (
            np.bitwise_count(variants ^ fingerprints[source_ids]).astype(np.int64)
            * len(fingerprints)
            + source_ids
        )
        nearest_ids = np.repeat(
            np.minimum.reduceat(distance_keys, group_starts) % len(fingerprints),
            group_sizes,
        )

        pair_keys = np.unique(
            np.minimum(nearest_ids, source_ids) * len(fingerprints)
            + np.maximum(nearest_ids, source_ids)
        )
        a = fingerprints[pair_keys // len(fingerprints)]
        b = fingerprints[pair_keys % len(fingerprints)]
        is_match = (a != b) & (np.bitwise_count(a ^ b) <= radius)
        yield pa.record_batch(
            {"a": a[is_match].view(np.int64), "b": b[is_match].view(np.int64)}
        )
