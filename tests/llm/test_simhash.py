"""Tests for SimHash fingerprints and grouping against a brute-force pairwise reference."""

import itertools
import random

import pytest
import xxhash

from tests.llm.corpus import (
    make_documents,
    generate_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb
from varve.llm import queries, simhash
from varve.sources.literal import create_literal_df

UINT64_MASK = 2**64 - 1


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints: dict[int, int], radius: int = 4) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ],
    )


def test_sample_corpus_groups_match_brute_force(spark, medium_extracts):
    documents = (
        connect_duckdb(medium_extracts)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints).items()
    ]
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_extracts)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(0, 10**6), (3, 10**6), (4, 10**6), (4, 40)]
)
def test_groups_chains_and_dense_clusters_across_radii_and_cell_sizes(
    spark, radius, cell_variants
):
    rng, fingerprints = random.Random(radius), []
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for distance in (1, 3, 4, 4, 5, 2):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(0, 64, 5), 3)) for _ in range(60)
    ]
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = create_literal_df(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, radius, cell_variants
    ).select("doc_id", "component_id")
    assert to_multiset(groups_df) == to_multiset(
        reference_groups(dict(enumerate(fingerprints)), radius).items()
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a  B\fc",
        "É é\u00a0x\0y z w",
        "a b c d e",
        "x " * 99,
        generate_text(200_000, "long"),
    ]
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(make_documents(spark, enumerate(texts)))
    )
    assert {
        doc_id: value & UINT64_MASK for doc_id, value in fingerprints_df.collect()
    } == dict(enumerate(map(plain_simhash, texts)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = generate_words(4000, "original")
    original = " ".join(words)
    edited = " ".join(["changed", *words[1:]])
    assert (plain_simhash(original) ^ plain_simhash(edited)).bit_count() <= 4
    rows = [
        (7, original),
        (3, edited),
        (3, edited),
        (9, original.upper().replace("É", "é")),
        (4, None),
        (5, ""),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, [*rows, (6, "alone"), (None, "nameless")])
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        input_df.filter("doc_id IN (3, 4, 6)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
