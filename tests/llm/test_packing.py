"""Test tokenization against the reference tokenizer, and check that sequence packing round-trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb
from varve.llm import queries, tokens
from varve.llm.packing import pack, compute_packing_patterns, build_sequences
from varve.llm.tokens import (
    WordCachingEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from varve.sources.literal import create_literal_df

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "à",
    "12",
    ".",
    ",",
    "😀",
    "\0",
    "\x1f",
    "<|endoftext|>",
]
FRAGMENTS += [
    "\u0085",
    "\u00a0",
    "\u1680",
    "\u180e",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def lengths(spark, piece_lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(piece_lengths)]
    return create_literal_df(spark, rows, "doc_id bigint, start bigint, length bigint")


def validate_sequence_lengths(pieces, max_tokens: int = 1024) -> list[int]:
    """Assert that sequence ids and offsets are contiguous and sequences fit ``max_tokens``, then return their lengths."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= max_tokens
    )
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_encoder_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20_000)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = WordCachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    bin_totals = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bin_totals and min(bin_totals) + length <= 32:
            bin_totals[bin_totals.index(min(bin_totals))] += length
        else:
            bin_totals.append(length)
    patterns = compute_packing_patterns(histogram, 32)
    assert sorted(
        sum(pattern) for pattern, count in patterns for _ in range(count)
    ) == sorted(bin_totals)
    assert (
        Counter(length for pattern, count in patterns for length in pattern * count)
        == histogram
    )
    assert len(patterns) <= 3 * len(histogram)


def test_sample_corpus_is_fully_packed_with_little_padding(
    spark, medium_extracts, plain_ids
):
    texts = (
        connect_duckdb(medium_extracts)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    token_ids = {doc_id: plain_ids(text) for doc_id, text in texts}
    pieces = sorted(queries.packed_pieces(spark, medium_extracts).collect())
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert np.mean(validate_sequence_lengths(pieces)) > 0.98 * 1024


def test_edge_case_documents_round_trip_through_sequences(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (None, "no id"),
        (4, generate_text(30_000, 4)),
        (5, " a" * 63),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_documents(spark, rows)), get_tokenizer_path(), 64
    )
    packed_df = pack(pieces, 64)
    sequences_by_id = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 64, pad_id=7).collect()
    }
    recovered_ids = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        recovered_ids[piece.doc_id] += sequences_by_id[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert recovered_ids == {
        doc_id: plain_ids(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }
    for row in sequences_by_id.values():
        n_tokens = sum(row.lengths)
        assert row.input_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )


def test_pack_handles_skewed_lengths_and_preserves_extra_columns(spark):
    rng = random.Random(1)
    input_df = lengths(spark, [100] * 3000 + [rng.randint(1, 1024) for _ in range(500)])
    input_df = input_df.selectExpr(
        "*",
        "'x' AS piece",
        "'x' AS rank",
        "'x' AS bucket",
        "'x' AS offset",
        "'x' AS first_rank",
    )
    packed_df = pack(input_df)
    assert np.mean(validate_sequence_lengths(packed_df.collect())) > 0.97 * 1024
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        input_df.drop("offset")
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(
            pack(tokenize_into_pieces(make_documents(spark, []), get_tokenizer_path()))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(lengths(spark, [5, length]))
