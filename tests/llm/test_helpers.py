"""Tests for the word tokenization, batching and sampling helpers."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents
from varve.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    prepare_arrow_input,
    split_batches,
    rebatch_by_key,
)
from varve.llm.sampling import sample_bottom_k
from varve.llm.words import NOT_ALPHANUMERIC, TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé.\n \0😀", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    expected = [re.findall(rb"[a-z\x80-\xff]+", text.lower()) for text in encoded]
    tokenized = TokenizedTexts(encoded, NOT_ALPHANUMERIC)
    expected_words = sum(expected, [])
    assert tokenized.counts().tolist() == list(map(len, expected))
    assert [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected_words
    assert (
        len(set(zip(expected_words, tokenized.hashes())))
        == len(set(expected_words))
        == len(set(tokenized.hashes()))
    )


def test_split_batches_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": [b"aa", b"bb", b"c" * 9, b"", b"", b"", b"d"]})
    assert [
        part.num_rows for part in split_batches([batch], max_bytes=4, max_rows=3)
    ] == [2, 1, 3, 1]


def test_arrow_batch_limit_uses_default_unless_configured(spark, configure):
    configure({BATCH_BYTES_SETTING: 12345})
    for limit in (12345, BATCH_BYTES):
        prepare_arrow_input(make_documents(spark, []))
        assert spark.conf.get(BATCH_BYTES_SETTING) == str(limit)
        spark.conf.unset(BATCH_BYTES_SETTING)


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 4], [4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [(doc_id, "") for doc_id in range(50)])
    sampled_ids = {row.doc_id for row in sample_bottom_k(docs, 10).collect()}
    assert len(sampled_ids) == 10
    assert sampled_ids == {
        row.doc_id for row in sample_bottom_k(docs.repartition(7), 10).collect()
    }
    assert sample_bottom_k(docs.union(docs), 11).count() == 10
