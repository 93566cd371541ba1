"""Test language identification for held-out accuracy and kernel correctness. The languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb
from varve.llm import language, queries
from varve.sources.literal import create_literal_df

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "to"],
    "ak": ["ak", "ik", "ur", "ot"],
    "ру": ["ко", "ша", "ры"],
}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def make_labelled_documents(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string, lang string")


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana band", "ananas 😀", "a"]
    ngrams = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    presence_matrix = language.build_ngram_presence(texts, 3)
    assert (presence_matrix @ presence_matrix.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_predicts_language_of_held_out_documents(spark, medium_extracts):
    true_langs = dict(
        connect_duckdb(medium_extracts)
        .execute("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    result = queries.document_languages(spark, medium_extracts).collect()
    assert len(result) == len(true_langs)
    for row in result:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_learns_rare_language_and_handles_edge_case_rows(spark):
    langs = ["ka"] * 900 + ["ak"] * 90 + ["ру"] * 4
    train_rows = [
        (doc_id, generate_language_text(lang, 20, doc_id), lang)
        for doc_id, lang in enumerate(langs)
    ]
    train_rows += [
        (2000, None, "ka"),
        (2001, "123", "digits"),
        (2002, generate_language_text("ak", 20), None),
        train_rows[0],
    ]
    model = language.train(
        with_conflicting_columns(make_labelled_documents(spark, train_rows)),
        max_examples=200,
        n_landmarks=100,
    )
    assert model.languages == ("ak", "ka", "ру")

    test_rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, generate_language_text("ру", 5).upper()),
        (5, generate_language_text("ak", 200_000)),
    ]
    test_rows += [(None, generate_language_text("ka", 9))] * 2
    predictions_df = language.identify_languages(
        with_conflicting_columns(make_documents(spark, test_rows)), model
    )
    predictions_df = predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert to_multiset(predictions_df) == to_multiset(
        [*undetermined, (4, "ру", True), (5, "ak", True), *[(None, "ka", True)] * 2]
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(make_labelled_documents(spark, []))
    assert to_multiset(
        language.identify_languages(make_documents(spark, [(1, "words")]), model)
    ) == to_multiset([(1, "und", 0.0)])
    assert language.identify_languages(make_documents(spark, []), model).collect() == []


def test_train_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        language.train(
            make_labelled_documents(spark, [(i, "a", str(i)) for i in range(4)]),
            n_landmarks=3,
        )
