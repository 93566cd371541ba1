"""Tests for the positive-unlabelled (PU) toxicity classifier, including held-out accuracy. All insults are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb
from varve.llm import queries, toxicity
from varve.sources.literal import create_literal_df

TOXIC_PHRASE = "grumblewart snagfoots grumblewarts"
ROWS = [
    (doc_id, f"{generate_text(60, doc_id)} {TOXIC_PHRASE if doc_id % 5 == 0 else ''}")
    for doc_id in range(400)
]


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def scores(df, model) -> list[float]:
    return [score for (score,) in df.select(model.score_column()).collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with half of the toxic texts labelled positive and the rest left unlabelled."""
    return toxicity.train(
        make_documents(spark, ROWS[::10]), make_documents(spark, ROWS), prior=0.2
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark, large_extracts):
    labels = dict(
        connect_duckdb(large_extracts)
        .execute("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    result = queries.toxicity_scores(spark, large_extracts).collect()
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    actual, predicted = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in result
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert (actual & predicted).sum() > 0.9 * max(actual.sum(), predicted.sum())


def test_held_out_labels_do_not_leak_into_scores(spark, small_extracts, tmp_path):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, small_extracts, name)
        flipped_label_expr = (
            "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
        )
        (
            df.selectExpr("doc_id", flipped_label_expr) if name == "labels" else df
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        queries.toxicity_scores(spark, small_extracts)
    )


def test_class_prior_recovers_unlabelled_positives():
    rng = np.random.default_rng(1)
    unlabelled = (np.arange(2000) % 5 == 0)[:, None] + rng.uniform(0, 0.05, (2000, 3))
    weights, bias = toxicity.minimise_risk(unlabelled[:200:5], unlabelled, prior=0.2)
    assert np.array_equal(unlabelled @ weights + bias > 0, np.arange(2000) % 5 == 0)


def test_drops_unlabelled_toxic_texts_and_preserves_edge_case_rows_and_columns(
    spark, model
):
    edge_cases = [
        (1001, None),
        (1002, ""),
        (1002, ""),
        (None, "no id"),
        (1003, generate_text(200_000, "long")),
    ]
    input_df = with_conflicting_columns(make_documents(spark, ROWS + edge_cases))
    assert to_multiset(toxicity.drop_toxic(input_df, model)) == to_multiset(
        input_df.filter("doc_id % 5 != 0 OR doc_id IS NULL")
    )


def test_toxic_passage_scores_equally_at_start_and_end_of_long_text(spark, model):
    clean_text = generate_text(50_000, "calm")
    toxic_text = f"{TOXIC_PHRASE} " * 500
    texts = [f"{toxic_text} {clean_text}", f"{clean_text} {toxic_text}", "", None]
    prefix_score, suffix_score, empty_score, null_score = scores(
        make_documents(spark, enumerate(texts)), model
    )
    assert prefix_score == suffix_score > toxicity.THRESHOLD > empty_score == null_score


def test_detects_short_toxic_passage_in_long_text(spark, model):
    (score,) = scores(
        make_documents(
            spark,
            [
                (
                    1,
                    f"{generate_text(50_000, 'calm')} {TOXIC_PHRASE} {TOXIC_PHRASE} {TOXIC_PHRASE}",
                )
            ],
        ),
        model,
    )
    assert score > toxicity.THRESHOLD


def test_trains_on_small_sample_with_null_and_duplicate_labels(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(0, 1), (5, 0), (201, None), (None, 1), (9999, 1)]
    model = toxicity.train_from_labels(
        make_documents(spark, [*ROWS, (500, None)]),
        make_labels(spark, labels),
        max_examples=150,
    )
    predictions = [
        score >= toxicity.THRESHOLD
        for score in scores(make_documents(spark, ROWS[300:]), model)
    ]
    assert predictions == [doc_id % 5 == 0 for doc_id, _ in ROWS[300:]]


def test_near_duplicate_positives_do_not_mask_other_toxic_texts(spark):
    near_duplicates = [
        (1000 + i, f"{generate_text(200, 'rant')} copy{i}") for i in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1000))
        for doc_id, _ in (ROWS + near_duplicates)[::2]
    ]
    input_df = make_documents(spark, ROWS + near_duplicates)
    filtered_df = toxicity.drop_toxic(
        input_df, toxicity.train_from_labels(input_df, make_labels(spark, labels))
    )
    assert to_multiset(filtered_df) == to_multiset(row for row in ROWS if row[0] % 5)


@pytest.mark.parametrize(
    ("rows", "known"), [([], []), (ROWS[:5], []), (ROWS[:5], [(1, 0)])]
)
def test_drops_nothing_without_positive_labels(spark, rows, known):
    input_df = make_documents(spark, rows)
    assert to_multiset(
        toxicity.drop_toxic(
            input_df, toxicity.train_from_labels(input_df, make_labels(spark, known))
        )
    ) == to_multiset(rows)


def test_model_trained_on_empty_texts_predicts_class_prior(spark):
    blank_df = make_documents(spark, [(1, None), (2, "")])
    assert scores(
        blank_df, toxicity.train(blank_df, blank_df, prior=0.1)
    ) == pytest.approx([0.1, 0.1], abs=0.01)
