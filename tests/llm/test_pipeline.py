"""End-to-end tests checking that each pipeline stage removes only the text it targets. All texts are synthetic."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from varve.llm.tokens import get_tokenizer_path
from varve.sources.literal import create_literal_df

QUESTION = generate_text(30, "question")
PASSAGE = generate_text(70, "passage")
CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(100)} | {
    100: f"{PASSAGE} {generate_text(90, 100)}",
    101: None,
}
CLEAN_DOCS[102] = generate_text(40_000, "long")
TOXIC_DOCS = {
    doc_id: f"{generate_text(80, doc_id)} grumblewart snagfoot grumblewarts"
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[1].replace(" ", "\n"), 302: ""}
SHARED_PASSAGE_DOCS = {400: f"{generate_text(90, 400)} {PASSAGE}"}
CONTAMINATED_DOCS = {500: f"{generate_text(90, 500)} {QUESTION}"}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        label_rows = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows[::2]]
        tables = {
            "documents": with_conflicting_columns(
                make_documents(spark, rows)
            ).withColumn("n_chars", F.length("text").cast("bigint")),
            "labels": create_literal_df(spark, label_rows, "doc_id bigint, toxic int"),
            "benchmark": create_literal_df(
                spark, [(1, QUESTION)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_stages_drop_expected_documents_and_tokens_decode_to_remaining_text(
    spark, corpus
):
    all_docs = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    corpus_dir = corpus([*all_docs.items(), (2, CLEAN_DOCS[2]), (None, "no id")])
    docs, expected_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {
        None,
        *all_docs,
    }
    input_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, [None, *DUPLICATE_DOCS], [], CONTAMINATED_DOCS, []],
        strict=True,
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs, expected_ids = spark.read.parquet(
            f"{corpus_dir}/{name}"
        ), expected_ids.difference(dropped_ids)
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == expected_ids, name

    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for piece in docs.orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    }
    assert decoded_texts == CLEAN_DOCS | {101: "", 400: f"{generate_text(90, 400)} "}


def test_run_retains_only_latest_intermediate_result(spark, corpus, monkeypatch):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs, corpus_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", spy_stage)] * 4)
    assert corpus_pipeline.run(spark, corpus([(1, PASSAGE)])).count() == 1
    assert exists_by_stage[-1] == [True, False, False, True]


def test_empty_corpus_writes_no_sequences(spark, corpus, tmp_path):
    corpus_pipeline.main([corpus([]), f"{tmp_path}/sequences"])
    output_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (output_df.columns, output_df.count()) == (
        ["sequence_id", "input_ids", "lengths"],
        0,
    )
