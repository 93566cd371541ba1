"""Test license matching against dense TF-IDF, and license inheritance in a small directory tree. All files are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb
from varve.llm.license_texts import ALL_RIGHTS_RESERVED, STANDARD_TEXTS, UNKNOWN_LICENSE
from varve.llm.licenses import scan_licenses, detect_declared_licenses
from varve.llm.queries import read_table
from varve.sources.literal import create_literal_df


def files(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "doc_id bigint, path string, text string"
    )


def test_cosine_similarity_matches_dense_tfidf(spark):
    templates = [
        ("first", "free to use and free to share"),
        ("second", "no use without leave"),
    ]
    texts = [
        "free to use",
        "use without any leave whatever",
        "free free share",
        "to and to",
        "nothing of the kind",
    ]
    doc_frequency = Counter(word for text in texts for word in set(text.split()))

    def vectorize(text: str) -> dict[str, float]:
        idf = {
            word: 1 + math.log((1 + len(texts)) / (1 + doc_frequency[word]))
            for word in text.split()
        }
        weights = {
            word: (1 + math.log(count)) * idf[word]
            for word, count in Counter(text.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def cosine_similarity(a: str, b: str) -> float:
        return sum(
            weight * vectorize(b).get(word, 0) for word, weight in vectorize(a).items()
        )

    for row in detect_declared_licenses(
        files(spark, [(None, text) for text in texts]), templates, 0.1
    ).collect():
        best_score, name = max(
            (cosine_similarity(texts[row.doc_id], template), name)
            for name, template in templates
        )
        assert (row.license, row.cosine) == (
            (name, pytest.approx(best_score, abs=1e-5)) if best_score else (None, None)
        )


def test_detects_every_standard_header_in_a_comment(spark):
    def make_source_file(header: str) -> str:
        comment = textwrap.fill(
            " ".join(header.split()), 70, initial_indent=" * ", subsequent_indent=" * "
        )
        return f"/* Copyright (c) 2031 Madeup Works. All rights reserved.\n *\n{comment}\n */\n{generate_text(300, header)}"

    declared_df = detect_declared_licenses(
        files(
            spark,
            [
                (name, make_source_file(header))
                for name, header in STANDARD_TEXTS.items()
            ],
        )
    )
    assert {row.path: row.license for row in declared_df.collect()} == {
        name: name for name in STANDARD_TEXTS
    }


def test_detects_sample_corpus_notices_without_false_positives(spark, medium_extracts):
    license_by_keyword = {
        "GNU": "GPL-3.0",
        "MIT Li": "MIT",
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights res": ALL_RIGHTS_RESERVED,
    }
    texts = (
        connect_duckdb(medium_extracts)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = {
        doc_id: license_by_keyword[match[0]]
        for doc_id, text in texts
        if (match := re.search("|".join(license_by_keyword), text))
    }
    declared_df = detect_declared_licenses(
        read_table(spark, medium_extracts, "documents").selectExpr(
            "*", "source AS path"
        )
    )
    assert (
        expected
        and dict(declared_df.dropna().select("doc_id", "license").collect()) == expected
    )


def test_files_inherit_from_nearest_license_file(spark):
    tree = [
        ("a/LICENSE", STANDARD_TEXTS["MIT"], "MIT", "a/LICENSE"),
        ("a/COPYING", "See elsewhere", UNKNOWN_LICENSE, "a/COPYING"),
        ("a/top.py", None, "MIT", "a/LICENSE"),
        ("a/top.py", None, "MIT", "a/LICENSE"),
        ("/a//b/c/license.py", "", "MIT", "a/LICENSE"),
        (
            "a/b/own.py",
            f"{generate_text(200_000, 1)}\n# SPDX-License-Identifier: GPL-2.0",
            "GPL-2.0",
            "a/b/own.py",
        ),
        ("a/vendor/licence.txt", STANDARD_TEXTS["ISC"], "ISC", "a/vendor/licence.txt"),
        ("a/vendor/x/y.c", "int y;", "ISC", "a/vendor/licence.txt"),
        ("a/vendored/y.c", "int y;", "MIT", "a/LICENSE"),
        ("a/secret/LICENSE", None, UNKNOWN_LICENSE, "a/secret/LICENSE"),
        ("a/secret/z.c", "int z;", UNKNOWN_LICENSE, "a/secret/LICENSE"),
        ("tie/LICENSE-A", STANDARD_TEXTS["MIT"], "MIT", "tie/LICENSE-A"),
        ("tie/LICENSE-B", STANDARD_TEXTS["ISC"], "ISC", "tie/LICENSE-B"),
        ("tie/either.c", "int e;", "MIT", "tie/LICENSE-A"),
        ("ab/none.c", "int n;", None, None),
        (None, "Released under the MIT License.", "MIT", None),
        (None, "int n;", None, None),
    ]
    licenses_df = scan_licenses(
        with_conflicting_columns(files(spark, [row[:2] for row in tree]))
    )
    expected = [
        (path, name, evidence_path, evidence_path not in (None, path))
        for path, _, name, evidence_path in tree
    ]
    assert to_multiset(
        licenses_df.select("path", "license", "evidence_path", "inherited")
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [("empty", "")]])
def test_handles_corpus_without_words(spark, rows):
    assert [row.license for row in scan_licenses(files(spark, rows)).collect()] == [
        None
    ] * len(rows)
