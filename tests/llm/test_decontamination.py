"""Test index-based benchmark matching against a brute-force scan."""

import hashlib
import random
import re
from pathlib import Path

import pytest

from tests.llm.corpus import (
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb, get_final_plan
from varve.llm import decontamination, queries
from varve.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_phrase_matches,
    build_inverted_index,
)
from varve.sources.literal import create_literal_df
from varve.storage import SHUFFLE_CLEANUP_SETTING

BENCHMARK_WORDS = generate_words(20, "item")


def make_benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(docs, items) -> list[tuple]:
    items_by_window = {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            items_by_window.setdefault(words[start : start + 13], set()).add(item_id)
    lengths = set(map(len, items_by_window))
    result = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in items_by_window
        ]
        n_matched_words = len({position for span in spans for position in range(*span)})
        item_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in items_by_window[words[start:end]]
            }
        )
        result.append(
            (
                doc_id,
                len(words),
                n_matched_words,
                tuple(item_ids),
                n_matched_words > 0 and 20 * n_matched_words >= len(words),
            )
        )
    return result


def test_sample_corpus_matches_reference(spark, medium_extracts):
    conn = connect_duckdb(medium_extracts)
    tables = (
        conn.execute(f"SELECT #1, text FROM {name}").fetchall()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in reference_contamination(*tables)
    ]
    result = queries.benchmark_contamination(spark, medium_extracts)
    assert to_multiset(result.drop("n_near_items")) == to_multiset(expected)
    assert any(row[-1] for row in expected)
    assert not re.findall("Python|Arrow|Pandas", get_final_plan(result))


@pytest.mark.parametrize("broadcast_words", [0, decontamination.BROADCAST_WORDS])
def test_edge_case_documents_and_items_match_reference(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", broadcast_words)
    window = " ".join(BENCHMARK_WORDS[3:16])
    items = [
        (10, " ".join(BENCHMARK_WORDS)),
        (9, window),
        (9, window),
        (2, "Élan vital"),
        (3, "ha " * 14),
    ]
    items += [(4, None), (5, "?!"), (6, "ΟΔΟΣ")]
    texts = [
        None,
        "",
        "...",
        "ÉLAN, Vital",
        "élan vital",
        "ha " * 40,
        " ".join(BENCHMARK_WORDS[:12]),
        "_".join(BENCHMARK_WORDS),
        "ΟΔΟΣ.a",
    ]
    texts += [
        f"{generate_text(247, 1)} {window}",
        f"{generate_text(248, 2)} {window}",
        f"{generate_text(100_000, 3)} {window} {window}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (7, "the same id with another text")]
    result = measure_contamination(
        with_conflicting_columns(make_documents(spark, rows)),
        with_conflicting_columns(make_benchmark(spark, items)),
    ).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in result]
    assert to_multiset(actual) == to_multiset(reference_contamination(rows, items))


def test_finds_all_matches_with_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(rng.choices("ab", k=300))) for doc_id in range(20)]
    items = [
        (n_words, " ".join(rng.choices("ab", k=n_words))) for n_words in range(7, 30)
    ]
    result = measure_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), slop=1
    ).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in result]
    assert to_multiset(actual) == to_multiset(reference_contamination(rows, items))


def test_proximity_search_matches_shifted_words_using_persisted_index(spark, tmp_path):
    window = BENCHMARK_WORDS[:13]
    head, tail = window[:6], window[6:]
    texts = [
        window,
        [*head, "um", *tail],
        [*head, *"abc", *tail],
        [*window[:11], window[12], window[11]],
    ]
    docs = make_documents(
        spark,
        [(doc_id, " ".join(["start", *words])) for doc_id, words in enumerate(texts)],
    )
    build_inverted_index(docs).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    matches_df = find_phrase_matches(
        docs, make_benchmark(spark, [(5, " ".join(window))]), slop=2, index=index_df
    )
    assert to_multiset(matches_df) == to_multiset(
        [(0, 5, 1, 13, True), (1, 5, 1, 13, False), (3, 5, 1, 13, False)]
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    item = " ".join(BENCHMARK_WORDS)
    rows = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, f"{item} {generate_text(381, 4)}"),
        (None, "x"),
        (5, "x"),
        (5, "x"),
    ]
    input_df = with_conflicting_columns(make_documents(spark, rows))
    clean_df = drop_contaminated(input_df, make_benchmark(spark, [(1, item)]))
    assert clean_df.columns == input_df.columns
    assert to_multiset(clean_df) == to_multiset(
        input_df.where("doc_id IS DISTINCT FROM 1")
    )


def test_texts_without_candidate_matches_are_not_shuffled(spark, configure):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, SHUFFLE_CLEANUP_SETTING: "false"}
    )
    item = (-1, " ".join(BENCHMARK_WORDS))
    clean_rows = [(i or None, generate_text(1000, i)) for i in range(100)]
    clean_df = drop_contaminated(
        make_documents(spark, [item, *clean_rows]), make_benchmark(spark, [item])
    )
    files_before = list_shuffle_files()
    assert to_multiset(clean_df) == to_multiset(clean_rows)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < sum(len(text) for _, text in clean_rows) / 10
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert measure_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).first() == (1, 2, 0, [], [], False)
