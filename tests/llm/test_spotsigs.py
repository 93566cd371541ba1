"""Tests for SpotSigs signatures and pruned similarity search against a brute-force, set-based reference."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    generate_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import get_final_plan
from varve.llm.spotsigs import ANCHORS, SpotSigs
from varve.sources.literal import create_literal_df


def plain_signatures(text: str | None, length: int = 2, distance: int = 1) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    span = distance * length
    content_positions = [
        position for position, word in enumerate(words) if word not in ANCHORS
    ]
    signatures = [
        (
            words[position - 1],
            *(
                words[chain_position]
                for chain_position in content_positions[
                    i + distance - 1 : i + span : distance
                ]
            ),
        )
        for i, position in enumerate(content_positions)
        if position and words[position - 1] in ANCHORS
    ]
    return set(
        signatures if len(signatures) >= max(8, len(words) / 20) else signatures + words
    )


def reference_jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def generate_article_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        rng.choice(ANCHORS) if rng.random() < 0.4 else word
        for word in generate_words(count, seed)
    ]


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_similarity_matches_jaccard_of_reference_signatures(spark, length, distance):
    article_words = generate_article_words(300, 1)
    long_text = " ".join(generate_article_words(60_000, 2))
    texts = [None, "", "?!", "The", "the of", "Two words", "TWO, words.", "a cat"]
    texts += [
        " ".join(article_words),
        " ".join(article_words[:250]),
        " ".join(article_words[:60] + generate_words(400, "list")),
    ]
    pairs = [
        *itertools.product(texts, repeat=2),
        (long_text, long_text[:200_000]),
        ("a cat", "a cat"),
    ]
    pairs_df = create_literal_df(spark, pairs, "text string, other string")
    for row in (
        SpotSigs(chain_length=length, spot_distance=distance)
        .compare(pairs_df, it="other")
        .collect()
    ):
        left, right = (
            plain_signatures(text, length, distance) for text in (row.text, row.other)
        )
        assert len(row.fingerprint.split()) == len(left)
        assert (row.fingerprint == row.it_fingerprint) == (left == right)
        assert (row.near_it, row.it_is_near_copy) == (
            reference_jaccard(left, right),
            reference_jaccard(left, right) >= 0.8,
        )


def test_compare_ignores_navigation_boilerplate_and_preserves_columns(spark):
    article = f"{' '.join(generate_article_words(100, 1))} final words"
    page = f"Home | News | Login {article} Imprint"
    input_df = with_conflicting_columns(
        create_literal_df(spark, [(article, page)], "text string, page string")
    )
    result_df = SpotSigs().compare(input_df, page="page")
    assert result_df.select(
        "near_page", F.expr("fingerprint = page_fingerprint")
    ).first() == (1, True)
    assert result_df.select("own", "row").first() == ("mine", "mine")
    assert not re.findall("Python|Arrow|Pandas|Exchange", get_final_plan(result_df))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_links_yield_same_connected_components_as_brute_force(spark, threshold):
    rng = random.Random(1)
    texts = [None, "", "short", "short"]
    for cluster in range(8):
        words = generate_article_words(40 + 30 * cluster, cluster)
        for step in range(12):
            words = [
                word for word in words if rng.random() > 0.01 * (cluster + 1)
            ] + generate_article_words(cluster, (cluster, step))
            texts.append(" ".join(words))
    rng.shuffle(texts)
    signatures = dict(enumerate(map(plain_signatures, texts)))
    similar_pairs = {
        (b, a)
        for a, b in itertools.combinations(signatures, 2)
        if reference_jaccard(signatures[a], signatures[b]) >= threshold
    }

    input_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    )
    links = {
        tuple(row) for row in SpotSigs(threshold=threshold).links(input_df).collect()
    }
    assert links <= similar_pairs
    assert reference_connected_components(
        signatures, links
    ) == reference_connected_components(signatures, similar_pairs)


def test_near_duplicate_cluster_does_not_expand_to_all_pairs(spark):
    article = " ".join(generate_article_words(400, 1))
    near_duplicates_df = make_documents(
        spark, [(doc_id, f"{article} the copy number{doc_id}") for doc_id in range(300)]
    )
    assert SpotSigs().links(near_duplicates_df).count() == 299


def test_empty_input_returns_no_rows(spark):
    assert (
        SpotSigs().compare(make_documents(spark, [])).collect()
        == SpotSigs().links(make_documents(spark, [])).collect()
        == []
    )
