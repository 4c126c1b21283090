"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from reelmart.llm.near_duplicates import NearDuplicateDetector
from reelmart.llm.shingles import ShingleSets
from tests.llm.support import (
    to_multiset,
    generate_words,
    split_ascii_words,
    generate_text,
    table,
)


def weights(text: str) -> dict[tuple, float]:
    words = split_ascii_words(text)
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def apply_random_edits(
    words: list[str], edit_count: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), edit_count))
    return [
        f"edit{rng.random()}".replace(".", "") if i in positions else word
        for i, word in enumerate(words)
    ]


def generate_weighted_texts() -> list[str]:
    rng = random.Random(1)
    lines = [generate_text(12, seed) for seed in range(6)]
    return [" ".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(12)] + [
        "Two words",
        "two, words!",
        "other",
    ]


def test_exact_similarity_and_upper_bound():
    texts = generate_weighted_texts()
    shingles = ShingleSets.of(pa.array(texts), 5)
    bounds = shingles.similarity_bounds()
    for a, b in combinations(range(len(texts)), 2):
        assert shingles.similarity(a, b) == pytest.approx(
            similarity(weights(texts[a]), weights(texts[b]))
        )
        assert bounds[a, b] >= shingles.similarity(a, b) - 1e-11


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = generate_weighted_texts()
    shingles = ShingleSets.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            shingles.similarity(a, b), abs=0.03
        )
    assert (
        ShingleSets.of(pa.array([generate_text(50_000, 1), texts[3]]), 5).signatures(
            4096
        )[1]
        == signatures[3]
    ).all()


def test_prefix_filter_separates_texts_sharing_only_boilerplate():
    boilerplate = generate_text(140, "boilerplate")
    texts = [
        f"{boilerplate} {generate_text(60, 0)}",
        f"{boilerplate} {generate_text(60, 1)}",
        f"{boilerplate} {generate_text(60, 2)}",
        f"x {boilerplate} {generate_text(60, 2)} y",
        boilerplate,
    ]
    shingles = ShingleSets.of(pa.array(texts), 5)
    (
        (unrelated_prefix, _),
        (prefix, is_incomplete),
        (duplicate_prefix, _),
        boilerplate_result,
    ) = (shingles.prefix(i, 0, 0.8) for i in (1, 2, 3, 4))
    assert len(prefix) == 40 and not is_incomplete
    assert set(prefix) & set(duplicate_prefix) and not set(prefix) & set(
        unrelated_prefix
    )
    assert not len(boilerplate_result[0]) and boilerplate_result[1]


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(block_texts=8),
        NearDuplicateDetector(crowd_texts=0),
    ],
)
def test_clusters_match_brute_force_comparison(spark, search, request):
    if search.block_texts == 8:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(2)
    base_words = generate_words(100, "base")
    variants = [base_words, base_words] + [
        apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(50)
    ]
    # Near-duplicates of outlier variants match no hub document, and the ends of the edit chain match only transitively.
    near_duplicates = [apply_random_edits(words, 1, rng) for words in variants[:30]]
    chain = [generate_words(100, "chain")]
    while len(chain) < 30:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boilerplate_texts = [
        f"{generate_text(75, 'boilerplate')} {generate_text(25, i // 2)} {i}"
        for i in range(40)
    ]
    texts = [
        " ".join(words) for words in variants + near_duplicates + chain
    ] + boilerplate_texts
    expected, shingle_weights = list(range(len(texts))), [
        weights(text) for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        if similarity(shingle_weights[a], shingle_weights[b]) >= 0.8 - 1e-12:
            min_id, max_id = sorted((expected[a], expected[b]))
            expected = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in expected
            ]
    assert 30 < len(set(expected)) < 90
    clusters_df = search.classes(table(spark, enumerate(texts)))
    assert sorted(clusters_df.collect()) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_edge_cases_and_similarity_threshold(spark):
    long_text = generate_text(200_000, 1)
    words = generate_words(14, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "!!!"),
        (5, "same"),
        (5, "same"),
        (None, "Same!"),
        (None, "alone"),
        (5, "other"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + " more"),
        (8, " ".join(words)),
        (9, " ".join(words[:12])),
        (10, " ".join(words[3:])),
    ]
    expected_clusters = [
        (1, 2),
        (1, 2),
        (3, 1),
        (4, 1),
        (5, 3),
        (5, 3),
        (5, 3),
        (None, 1),
        (5, 1),
        (6, 2),
        (6, 2),
        (8, 2),
        (8, 2),
        (10, 1),
    ]
    docs_df = table(spark, rows)
    assert to_multiset(NearDuplicateDetector().classes(docs_df)) == to_multiset(
        (row[0], *cluster) for row, cluster in zip(rows, expected_clusters, strict=True)
    )
    assert to_multiset(NearDuplicateDetector().drop(docs_df)) == to_multiset(
        table(spark, [rows[i] for i in (0, 2, 3, 4, 7, 8, 9, 11, 13)])
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(table(spark, [])).isEmpty()
