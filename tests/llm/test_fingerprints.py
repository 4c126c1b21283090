"""Tests that piecewise fingerprint similarity reflects the size of the edits between texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmart.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table


def compute_similarities(spark, pairs):
    df = table(spark, pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    scores = df.select(
        fingerprint_similarity(df.a, df.b), fingerprint_similarity(df.b, df.a)
    ).collect()
    assert all(score_ab == score_ba for score_ab, score_ba in scores)
    return [score_ab for score_ab, _ in scores]


def test_fingerprint_covers_full_text_and_ignores_row_order(spark):
    long_text = generate_text(300_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 2),
        long_text,
        long_text + "!",
        "a" * 100_000,
        "ab" * 50_000,
    ]
    fingerprints, reversed_fingerprints = (
        [
            value
            for (value,) in table(spark, enumerate(batch))
            .select(fingerprint("text"))
            .collect()
        ]
        for batch in (texts, texts[::-1])
    )
    assert fingerprints == reversed_fingerprints[::-1]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )
    assert max(map(len, fingerprints)) < 420
    assert table(spark, []).select(fingerprint("text")).isEmpty()


def test_similarity_decreases_with_edit_size(spark):
    first_half, second_half, other_text = (generate_text(400, seed) for seed in "abc")
    text = first_half + second_half
    identical, shifted, half_replaced, unrelated = compute_similarities(
        spark,
        [
            (text, variant)
            for variant in (
                text,
                f"new {text}",
                first_half + other_text,
                other_text * 2,
            )
        ],
    )
    assert (
        identical == 1 > shifted > 0.9
        and 0.3 < half_replaced < 0.7
        and unrelated < 0.15
    )


def test_half_length_texts_share_a_block_size(spark):
    texts = [generate_text(count, count) for count in range(40, 1500, 29)]
    assert (
        min(
            compute_similarities(
                spark, [(text, text[: len(text) // 2]) for text in texts]
            )
        )
        > 0.25
    )


def test_incompatible_null_and_malformed_fingerprints_have_zero_similarity(spark):
    text = generate_text(5000, 1)
    assert compute_similarities(
        spark, [(text, text[:500]), (None, ""), ("a", "b"), ("", "a")]
    ) == [0, 1, 0, 0]
    invalid_df = table(
        spark,
        [(None, "2:A:A:A:0"), ("junk", "junk"), ("0:", "-4:A"), (None, None)],
        "a string, b string",
    )
    assert {
        value
        for (value,) in invalid_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    } == {0}
