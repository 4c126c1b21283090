"""Tests for language model scoring: exact counts, normalisation, and improvement over the baseline on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelmart.llm.language_model import train_language_model
from reelmart.llm.log_bilinear import LogBilinearModel
from reelmart.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table


def tokenize_text(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def test_noise_contrastive_estimation_learns_normalised_model():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 6, (60_000, 2))
    trigrams = np.column_stack([contexts, (contexts[:, 0] + 1) % 6])
    network = LogBilinearModel.untrained(np.bincount(trigrams[:, 2]), 8)
    network.learn(trigrams, rng)
    all_trigrams = np.array(list(product(range(6), repeat=3)))
    probabilities = np.exp(
        network.scores(all_trigrams).reshape(6, 6, 6)
        - network.log_normalisers()[:, :, None]
    )
    assert probabilities.sum(axis=2) == pytest.approx(1, abs=1e-4)
    assert probabilities[tuple(trigrams.T)].min() > 0.9


def test_counts_and_base_scores_are_exact(spark, any_size):
    training_texts = [
        *EDGE_CASE_TEXTS,
        "The cat, the CAT",
        "the cat",
        "the cat",
        "x" * 500,
        generate_text(50, 1),
    ]
    texts = [*training_texts, "unseen cat", "the " * 600_000 + generate_text(50, 1)]
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    model = train_language_model(
        table(spark, enumerate(training_texts)),
        own_symbols=2,
        classes=3,
        broadcast_words=4,
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    rows = model.score(
        table(spark, [*enumerate(texts), (0, None), (None, None)])
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        token_frequencies = [
            counts[token] for token in tokenize_text(texts[row.doc_id or 0])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_frequencies),
            sum(count > 0 for count in token_frequencies),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_frequencies
            )
        )
        assert -math.inf < row.score < 0


def test_untrained_single_class_network_matches_unigram_model(spark):
    docs_df = table(spark, enumerate(["a b a c", "a d b", "e"]))
    model = train_language_model(docs_df, own_symbols=2, classes=1, rounds=0)
    model.network.parameters[:] = 0
    for row in model.score(docs_df.union(table(spark, [(9, "unseen a")]))).collect():
        assert row.score == pytest.approx(row.base_score, abs=1e-4)


def test_outperforms_unigram_model_on_held_out_documents(spark, sample):
    rows = language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline) > 0


def test_empty_tables(spark):
    model = train_language_model(table(spark, []), classes=4)
    assert model.score(table(spark, [(1, "a b")])).first()[:4] == (1, 3, 0, 0.0)
    assert model.score(table(spark, [])).isEmpty()
