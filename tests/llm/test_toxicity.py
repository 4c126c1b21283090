"""Tests for the toxicity classifier, including held-out accuracy. The insults are synthetic."""

from __future__ import annotations

import pytest

from reelmart.llm.queries import toxicity_scores
from reelmart.llm.tables import read_table
from reelmart.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, generate_text(60, doc_id) + " blorfhead" * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    edge_case_docs = [(None, "x"), (300, None), docs[0], (301, "y")]
    edge_case_labels = [(None, 1), (300, 0), (0, 0), (301, None), (999, 1)]
    return train_toxicity(
        table(spark, docs + edge_case_docs),
        table(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def scores(spark, model, texts):
    return [
        score
        for (score,) in table(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_sample):
    predictions_df = (
        toxicity_scores(spark, large_sample)
        .filter("held_out")
        .join(read_table(spark, large_sample, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(predictions_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_detects_unseen_misspellings_via_shared_ngrams(spark, model):
    insults = ["blorfhead", "BLORFHEADS", "bblorfhead", "blorfheadd"]
    clean_score, *toxic_scores = scores(
        spark, model, [f"{generate_text(60, 'new')} {word}" for word in ["", *insults]]
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = generate_text(200_000, "long")
    clean_score, toxic_score = scores(spark, model, [text, text + " blorfhead" * 4000])
    assert clean_score < 0.5 < toxic_score


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "same"), (1, "same")]
    assert to_multiset(
        drop_toxic(table(spark, [*clean_rows, (2, "you blorfhead")]), model)
    ) == to_multiset(table(spark, clean_rows))
    assert drop_toxic(table(spark, []), model).isEmpty()


def test_model_without_labels_scores_texts_as_non_toxic(spark):
    untrained_model = train_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert scores(spark, untrained_model, ["anything", None]) == pytest.approx(
        [0.1, 0.1]
    )
