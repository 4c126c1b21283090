"""Tests for language identification: the suffix automaton against substring search, and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.language import SuffixAutomaton, train_language_identifier
from reelmart.llm.queries import document_languages
from reelmart.llm.tables import read_table
from tests.llm.support import to_multiset, generate_words, table

ALPHABETS = {"aa": "aeklmn", "bb": "aoprst", "cc": "жаблиц"}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(lang: str, count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed, ALPHABETS[lang]))


def identify(spark, identifier, texts):
    return [
        prediction
        for (prediction,) in table(spark, enumerate(texts))
        .select(identifier.identify("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_language_text(lang, 40, seed))
        for lang in ALPHABETS
        for seed in range(60 if lang == "aa" else 10)
    ]
    return train_language_identifier(
        table(
            spark,
            [*rows, *rows[:5], (None, "xyz"), ("dd", None), ("dd", "12")],
            LABELLED_SCHEMA,
        )
    )


@given(st.text("abc", max_size=40), st.text("abcd", min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_phrase_count_matches_greedy_longest_match_parsing(training_text, text):
    expected, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in training_text
        )
        expected, remaining = expected + 1, remaining[max(match_length, 1) :]
    assert SuffixAutomaton.of(training_text.encode()).phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    ) == [expected]


def test_accuracy_on_held_out_documents(spark, sample):
    predictions_df = (
        document_languages(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    outcomes = to_multiset(
        predictions_df.selectExpr("lang = lang_pred AND score BETWEEN 0 AND 1")
    )
    assert outcomes[True,] >= 0.98 * outcomes.total() > 0


def test_prediction_uses_full_text(spark, identifier):
    texts = [generate_language_text(lang, 12, "new").upper() for lang in ALPHABETS] + [
        generate_language_text("aa", 5000, 1) + generate_language_text("bb", 400_000, 2)
    ]
    assert [
        prediction.lang_pred for prediction in identify(spark, identifier, texts)
    ] == [*ALPHABETS, "bb"]


def test_texts_without_letters_are_undetermined(spark, identifier):
    *no_letter_predictions, unseen_script_prediction = identify(
        spark, identifier, [None, "", " 12 ... €", "\0", "語"]
    )
    assert set(no_letter_predictions) == {("und", 0.0, None)}
    assert (
        list(identifier.automata) == list(ALPHABETS)
        and unseen_script_prediction.lang_pred in ALPHABETS
    )


def test_breaks_ties_by_language_code(spark):
    tied_identifier = train_language_identifier(
        table(spark, [("zz", "same words"), ("yy", "same words")], LABELLED_SCHEMA)
    )
    assert identify(spark, tied_identifier, ["words"])[0][:2] == ("yy", 0.5)


def test_handles_no_labels_and_rejects_too_many_languages(spark):
    assert identify(
        spark, train_language_identifier(table(spark, [], LABELLED_SCHEMA)), ["word"]
    ) == [("und", 0.0, None)]
    with pytest.raises(ValueError, match="more than 1 "):
        train_language_identifier(
            table(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA), max_languages=1
        )
