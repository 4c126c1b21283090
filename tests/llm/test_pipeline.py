"""End-to-end tests that the tokenized output reflects every pipeline stage. The corpus and its toxic term are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from reelmart.llm.queries import load_piece_model
from reelmart.llm.steps import StepMaterializer
from reelmart.llm.tables import read_table
from tests.llm.support import generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(60, "passage")
ITEM = generate_text(20, "item")
TEXTS = {
    **{
        doc_id: generate_text(60, doc_id) + " blorfhead" * (doc_id % 4 == 0)
        for doc_id in range(100)
    },
    100: generate_text(60, 1) + " more",
    101: f"{generate_text(100, 101)} {PASSAGE}",
    102: f"{PASSAGE} {generate_text(100, 102)}",
    103: f"{generate_text(100, 103)} {ITEM}",
    104: None,
    105: "",
    106: generate_text(30_000, 106),
    None: "nameless",
}
EXPECTED_DROPPED_IDS = [set(range(0, 100, 4)), {100, 105}, set(), {103}]


def write_corpus(spark, corpus_dir, texts):
    tables = {
        "documents": table(
            spark,
            [
                (doc_id, text, None, "web", text and len(text) or None)
                for doc_id, text in texts
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": table(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)],
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (2, TEXTS[2])]
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs_df, remaining_ids = read_table(spark, corpus, "documents"), set(TEXTS)
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, EXPECTED_DROPPED_IDS):
        docs_df, remaining_ids = (
            StepMaterializer(spark).keep(stage(spark, docs_df, corpus)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    assert (
        docs_df.count() == len(remaining_ids)
        and docs_df.filter("n_chars <> length(text)").isEmpty()
    )


def test_tokens_decode_to_retained_text(spark, corpus):
    expected = {
        doc_id: TEXTS[doc_id] for doc_id in set(TEXTS).difference(*EXPECTED_DROPPED_IDS)
    } | {102: f" {generate_text(100, 102)}"}
    rows = corpus_pipeline.run(spark, corpus).collect()
    decode = load_piece_model().normalizer.decode
    assert {row.doc_id: row.ids and decode(row.ids) for row in rows} == expected
    assert len(rows) == len(expected) and all(row.round_trip for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
