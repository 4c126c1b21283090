"""Tests for decontamination against the reference SQL, which compares every document n-gram with every benchmark n-gram."""

from __future__ import annotations

import random

from reelmart.llm.contamination import ContaminationDetector
from reelmart.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    run_reference_sql,
    generate_words,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_matches_reference_sql(spark, sample):
    actual = to_multiset(benchmark_overlap(spark, sample))
    assert actual == run_reference_sql(
        "benchmark_overlap", sample, "documents", "benchmark"
    )
    assert {row[-1] for row in actual} == {True, False}


def test_edge_cases_and_small_vocabulary_match_reference_sql(spark, tmp_path, any_size):
    rng = random.Random(4)

    def generate_small_vocab_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(word_count)
        )

    items = [
        (item_id, generate_small_vocab_text(length))
        for item_id, length in enumerate([5, 7, 8, 9, 10, 11, 12, 13, 14, 20, 30, 40])
    ]
    items += [
        (20, "É"),
        (21, "two words"),
        (21, "two words"),
        (100, "two words"),
        (None, "nameless"),
        (22, None),
        (23, "..."),
    ]
    docs = [
        (doc_id, generate_small_vocab_text(rng.randrange(120))) for doc_id in range(150)
    ] + [(None, text) for text in EDGE_CASE_TEXTS]
    docs += [
        (1, "Two-words"),
        (1, "Two-words"),
        (2, "two"),
        (3, "words nameless É"),
        (4, f"{generate_text(200_000, 1)} {items[11][1]}"),
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, items, ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert to_multiset(benchmark_overlap(spark, str(tmp_path))) == run_reference_sql(
        "benchmark_overlap", tmp_path, "documents", "benchmark"
    )


def test_drops_documents_at_five_percent_overlap_with_saturated_bitmap(spark):
    item = generate_text(13, "item")
    clean_rows = [
        (1, f"{generate_text(248, 1)} {item}"),
        (2, None),
        (None, "clean"),
        (3, "clean"),
        (3, "clean"),
    ]
    docs_df = table(
        spark, [*clean_rows, (3, f"{generate_text(247, 1)} {item}"), (None, item)]
    )
    assert to_multiset(
        ContaminationDetector(filter_bits=1).drop(
            docs_df, table(spark, [(1, item)], ITEMS_SCHEMA)
        )
    ) == to_multiset(table(spark, clean_rows))


def test_tolerance_matches_ngrams_with_one_substitution(spark):
    words = generate_words(13, "item")
    edit_positions = [[i] for i in range(13)] + [[0, 12], [5, 6]]
    docs = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in edit_positions
    ]
    report_df = ContaminationDetector(tolerance=1).report(
        table(spark, enumerate(docs)),
        table(spark, [(1, " ".join(words))], ITEMS_SCHEMA),
    )
    assert [row.n_hit for row in sorted(report_df.collect())] == [13] * 13 + [0, 0]


def test_empty_tables(spark):
    assert ContaminationDetector().report(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, 2, 0, [], False)]
    assert (
        ContaminationDetector()
        .report(table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA))
        .isEmpty()
    )
