"""Tests for chunking and for substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from reelmart.llm.chunks import GEAR_TABLE, GEAR_SHIFT, Chunks, gear_hashes
from reelmart.llm.queries import repeated_passages
from reelmart.llm.substrings import SubstringDeduplicator
from reelmart.llm.tables import read_table
from reelmart.llm.words import WHITE_SPACE, WordBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_words,
    generate_text,
    table,
)


def split_into_words(*texts: str) -> WordBatch:
    return WordBatch.of(pa.array(texts), WHITE_SPACE, lower=False)


def find_duplicate_word_positions(texts: list[str]) -> list[set[int]]:
    """For each text, return the word positions covered by a 50-word window that occurs in an earlier text."""
    first_seen, duplicate_positions = {}, []
    for doc_id, words in enumerate(text.split() for text in texts):
        starts = [
            i
            for i in range(len(words) - 49)
            if first_seen.setdefault(hash(tuple(words[i : i + 50])), doc_id) < doc_id
        ]
        duplicate_positions.append(
            {start + offset for start in starts for offset in range(50)}
        )
    return duplicate_positions


def assert_exact_substring_removal(spark, texts: list[str]) -> None:
    actual = sorted(
        SubstringDeduplicator().find(table(spark, enumerate(texts))).collect()
    )
    for row, text, positions in zip(
        actual, texts, find_duplicate_word_positions(texts), strict=True
    ):
        assert row.text.split() == [
            word for i, word in enumerate(text.split()) if i not in positions
        ]
        assert row.removed_words == len(positions)
        assert row.text == "".join(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in row.removed_spans)
        )


def test_gear_hashes_match_bytewise_rolling_hash():
    texts = [generate_text(30, 1), "", "a b", generate_text(9, 2)]
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in text.encode().split():
            for byte in word:
                rolling_hash = (
                    (rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])
                ) % 2**32
            expected.append(rolling_hash)
    assert gear_hashes(split_into_words(*texts)).tolist() == expected


def test_chunks_are_bounded_and_stable_under_insertions():
    first = generate_text(1000, 1)
    second = generate_text(1000, 2)
    before, after = (
        Chunks.of(split_into_words(text), 8, 16)
        for text in (f"{first} {second}", f"x {first} y z {second}")
    )
    assert set(before.ends - before.starts) == set(range(8, 17))
    assert len(set(before.digests) - set(after.digests)) <= 8 < len(before.digests) / 20


def test_removes_injected_passages_at_exact_word_boundaries(spark, any_size):
    rng = random.Random(3)
    passages = [
        generate_words(length, f"passage{length}")
        for length in (12, 30, 49, 50, 51, 52, 55, 60, 80, 300)
    ]
    texts = []
    for doc_id in range(120):
        parts = [generate_words(rng.randrange(30), (doc_id, "start"))]
        for passage in rng.sample(passages, 2):
            parts += [
                passage,
                [
                    f"own{doc_id}",
                    *generate_words(rng.randrange(30), (doc_id, len(parts))),
                ],
            ]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(sum(parts[: rng.choice([4, 5])], []))
        )
    assert_exact_substring_removal(spark, texts)


def test_earlier_partial_matches_do_not_mask_duplicate_passage(spark):
    texts = []
    for seed in range(10):
        quoted = generate_words(60, (seed, "quoted"))
        recurring = generate_words(55, (seed, "recurring"))
        texts += [
            quoted[:45],
            quoted[15:],
            quoted,
            quoted,
            [*recurring[3:52], "own", *recurring],
            recurring,
        ]
    assert_exact_substring_removal(spark, [" ".join(words) for words in texts])


def test_deduplicates_edited_reordered_and_repetitive_texts(spark):
    rng = random.Random(5)
    texts = [
        generate_words(300, "original"),
        [word * 9 for word in generate_words(90, "long")],
        list("abcdefg") * 30,
    ]
    texts.append(rng.choices("ab", k=300))
    for i in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start, end = sorted(rng.sample(range(len(words)), 2))
            words[end:end] = rng.choice(
                [[f"own{i}"], words[start : start + 40], rng.choice(texts)[:30]]
            )
        rotation = rng.choice([0, rng.randrange(len(words))])
        texts.append(words[rotation:] + words[:rotation])
    rng.shuffle(texts)
    assert_exact_substring_removal(spark, [" ".join(words) for words in texts])


def test_removed_word_counts_match_brute_force_on_sample(spark, sample):
    texts = [
        text
        for _, text in sorted(
            read_table(spark, sample, "documents").select("doc_id", "text").collect()
        )
    ]
    expected = [len(positions) for positions in find_duplicate_word_positions(texts)]
    actual = [
        row.removed_words for row in sorted(repeated_passages(spark, sample).collect())
    ]
    assert actual == expected and any(expected)


def test_handles_edge_case_rows(spark):
    passage = generate_text(70, 1)
    long_text = generate_text(200_000, 2)
    unchanged_rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (None, passage),
        (2, long_text),
        (2, long_text),
        (3, f"{generate_text(60, 3)} " * 3),
        (4, "ha " * 90),
    ]
    trimmed_by_row = {
        (5, f"é {passage} ü"): "é  ü",
        (6, f"{long_text} end"): " end",
        (7, "ha " * 60 + "ho"): " ho",
    }
    docs_df = table(
        spark, [*unchanged_rows, *trimmed_by_row, *trimmed_by_row, (8, f" {passage}\n")]
    )
    expected = unchanged_rows + 2 * [
        (doc_id, text) for (doc_id, _), text in trimmed_by_row.items()
    ]
    assert to_multiset(SubstringDeduplicator().remove(docs_df)) == to_multiset(
        table(spark, expected)
    )
    assert SubstringDeduplicator().find(table(spark, [])).isEmpty()


def test_rejects_chunks_too_long_for_min_words():
    with pytest.raises(ValueError, match="short enough"):
        SubstringDeduplicator(min_words=20)
