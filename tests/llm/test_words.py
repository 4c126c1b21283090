"""Tests that the vectorized text helpers match plain Python string operations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.batches import iter_slices
from reelmart.llm.words import WHITE_SPACE, SpanHasher, WordBatch
from tests.llm.support import split_ascii_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1 \n\v.,_\0éÉ語"), min_size=1, max_size=6
)


def to_word_lists(words: WordBatch) -> list[list[bytes]]:
    return [
        words.values[start:end].to_pylist() for start, end in pairwise(words.offsets)
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex(texts):
    assert to_word_lists(
        WordBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    ) == [[word.encode() for word in split_ascii_words(text)] for text in texts]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_byte_offsets_point_to_word_starts(texts):
    words = WordBatch.of(pa.array(texts, pa.string()), WHITE_SPACE, lower=False)
    encoded = [(t or "").encode() for t in texts]
    assert to_word_lists(words) == [text.split() for text in encoded]
    for word, text_index, start in zip(
        words.values.to_pylist(), words.owners, words.byte_starts
    ):
        assert encoded[text_index].startswith(word, start)


def test_span_hashes_match_only_for_equal_spans():
    hashes = SpanHasher(np.array([5, 6, 7, 5, 6, 6, 5], np.uint64))(
        np.array([0, 3, 5, 0]), np.array([2, 5, 7, 3])
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_slices_cover_all_rows_within_byte_limit():
    texts = pa.array(["aa", None, "bb", "c" * 50, "d"])
    assert list(iter_slices(texts, limit=8, row_bytes=1)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
