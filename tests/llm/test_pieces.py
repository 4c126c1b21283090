"""Tests that suffix-array encoding produces the same token ids as SentencePiece and that decoding restores the text."""

from __future__ import annotations

import random
import struct
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.piece_models import SPACE_MARK, SentencePieceModel
from reelmart.llm.pieces import decode, build_suffix_array, tokenize
from reelmart.llm.queries import document_tokens, load_piece_model
from reelmart.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number * 8 + 2, len(payload)]) + payload


def build_unigram_model_file(pieces: list[tuple[str, float, int]]) -> bytes:
    entries = (
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for text, score, piece_type in pieces
    )
    return b"".join(field(1, entry) for entry in entries)


def generate_random_texts(alphabet: list[str] | str, count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=200),
    st.integers(1, 70),
)
@settings(deadline=None, database=None)
def test_suffix_array_is_sorted_up_to_depth(codes, depth):
    suffix_array = build_suffix_array(np.array(codes), depth)
    padded = codes + [0] * depth
    assert [padded[i : i + depth] for i in suffix_array] == sorted(
        padded[i : i + depth] for i in range(len(codes))
    )


def test_sample_encoding_matches_sentencepiece(spark, sample, model):
    rows = (
        document_tokens(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == model.normalizer.encode(
        [row.text for row in rows]
    )
    assert rows and all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_and_long_text_encoding_matches_sentencepiece(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "<s> <0x41> <unk>",
        "a" * 200_001,
        generate_text(40_000, 1).replace(" ", ""),
        "same",
        "same",
    ]
    texts += [f"x{' ' * width}y{' ' * width}" for width in range(40)]
    texts += generate_random_texts(
        [
            " ",
            "  ",
            "\r",
            "\n",
            ";",
            "=",
            "the",
            "ing",
            "a",
            "é",
            "語",
            "\U00010348",
            "\0",
            "1",
        ],
        1500,
    )
    rows = tokenize(table(spark, [(None, text) for text in texts]), model).collect()
    assert [row.ids for row in rows] == model.normalizer.encode(texts)
    assert all(row.round_trip for row in rows)


def test_null_texts_space_marks_and_empty_tables(spark, model):
    null_row, space_mark_row = tokenize(
        table(spark, [(1, None), (2, f"a{SPACE_MARK}b")]), model
    ).collect()
    assert null_row == (1, None, 0, True)
    assert (
        space_mark_row.ids == model.normalizer.encode("a b")
        and not space_mark_row.round_trip
    )
    assert tokenize(table(spark, []), model).isEmpty()


def test_decode_handles_control_and_invalid_ids(spark, model):
    word_ids = model.normalizer.encode("word")
    invalid_byte_id = model.pieces.index("<0xFF>")
    ids_df = table(
        spark,
        enumerate(
            [[1, *word_ids, 2], [invalid_byte_id], [], None, [None], [-1], [10**6]]
        ),
        "n long, given array<int>",
    )
    assert [text for (text,) in ids_df.select(decode("given", model)).collect()] == [
        "word",
        "\ufffd",
        "",
        *[None] * 4,
    ]


@pytest.mark.parametrize("spanning", [[], [f"a{SPACE_MARK}b"]])
def test_unigram_model_selects_highest_scoring_segmentation(spark, spanning):
    # The vocabulary and its scores are synthetic.
    rng = random.Random(1)
    vocabulary = [
        prefix + "".join(letters)
        for length in range(4)
        for letters in product("abc", repeat=length)
        for prefix in ("", SPACE_MARK)
    ]
    pieces = [(text, -rng.uniform(1, 6), 1) for text in vocabulary[1:] + spanning]
    unigram = SentencePieceModel.parse(
        build_unigram_model_file([("<unk>", 0, 2), *pieces])
    )
    samples = generate_random_texts("aabbcc x", 300)
    for row, expected in zip(
        tokenize(table(spark, enumerate(samples)), unigram).collect(),
        unigram.normalizer.encode(samples),
    ):
        # Compare sorted ids because segmentations with the same pieces in a different order have equal scores.
        assert sorted(row.ids) == sorted(expected)
        assert unigram.normalizer.decode(row.ids) == unigram.normalizer.decode(expected)


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel.parse(
            build_unigram_model_file([("<unk>", 0, 2), ("<tag>", 0, 4)])
        )
