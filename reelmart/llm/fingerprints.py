"""Document fingerprinting with context-triggered piecewise hashing (fuzzy hashing), based on Kornblum (2006).

A rolling hash over the last few bytes triggers a piece boundary about once every ``block size`` bytes, and each piece
adds one character to a signature. An edit changes only the characters of the pieces it touches, so the edit distance
between two signatures tracks the edit distance between the texts. The fingerprint format is::

    <block size>:<signature>:<signature at twice the size>:<signature at four times the size>:<checksum>
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.llm.batches import concat_text_bytes, apply_text_udf
from reelmart.llm.words import mix64

ROLLING_WINDOW_BYTES = 7
NUM_SIGNATURES = 3
MIN_BLOCK_SIZE = 2
# The block size targets at most USUAL_PIECES pieces, and is adjusted when repetitive text falls outside these bounds.
FEWEST_PIECES = 16
USUAL_PIECES = 64
MOST_PIECES = 128
# Shorter signatures often match by chance, so their similarity is normalised by this minimum length.
MIN_RELIABLE_PIECES = 8

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text, at most a few hundred characters regardless of the text's length.

    The result depends only on the text, so identical texts have identical fingerprints. Null is treated as empty.
    """
    return apply_text_udf(_fingerprint_batch, text, "string")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the similarity of two fingerprints: 1 for identical texts, near 0 for unrelated ones.

    Signatures are compared by edit distance at their smallest common block size. The result is 0 if either fingerprint
    is null or malformed, or if they share no block size, which requires one text over four times as long as the other.
    """
    fields = [F.split(side, ":") for side in (left, right)]
    levels = [
        F.round(F.log2(F.get(side, 0).try_cast("long"))).cast("int") for side in fields
    ]
    left_sig, right_sig = (
        F.get(F.slice(side, 2, NUM_SIGNATURES), F.greatest(*levels) - level)
        for side, level in zip(fields, levels)
    )
    max_length = F.greatest(F.length(left_sig), F.length(right_sig))
    similarity = (max_length - F.levenshtein(left_sig, right_sig)) / F.greatest(
        max_length, F.lit(MIN_RELIABLE_PIECES)
    )
    return F.when((left == right) & left_sig.isNotNull(), 1.0).otherwise(
        F.coalesce(similarity, F.lit(0.0))
    )


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    data, offsets = concat_text_bytes(texts, bytes(ROLLING_WINDOW_BYTES))
    # Read eight bytes at each position and drop the first, leaving the window that ends ROLLING_WINDOW_BYTES later.
    rolling_hashes = mix64(
        np.ndarray(len(data) - ROLLING_WINDOW_BYTES, "<u8", data, strides=1) >> 8
    )
    bounds = pairwise(offsets.tolist())
    return pa.array(
        [
            _fingerprint_text(
                data[start + ROLLING_WINDOW_BYTES : end],
                rolling_hashes[start : end - ROLLING_WINDOW_BYTES],
            )
            for start, end in bounds
        ]
    )


def _fingerprint_text(text: bytes, rolling_hashes: np.ndarray) -> str:
    block_size = MIN_BLOCK_SIZE
    while block_size * USUAL_PIECES < len(text):
        block_size *= 2
    while (
        block_size > MIN_BLOCK_SIZE
        and len(_find_trigger_points(rolling_hashes, block_size)) < FEWEST_PIECES
    ):
        block_size //= 2
    while len(_find_trigger_points(rolling_hashes, block_size)) >= MOST_PIECES:
        block_size *= 2
    signatures = [
        _compute_signature(
            text, _find_trigger_points(rolling_hashes, block_size << level)
        )
        for level in range(NUM_SIGNATURES)
    ]
    return ":".join([str(block_size), *signatures, xxhash.xxh3_64_hexdigest(text)])


def _find_trigger_points(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return the end offset of each piece for ``block_size``, which must be a power of two."""
    return np.flatnonzero(rolling_hashes & (block_size - 1) == block_size - 1) + 1


def _compute_signature(text: bytes, trigger_points: np.ndarray) -> str:
    pieces = [
        text[start:end]
        for start, end in pairwise([0, *trigger_points.tolist(), len(text)])
        if start < end
    ]
    return "".join(
        [
            _ALPHABET[digest % len(_ALPHABET)]
            for digest in map(xxhash.xxh3_64_intdigest, pieces)
        ]
    )
