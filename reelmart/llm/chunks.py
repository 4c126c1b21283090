"""Word-level content-defined chunking with a gear rolling hash (Xia et al., 2016).

The hash is ``(hash << 2) + GEAR_TABLE[byte]`` in 32 bits, so it depends only on the last 16 bytes. A chunk ends after
each word whose hash is the minimum of a sliding window of ``longest`` words. Unlike testing the hash against a mask,
this bounds the chunk length without counting from the previous boundary, so an insertion shifts only nearby boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelmart.llm.batches import concat_text_bytes
from reelmart.llm.words import GOLDEN_GAMMA, SpanHasher, WordBatch, mix64

GEAR_TABLE = (mix64(GOLDEN_GAMMA * np.arange(1, 257, dtype=np.uint64)) >> 32).astype(
    np.uint32
)
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT


@dataclass(frozen=True)
class Chunks:
    """Parallel arrays holding each chunk's source text index, word range within the batch and digest."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, shortest: int, longest: int) -> Chunks:
        """Split each text into chunks of ``shortest`` to ``longest`` words.

        Very short chunks would match by chance, so an undersized chunk is extended to overlap the next one, or dropped
        if it would run past the end of its text.
        """
        text_indices = words.owners
        is_boundary = np.zeros(len(text_indices) + 1, bool)
        is_boundary[words.offsets] = True
        is_boundary[_window_minima(gear_hashes(words), text_indices, longest) + 1] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = np.maximum(boundaries[1:], boundaries[:-1] + shortest)
        in_bounds = ends <= words.offsets[text_indices[starts] + 1]
        starts, ends = starts[in_bounds], ends[in_bounds]
        return cls(
            text_indices[starts], starts, ends, SpanHasher(words.hashes())(starts, ends)
        )


def gear_hashes(words: WordBatch) -> np.ndarray:
    """Return the gear hash at the end of each word, rolled over the word bytes of each text separately."""
    data, offsets = concat_text_bytes(words.values)
    # Doubling the window four times is equivalent to rolling byte by byte. Entry i is the hash after i bytes.
    rolling_hashes = np.append(
        np.uint32(0), GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    )
    window_size = 1
    while window_size < GEAR_WINDOW:
        rolling_hashes[window_size:] += (
            rolling_hashes[:-window_size] << GEAR_SHIFT * window_size
        )
        window_size *= 2
    word_ends = offsets[1:]
    text_starts = offsets[words.offsets][words.owners]
    shift_bits = GEAR_SHIFT * np.minimum(word_ends - text_starts, GEAR_WINDOW).astype(
        np.uint64
    )
    return rolling_hashes[word_ends] - (
        rolling_hashes[text_starts].astype(np.uint64) << shift_bits
    ).astype(np.uint32)


def _window_minima(
    hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``window_size`` words within one text."""
    packed_keys = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_windows = max(len(hashes) - window_size + 1, 0)
    minima = packed_keys[:num_windows].copy()
    for offset in range(1, window_size):
        np.minimum(minima, packed_keys[offset : offset + num_windows], out=minima)
    return (
        minima[text_indices[:num_windows] == text_indices[window_size - 1 :]]
        & 0xFFFFFFFF
    ).astype(np.int64)
