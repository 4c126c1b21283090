"""Vectorised word tokenisation and span hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from reelmart.llm.batches import binary_array, concat_text_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, in order. The words of text ``t`` are ``values[offsets[t]:offsets[t + 1]]``."""

    values: pa.Array
    offsets: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = PUNCTUATION, lower: bool = True
    ) -> WordBatch:
        """Split ``texts`` on the ASCII ``separators``, which must include the space. Lowercase A-Z if ``lower``."""
        data, text_offsets = concat_text_bytes(texts, b" ")
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, append=False)) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        offsets = np.searchsorted(starts, text_offsets)
        byte_starts = starts - np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
        return cls(
            binary_array(word_bytes, lengths_to_offsets(ends - starts)),
            offsets,
            byte_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words, codes = self.encoded()
        values = distinct_words.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )[codes]


class SpanHasher:
    """Polynomial hash of any span of 64-bit values in constant time. Equal spans have equal hashes at any position."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA))
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(values * powers))
        )
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
