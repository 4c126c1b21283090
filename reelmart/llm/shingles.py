"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

For weights ``x`` and ``y`` the similarity is the sum, over the shared shingles ``i``, of
``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)`` (Moulton and Jiang, 2018). With equal weights this reduces to the
standard Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelmart.llm.batches import lengths_to_offsets, segment_indices
from reelmart.llm.words import GOLDEN_GAMMA, SpanHasher, WordBatch, mix64

# Maximum number of cells of the dense text-by-shingle matrix held in memory at once.
MAX_MATRIX_CELLS = 1 << 20

_INFINITY_SENTINEL = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles for a batch of texts. Text ``t``'s sorted hashes are ``hashes[offsets[t]:offsets[t + 1]]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> ShingleSets:
        """Build shingles of ``length`` words, lowercased and without punctuation. A shorter text is a single shingle.

        A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so one repeated line cannot dominate a text.
        """
        words = WordBatch.of(texts)
        shingle_lengths = np.minimum(words.counts, length)
        counts = np.where(shingle_lengths > 0, words.counts - shingle_lengths + 1, 0)
        text_idx, position = segment_indices(counts)
        starts = words.offsets[text_idx] + position
        hashes = SpanHasher(words.hashes())(starts, starts + shingle_lengths[text_idx])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        run_starts = np.flatnonzero((position == 0) | (hashes != np.roll(hashes, 1)))
        return cls(
            hashes[run_starts],
            1 + np.log(np.diff(run_starts, append=len(hashes))),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Compute ``size`` values per text. Two texts agree on each value with probability equal to their similarity.

        Implements ProbMinHash (Ertl, 2020). Each shingle is a Poisson process whose rate is its weight, seeded only by
        the shingle. Each arrival picks a slot, and each slot keeps its earliest arrival. A shingle stops drawing once
        its arrival is later than every slot of its text, so a text needs about ``shingles + size * ln(size)`` draws.
        """
        # Each slot packs the arrival time into its high bits (order-preserving) and the shingle hash into its low bits.
        slots = np.full((len(self), size), _INFINITY_SENTINEL)
        text_idx, _ = segment_indices(np.diff(self.offsets))
        hashes = self.hashes
        weights = self.weights
        elapsed = np.zeros(len(text_idx))
        num_drawn = 0
        while len(text_idx):
            batch_size = min(max(slots.size // len(text_idx), 1), size)
            draws = mix64(
                hashes[:, None]
                + GOLDEN_GAMMA
                * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
            )
            interarrival_times = (
                -np.log(((draws >> 32) + 0.5) / 2**32) / weights[:, None]
            )
            times = elapsed[:, None] + interarrival_times.cumsum(axis=1)
            arrivals = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | hashes[:, None] >> 32
            )
            slot_idx = text_idx[:, None] * size + (
                (draws & 0xFFFFFFFF) * size >> 32
            ).astype(np.int64)
            np.minimum.at(slots.ravel(), slot_idx.ravel(), arrivals.ravel())
            is_active = arrivals[:, -1] < slots.max(axis=1)[text_idx]
            text_idx = text_idx[is_active]
            hashes = hashes[is_active]
            weights = weights[is_active]
            elapsed = times[is_active, -1]
            num_drawn += batch_size
        return slots & 0xFFFFFFFF

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard similarity of two texts, or 0 if either has no words."""
        left, right = (
            slice(self.offsets[idx], self.offsets[idx + 1])
            for idx in (left_idx, right_idx)
        )
        _, left_shared, right_shared = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        x = self.weights[left][left_shared]
        y = self.weights[right][right_shared]
        # When sorted by x / y, each max takes the y term for earlier shingles and the x term for the rest.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - (x.cumsum() - x)
        y_prefix_sum = self.weights[right].sum() - y[::-1].cumsum()[::-1]
        return round(float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y))), 12)

    def prefix(
        self, text_idx: int, reference_idx: int, threshold: float
    ) -> tuple[np.ndarray, bool]:
        """Return a text's prefix shingles that the reference text lacks, and whether the prefix also has shared ones.

        Used for prefix filtering. Shingles are ordered by hash, with those of the reference text last. Two texts that
        meet ``threshold`` differ in at most ``1 - threshold`` of either's weight, so prefixes that cover more than that
        contain their first shared shingle.
        """
        text_slice, reference_slice = (
            slice(self.offsets[idx], self.offsets[idx + 1])
            for idx in (text_idx, reference_idx)
        )
        is_novel = ~np.isin(
            self.hashes[text_slice], self.hashes[reference_slice], assume_unique=True
        )
        preceding_weight = (
            np.append(0, self.weights[text_slice][is_novel].cumsum())
            / self.weights[text_slice].sum()
        )
        in_prefix = (1 - preceding_weight).round(12) >= threshold
        return self.hashes[text_slice][is_novel][in_prefix[:-1]], bool(in_prefix[-1])

    def similarity_bounds(self) -> np.ndarray:
        """Return an upper bound on the similarity of every pair of texts. The bound is tight if no shingle repeats.

        Merging shingles never lowers the similarity. If the shared shingles make up fractions ``a`` and ``b`` of the
        two texts' weights, merging them all gives ``ab / (a + b - ab)``.
        """
        text_idx, _ = segment_indices(np.diff(self.offsets))
        normalized_weights = (
            self.weights / np.bincount(text_idx, self.weights)[text_idx]
        )
        order = np.argsort(self.hashes)
        doc_freq = np.unique(self.hashes[order], return_counts=True)[1]
        order = order[np.repeat(doc_freq > 1, doc_freq)]
        column_idx, _ = segment_indices(doc_freq[doc_freq > 1])
        overlap = np.zeros((len(self), len(self)))
        chunk_width = max(MAX_MATRIX_CELLS // len(self), 1)
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(column_idx // chunk_width, prepend=-1)),
                len(column_idx),
            ]
        ):
            entries = order[start:end]
            chunk_columns = column_idx[start:end] % chunk_width
            matrix = np.zeros((len(self), chunk_columns[-1] + 1))
            matrix[text_idx[entries], chunk_columns] = normalized_weights[entries]
            overlap += matrix @ np.sign(matrix).T
        overlap_product = overlap * overlap.T
        return (
            overlap_product
            / np.maximum(overlap + overlap.T - overlap_product, np.finfo(float).tiny)
        ).round(12)
