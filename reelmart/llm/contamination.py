"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A text can contain
the window only if it contains a shingle from the window's prefix in that order, so only prefix shingles are joined.
Candidate matches must fit within the document's bounds, and are then verified word by word.

The benchmark is never collected or broadcast, so it can be any size. The corpus is scanned twice and its texts are not
shuffled: a fixed-size bitmap filter drops shingles that cannot match before they reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    list_array,
    flat_map_texts,
    lengths_to_offsets,
    segment_indices,
)
from reelmart.llm.steps import StepMaterializer, document_join_key, get_column_type
from reelmart.llm.words import SpanHasher, WordBatch

# Probe rows include their surrounding words, so cap the number of rows in each output batch.
PROBE_BATCH_ROWS = 20_000


@dataclass(frozen=True)
class ContaminationDetector:
    """Flags documents in which at least ``min_share`` of the words, and at least one, match benchmark windows.

    Texts are tokenised on ASCII punctuation, control characters and spaces, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A match may differ from the
    window in up to ``tolerance`` words, capped so that at least one shingle stays intact. Each allowed mismatch
    lengthens the prefix.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    tolerance: int = 0
    shingle_words: int = 3
    # A larger bitmap lets fewer false positives reach the join. Its size never affects the result.
    filter_bits: int = 1 << 26

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``items`` and ``contaminated`` for each row of ``docs``.

        ``docs`` needs ``doc_id`` and ``text``, and ``benchmark`` needs ``item_id`` and ``text``; other columns are
        ignored. Null texts have no words. Duplicate documents are each reported, regardless of id, while duplicate
        items count once. An item with a null id counts towards ``n_hit`` but is not listed in ``items``. If the
        benchmark is empty, no document is contaminated.
        """
        return self._report(docs, benchmark).drop("doc")

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving all columns and duplicates."""
        contaminated_keys = (
            self._report(docs, benchmark)
            .filter("contaminated")
            .select("doc")
            .distinct()
        )
        keyed_docs = docs.select(
            document_join_key("doc_id", "text").alias("doc"), F.struct("*").alias("row")
        )
        # Materialising the keys gives Spark their size, so it can broadcast a small set instead of shuffling the texts.
        return keyed_docs.join(
            StepMaterializer(docs.sparkSession).keep(contaminated_keys),
            "doc",
            "left_anti",
        ).select("row.*")

    def _report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = docs.select(document_join_key("doc_id", "text").alias("doc"), "text")
        with StepMaterializer(docs.sparkSession) as materializer:
            schema = f"item_id {get_column_type(benchmark, 'item_id')}, words array<binary>, shingles array<long>"
            window_fn = partial(
                _extract_windows,
                window_words=self.window_words,
                shingle_words=self.shingle_words,
            )
            windows = materializer.keep(
                flat_map_texts(
                    window_fn, benchmark.select("item_id", "text"), schema
                ).distinct()
            )
            prefixes = materializer.keep(self._prefixes(windows, texts))
            schema = f"doc {get_column_type(texts, 'doc')}, n_words long, shingle long, at long, around array<binary>"
            probe_fn = partial(
                _extract_probes,
                sieve=self._sieve(prefixes),
                window_words=self.window_words,
            )
            probes = materializer.keep(flat_map_texts(probe_fn, texts, schema))
            coverage = _compute_coverage(self._occurrences(probes, prefixes))
            report = (
                probes.filter(F.col("shingle").isNull())
                .select("doc", "n_words")
                .join(coverage, "doc", "left")
            )
            n_hit = F.coalesce("n_hit", F.lit(0))
            threshold = self.min_share
            is_contaminated = (n_hit > 0) & (
                n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
            )
            output_columns = {
                "n_hit": n_hit,
                "items": F.coalesce("items", F.array()),
                "contaminated": is_contaminated,
            }
            return StepMaterializer(docs.sparkSession).keep(
                report.select(F.col("doc.id").alias("doc_id"), "*").withColumns(
                    output_columns
                )
            )

    def _prefixes(self, windows: DataFrame, texts: DataFrame) -> DataFrame:
        """Select enough of each window's rarest shingles that every match must contain at least one."""
        shingles = windows.select(
            "item_id",
            "words",
            F.least(
                F.floor((F.size("shingles") - 1) / self.shingle_words),
                F.lit(self.tolerance),
            ).alias("slack"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
        partial_counts = flat_map_texts(
            partial(_count_shingles, sieve=self._sieve(shingles)),
            texts.select("text"),
            "shingle long, seen long",
        )
        with_counts = shingles.join(
            partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen")),
            "shingle",
            "left",
        )
        by_frequency = Window.partitionBy("item_id", "words").orderBy(
            F.asc_nulls_first("seen"), "shingle", "offset"
        )
        ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
        return ranked.filter(
            F.col("rank") <= F.col("slack") * self.shingle_words + 1
        ).dropna(subset="seen")

    def _occurrences(self, probes: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return the ``doc``, ``item_id`` and word range of every verified window match."""
        length = F.size("words")
        start = F.col("at") - F.col("offset")
        in_bounds = (
            (F.col("n_words") >= length)
            & (start >= 0)
            & (start + length <= F.col("n_words"))
        )
        candidates = probes.join(prefixes, "shingle").filter(in_bounds)
        context_offset = F.least("at", F.lit(self.window_words - 1)) - F.col("offset")
        candidate_words = F.slice(
            "around", F.greatest(context_offset, F.lit(0)).cast("int") + 1, length
        )
        mismatches = F.size(
            F.array_remove(
                F.zip_with(
                    candidate_words,
                    "words",
                    lambda actual, expected: actual == expected,
                ),
                True,
            )
        )
        verified = candidates.filter(mismatches <= F.col("slack"))
        return verified.select(
            "doc", "item_id", start.alias("start"), (start + length).alias("end")
        ).distinct()

    def _sieve(self, shingles: DataFrame) -> _ShinglePrefilter:
        bit_index = F.pmod("shingle", F.lit(self.filter_bits))
        bit_positions = shingles.select(
            F.shiftright(bit_index, 6).alias("cell"),
            (bit_index % 64).cast("int").alias("bit"),
        )
        cell_masks = (
            bit_positions.groupBy("cell")
            .agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
            .toArrow()
        )
        bitmap = np.zeros(self.filter_bits // 64 + 1, np.int64)
        bitmap[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        lengths = (
            shingles.select(F.least(F.size("words"), F.lit(self.shingle_words)))
            .distinct()
            .collect()
        )
        return _ShinglePrefilter(
            bitmap, self.filter_bits, sorted(length for (length,) in lengths)
        )


def _extract_windows(
    items: pa.RecordBatch, window_words: int, shingle_words: int
) -> Iterator[dict]:
    """Yield the ``words`` and ``shingles`` of every sliding window over the benchmark items."""
    words = WordBatch.of(items["text"])
    window_sizes = np.minimum(words.counts, window_words)
    item_idx, window_offsets = segment_indices(
        np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
    )
    starts = words.offsets[item_idx] + window_offsets
    window_sizes = window_sizes[item_idx]
    shingle_sizes = np.minimum(window_sizes, shingle_words)
    window_idx, shingle_offsets = segment_indices(window_sizes - shingle_sizes + 1)
    shingles = SpanHasher(words.hashes())(
        starts[window_idx] + shingle_offsets,
        starts[window_idx] + shingle_offsets + shingle_sizes[window_idx],
    )
    yield {
        "item_id": items["item_id"].take(item_idx),
        "words": _build_word_lists(words, starts, starts + window_sizes),
        "shingles": list_array(
            shingles.view(np.int64),
            lengths_to_offsets(window_sizes - shingle_sizes + 1),
        ),
    }


def _extract_probes(
    batch: pa.RecordBatch, sieve: _ShinglePrefilter, window_words: int
) -> Iterator[dict]:
    """Yield one row with a null shingle per document, plus one row per shingle that passes the prefilter."""
    words = WordBatch.of(batch["text"])
    null_longs = pa.nulls(len(batch), pa.int64())
    null_contexts = pa.nulls(len(batch), pa.list_(pa.binary()))
    yield {
        "doc": batch["doc"],
        "n_words": words.counts,
        "shingle": null_longs,
        "at": null_longs,
        "around": null_contexts,
    }
    for positions, shingles in sieve.passing(words):
        for chunk in (
            slice(start, start + PROBE_BATCH_ROWS)
            for start in range(0, len(positions), PROBE_BATCH_ROWS)
        ):
            chunk_positions = positions[chunk]
            doc_idx = np.searchsorted(words.offsets, chunk_positions, "right") - 1
            context_starts = np.maximum(
                chunk_positions - window_words + 1, words.offsets[doc_idx]
            )
            yield {
                "doc": batch["doc"].take(doc_idx),
                "n_words": words.counts[doc_idx],
                "shingle": shingles[chunk],
                "at": chunk_positions - words.offsets[doc_idx],
                "around": _build_word_lists(
                    words,
                    context_starts,
                    np.minimum(
                        chunk_positions + window_words, words.offsets[doc_idx + 1]
                    ),
                ),
            }


@dataclass(frozen=True)
class _ShinglePrefilter:
    """Single-hash Bloom filter over shingles of the given word ``lengths``: false positives but no false negatives."""

    bitmap: np.ndarray
    bits: int
    lengths: list[int]

    def passing(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle length, yield the start positions and hashes of the shingles that pass the filter."""
        hasher = SpanHasher(words.hashes())
        words_remaining = words.offsets[words.owners + 1] - np.arange(len(words.values))
        for length in self.lengths:
            starts = np.flatnonzero(words_remaining >= length)
            shingles = hasher(starts, starts + length).view(np.int64)
            bit_index = shingles % self.bits
            match_idx = np.flatnonzero(
                self.bitmap[bit_index >> 6] >> (bit_index & 63) & 1
            )
            yield starts[match_idx], shingles[match_idx]


def _count_shingles(batch: pa.RecordBatch, sieve: _ShinglePrefilter) -> Iterator[dict]:
    for _, shingles in sieve.passing(WordBatch.of(batch["text"])):
        yield dict(zip(("shingle", "seen"), np.unique(shingles, return_counts=True)))


def _build_word_lists(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    row_idx, word_offsets = segment_indices(ends - starts)
    return list_array(
        words.values.take(starts[row_idx] + word_offsets),
        lengths_to_offsets(ends - starts),
    )


def _compute_coverage(occurrences: DataFrame) -> DataFrame:
    """Return each document's matched ``items`` and ``n_hit``, the number of words in the union of its match ranges."""
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    aggregations = F.sum("gain").alias("n_hit"), F.sort_array(
        F.collect_set("item_id")
    ).alias("items")
    return (
        occurrences.withColumn("gain", newly_covered).groupBy("doc").agg(*aggregations)
    )
