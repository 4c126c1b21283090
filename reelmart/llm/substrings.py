"""Remove passages that are duplicated across documents by deduplicating content-defined chunks.

Only digests and offsets are shuffled to find duplicates. The first occurrence of a chunk, ordered by id and position,
is retained, and its document is the ``keeper``. The other occurrences are merged into runs of chunks that are adjacent
in both their own document and the keeper.

A passage rarely starts or ends on a chunk boundary, and its chunks may have different keepers. A second pass therefore
deduplicates the windows of ``min_words`` words that cross a run boundary (``seams``): either end of a run, or the
matching position in its keeper. Every window contains a whole chunk, so unless a run covers a duplicate window, both
that window and its first occurrence cross a run boundary. The result is equivalent to comparing all windows, barring
collisions of the 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import flat_map_texts, iter_slices
from reelmart.llm.chunks import GEAR_WINDOW, Chunks
from reelmart.llm.steps import StepMaterializer, document_join_key, get_column_type
from reelmart.llm.words import WHITE_SPACE, SpanHasher, WordBatch
from reelmart.operators.joins import lookup_join

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REMOVAL_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("removed_words", pa.int64()),
        ("removed_spans", _SPANS_TYPE),
    ]
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Remove duplicate passages of at least ``min_words`` words, split on ASCII whitespace and compared exactly."""

    min_words: int = 50
    shortest_chunk: int = 8
    longest_chunk: int = 16

    def __post_init__(self) -> None:
        if (
            not 0
            < self.shortest_chunk
            <= self.longest_chunk
            <= (self.min_words - GEAR_WINDOW) // 2
        ):
            raise ValueError(
                "Chunks must be short enough for every passage of min_words to hold a whole one"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the remaining ``text``, ``removed_words`` and ``removed_spans`` for each row.

        Spans are zero-based, end-exclusive code point ranges in the original text. Null, empty and short texts are left
        unchanged, as are passages that repeat only within one document. Rows with the same id and text count as one
        document and get the same result. Different texts that share an id are ordered by hash, and null ids sort
        first. Other columns are ignored, and empty input gives an empty result.
        """
        return self._removals(docs.select("doc_id", "text")).select(
            "row.doc_id", "removal.*"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with deduplicated text and all other columns, dropping rows that lose all their words."""
        removals = self._removals(docs)
        retained = removals.filter(
            (F.col("removal.removed_words") == 0) | F.col("removal.text").rlike(r"\S")
        )
        return retained.select(
            F.col("row").withField("text", F.col("removal.text")).alias("row")
        ).select("row.*")

    def _removals(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            document_join_key("doc_id", "text").alias("doc"), F.struct("*").alias("row")
        )
        duplicates = self._passages(rows.select("doc", "row.text"))

        @F.arrow_udf(
            "text string, removed_words long, removed_spans array<struct<start: int, end: int>>"
        )
        def remove_passages_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, passages in batches:
                for batch_slice in iter_slices(texts):
                    yield _remove_passages(texts[batch_slice], passages[batch_slice])

        # Send only texts with duplicate passages to Python. Marking the UDF nondeterministic makes Spark evaluate it
        # once, however often its result is referenced.
        affected_text = F.when(
            duplicates.passages.isNotNull(), F.col("row.text").cast("binary")
        )
        removals = rows.join(duplicates, "doc", "left").select(
            "row",
            remove_passages_udf.asNondeterministic()(affected_text, "passages").alias(
                "removal"
            ),
        )
        return removals.withColumn(
            "removal",
            removals.removal.withField("text", F.coalesce("removal.text", "row.text")),
        )

    def _passages(self, texts: DataFrame) -> DataFrame:
        """Return each document's ``passages``: possibly overlapping word ranges that occur in an earlier document."""
        schema = f"doc {get_column_type(texts, 'doc')}, digest long, start int, end int"
        chunk_fn = partial(
            _chunk_texts,
            shortest=self.shortest_chunk,
            longest=self.longest_chunk,
            min_words=self.min_words,
        )
        spark = texts.sparkSession
        texts = _deduplicate_documents(texts)
        with StepMaterializer(spark) as materializer:
            with StepMaterializer(spark) as chunk_materializer:
                runs = materializer.keep(
                    _merge_adjacent_ranges(
                        _find_duplicate_ranges(
                            flat_map_texts(chunk_fn, texts, schema), chunk_materializer
                        )
                    )
                )
            windows = flat_map_texts(
                partial(_extract_boundary_windows, length=self.min_words),
                texts.join(_find_run_boundaries(runs), "doc"),
                schema,
            )
            duplicates = runs.unionByName(_find_duplicate_ranges(windows, materializer))
            passages = duplicates.filter("doc <> keeper").filter(
                F.col("end") - F.col("start") >= self.min_words
            )
            return StepMaterializer(spark).keep(
                passages.groupBy("doc").agg(
                    F.collect_list(F.struct("start", "end")).alias("passages")
                )
            )


def _deduplicate_documents(texts: DataFrame) -> DataFrame:
    """Keep one row per document so that its length bounds its group size. Skip this shuffle if ids are unique."""
    return (
        texts
        if texts.groupBy("doc.id").count().filter("count > 1").isEmpty()
        else texts.dropDuplicates(["doc"])
    )


def _find_duplicate_ranges(
    ranges: DataFrame, materializer: StepMaterializer
) -> DataFrame:
    """Return all but the first word range per digest. The first is in document ``keeper``, at ``start + shift``."""
    with StepMaterializer(ranges.sparkSession) as temp_materializer:
        ranges = temp_materializer.keep(ranges)
        duplicate_digests = temp_materializer.keep(
            ranges.groupBy("digest").count().filter("count > 1").select("digest")
        )
        occurrences = materializer.keep(
            lookup_join(
                ranges, duplicate_digests, "digest", spread_by="doc", how="inner"
            )
        )
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(F.struct("doc", "start")).alias("first")
    )
    originals = materializer.keep(
        first_occurrences.select(
            "digest",
            F.col("first.doc").alias("keeper"),
            F.col("first.start").alias("at"),
        )
    )
    duplicates = lookup_join(occurrences, originals, "digest", spread_by="doc").filter(
        "doc <> keeper OR start <> at"
    )
    return duplicates.select(
        "doc", "start", "end", "keeper", (F.col("at") - F.col("start")).alias("shift")
    )


def _merge_adjacent_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping duplicate ranges with the same ``keeper`` and ``shift`` into runs."""
    window = Window.partitionBy("doc").orderBy("start")
    source = F.struct("keeper", "shift")
    continues_run = (F.lag("end").over(window) >= F.col("start")) & (
        F.lag(source).over(window) == source
    )
    with_run_ids = duplicates.withColumn(
        "opens", ~continues_run.eqNullSafe(True)
    ).withColumn("run", F.count_if("opens").over(window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        with_run_ids.groupBy("doc", "run", "keeper", "shift").agg(*bounds).drop("run")
    )


def _find_run_boundaries(runs: DataFrame) -> DataFrame:
    """Collect each document's run boundaries as ``seams``: at most one per word, however many runs share a keeper."""
    boundaries = [
        F.struct(F.col(doc_col).alias("doc"), (F.col(bound_col) + shift).alias("at"))
        for doc_col, shift in (("doc", 0), ("keeper", F.col("shift")))
        for bound_col in ("start", "end")
    ]
    return (
        runs.select(F.inline(F.array(*boundaries)))
        .groupBy("doc")
        .agg(F.collect_set("at").alias("seams"))
    )


def _chunk_texts(
    batch: pa.RecordBatch, shortest: int, longest: int, min_words: int
) -> Iterator[dict]:
    """Yield the chunks of texts that have at least ``min_words`` words."""
    words = WordBatch.of(batch["text"], WHITE_SPACE, lower=False)
    chunks = Chunks.of(words, shortest, longest)
    is_eligible = words.counts[chunks.texts] >= min_words
    yield _ranges_to_columns(
        batch,
        words,
        chunks.starts[is_eligible],
        chunks.ends[is_eligible],
        chunks.digests[is_eligible],
    )


def _extract_boundary_windows(batch: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Yield each window of ``length`` words that crosses a run boundary, exactly once."""
    words = WordBatch.of(batch["text"], WHITE_SPACE, lower=False)
    boundaries = batch["seams"]
    is_boundary = np.zeros(len(words.values) + 1, bool)
    is_boundary[
        np.repeat(words.offsets[:-1], boundaries.value_lengths())
        + boundaries.flatten().to_numpy()
    ] = True
    cumulative_boundaries = is_boundary.cumsum()
    starts = np.flatnonzero(
        np.arange(len(words.values)) + length <= words.offsets[words.owners + 1]
    )
    starts = starts[
        cumulative_boundaries[starts + length - 1] > cumulative_boundaries[starts]
    ]
    yield _ranges_to_columns(
        batch,
        words,
        starts,
        starts + length,
        SpanHasher(words.hashes())(starts, starts + length),
    )


def _ranges_to_columns(
    batch: pa.RecordBatch,
    words: WordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
) -> dict:
    """Convert batch-level word ranges to output columns, with offsets relative to the start of each text."""
    text_indices = words.owners[starts]
    return {
        "doc": batch["doc"].take(text_indices),
        "digest": digests.view(np.int64),
        "start": (starts - words.offsets[text_indices]).astype(np.int32),
        "end": (ends - words.offsets[text_indices]).astype(np.int32),
    }


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Return each text without its passages (null if it has none), plus the removed word count and spans."""
    words = WordBatch.of(texts, WHITE_SPACE, lower=False)
    first_words, last_words = _merge_passage_spans(words, passages)
    starts = words.byte_starts[first_words]
    ends = (
        words.byte_starts[last_words]
        + pc.binary_length(words.values).to_numpy()[last_words]
    )
    removals = []
    for text, (low, high) in zip(
        texts.to_pylist(), pairwise(np.searchsorted(first_words, words.offsets))
    ):
        remaining_text, spans = _remove_byte_ranges(
            text, zip(starts[low:high], ends[low:high])
        )
        removals.append(
            (
                remaining_text,
                np.sum(last_words[low:high] - first_words[low:high] + 1),
                spans,
            )
        )
    return pa.array(removals, _REMOVAL_TYPE)


def _merge_passage_spans(
    words: WordBatch, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's passages into contiguous spans and return the index of each span's first and last word."""
    text_offsets = np.repeat(words.offsets[:-1], passages.value_lengths().fill_null(0))
    num_positions = len(words.values) + 1
    start_counts, end_counts = (
        np.bincount(text_offsets + bounds.to_numpy(), minlength=num_positions)
        for bounds in passages.flatten().flatten()
    )
    covered = np.flatnonzero((start_counts - end_counts).cumsum())
    # Adding the text index leaves a gap between consecutive texts, so spans never merge across them.
    gapped = covered + words.owners[covered]
    return (
        covered[gapped - 1 != np.roll(gapped, 1)],
        covered[gapped + 1 != np.roll(gapped, -1)],
    )


def _remove_byte_ranges(
    text: bytes | None, ranges: Iterable[tuple[int, int]]
) -> tuple[str | None, list[tuple[int, int]]]:
    """Return the text without the byte ``ranges`` (None if there are none) and those ranges as code point spans."""
    parts, spans, byte_offset, char_offset = [], [], 0, 0
    for start, end in ranges:
        retained, removed = (
            part.decode(errors="replace")
            for part in (text[byte_offset:start], text[start:end])
        )
        parts.append(retained)
        spans.append(
            (char_offset + len(retained), char_offset + len(retained) + len(removed))
        )
        byte_offset, char_offset = end, spans[-1][1]
    return (
        "".join(parts) + text[byte_offset:].decode(errors="replace") if spans else None
    ), spans
