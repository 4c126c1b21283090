"""SentencePiece encoding (via suffix-array matching) and decoding.

The distinct words in a batch are concatenated and indexed with a suffix array. Two binary searches find all
occurrences of a piece, each of which is a lattice edge between two positions. The edges are sorted by position and
relaxed in a single pass, which records the last piece of the best path to every position.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and are not additive.
However, exactly one path consists only of adjacent pairs that BPE would leave unchanged, and that path is the BPE
output (Berglund and van der Merwe, 2023). For BPE, an edge is therefore relaxed if it can follow the preceding piece.
In both cases the token ids match those of the reference SentencePiece encoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    binary_array,
    character_offsets,
    concat_text_bytes,
    list_array,
    flat_map_texts,
    lengths_to_offsets,
    apply_text_udf,
    iter_slices,
    segment_indices,
)
from reelmart.llm.piece_models import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
)
from reelmart.llm.steps import get_column_type

# A batch's uncached words are indexed in chunks to bound the number of edges held in memory.
BATCH_BYTES, INDEX_BYTES = 3 << 20, 1 << 18
# Per-task caches of segmented words and checked piece pairs are cleared at these limits.
REMEMBERED_BYTES = 32 << 20
REMEMBERED_PAIRS = 500_000
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def encode(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode a full text as token ids, without BOS or EOS. Empty text gives an empty array and null gives null."""
    return apply_text_udf(
        _Encoder(model).encode, F.make_valid_utf8(text), "array<int>", limit=BATCH_BYTES
    )


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode token ids to text. Returns null if the array is null or contains a null or out-of-range id.

    Byte pieces that are not valid UTF-8 become U+FFFD. A model with byte fallback and no normalization rules
    round-trips every text exactly, except that SentencePiece's whitespace marker, U+2581, decodes to a space.
    """
    return apply_text_udf(_Decoder(model).decode, ids, "string")


def tokenize(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to ``text``) per row.

    Null text gives null ids, zero tokens and a true ``round_trip``. Rows are encoded independently with no shuffle, so
    null or duplicate document ids pass through. Other columns are ignored.
    """
    schema = f"doc_id {get_column_type(docs, 'doc_id')}, ids array<int>, n_tokens long, round_trip boolean"
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return flat_map_texts(
        partial(_tokenize_batch, encoder=_Encoder(model), decoder=_Decoder(model)),
        texts,
        schema,
        BATCH_BYTES,
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: _Encoder, decoder: _Decoder
) -> Iterator[dict]:
    ids = encoder.encode(batch["text"])
    yield {
        "doc_id": batch["doc_id"],
        "ids": ids,
        "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
        "round_trip": pc.equal(decoder.decode(ids), batch["text"]).fill_null(True),
    }


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of ``codes`` sorted by their next ``depth`` values, zero-padded past the end.

    Each round sorts by as many ranks from the previous round as can be packed into one integer.
    """
    ranks = np.append(codes, 0).astype(np.int64)
    prefix_len = 1
    while prefix_len < depth:
        ranks = np.unique(ranks, return_inverse=True)[1]
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = 63 // rank_bits
        keys = np.zeros_like(ranks)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_len :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        ranks = keys
        prefix_len = prefix_len * ranks_per_key
    return np.argsort(ranks[:-1])


class _Decoder:
    """Concatenates the bytes of each token and strips the dummy prefix space that the model adds to every text."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._surfaces = pa.array(
            [model.surface(piece_id) for piece_id in range(len(model.pieces))],
            pa.binary(),
        )
        self._added = b" " if model.adds_space else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        offsets = id_lists.offsets.to_numpy()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
            ),
            flat_ids,
            None,
        )
        joined = pc.binary_join(
            list_array(self._surfaces.take(valid_ids), offsets - offsets[0]), b""
        )
        raw_texts = pc.if_else(id_lists.is_valid(), joined, None).to_pylist()
        texts = [
            (
                None
                if data is None
                else data.removeprefix(self._added).decode(errors="replace")
            )
            for data in raw_texts
        ]
        return pa.array(texts, pa.string())


class _LatticeEdges(NamedTuple):
    """All piece occurrences, sorted by end position and then by start position."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


class _Encoder:
    """Encodes texts as ids. Out-of-vocabulary characters, such as the NUL word separator, get an unknown-piece edge."""

    def __init__(self, model: SentencePieceModel) -> None:
        ids = sorted(model.ids_of(NORMAL), key=model.pieces.__getitem__)
        sorted_pieces = [model.pieces[piece_id] for piece_id in ids]
        self._model = model
        self._ids = np.array(ids)
        self._width = max(map(len, sorted_pieces))
        self._lowest = np.array(sorted_pieces)
        self._highest = np.array(
            [piece.ljust(self._width, chr(0x10FFFF)) for piece in sorted_pieces]
        )
        self._unknown = model.ids_of(UNKNOWN)[0]
        piece_texts = [
            piece if piece_type == NORMAL else ""
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        self._lengths = np.array([len(piece) or 1 for piece in piece_texts])
        byte_to_id = {
            model.surface(piece_id)[0]: piece_id for piece_id in model.ids_of(BYTE)
        }
        self._byte_ids = np.array(
            [byte_to_id.get(byte, self._unknown) for byte in range(256)]
        )
        self._spells = bool(byte_to_id)
        self._keeps_to_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in sorted_pieces
        )
        self._stable = _StablePairs(piece_texts, model.scores)
        self._words = pa.array([], pa.string())
        self._segments = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._model.normalizer.normalize(text or "") for text in texts.to_pylist()
        ]
        data, offsets = concat_text_bytes(pa.array(normalized, pa.string()))
        boundaries = self._word_bounds(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._word_ids(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        ids_by_text = list_array(
            ids_by_word.flatten(),
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
        return pc.if_else(texts.is_valid(), ids_by_text, None)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, reusing segmentations cached from the task's earlier batches."""
        if self._words.nbytes + self._segments.nbytes > REMEMBERED_BYTES:
            self._words, self._segments = self._words[:0], self._segments[:0]
        uncached = words.filter(pc.invert(pc.is_in(words, self._words)))
        segments = [
            self._segmented(uncached[chunk])
            for chunk in iter_slices(uncached, limit=INDEX_BYTES, row_bytes=1)
        ]
        self._words, self._segments = pa.concat_arrays(
            [self._words, uncached]
        ), pa.concat_arrays([self._segments, *segments])
        return self._segments.take(pc.index_in(words, self._words))

    def _word_bounds(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no piece spans: between texts and, in most models, before each run of space markers."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_to_words:
            values, (byte0, byte1, byte2) = (
                np.frombuffer(data, np.uint8),
                SPACE_MARK.encode(),
            )
            marker_offsets = np.flatnonzero(
                (values[:-2] == byte0) & (values[1:-1] == byte1) & (values[2:] == byte2)
            )
            is_boundary[marker_offsets] = True
            is_boundary[marker_offsets + 3] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _segmented(self, words: pa.Array) -> pa.Array:
        """Segment words by backtracking along the best path, applying byte fallback to unknown characters."""
        text = "\0".join(words.to_pylist()) + "\0"
        word_sizes = pc.utf8_length(words).to_numpy() + 1
        edges = self._edges(text)
        last_piece = (
            self._relax_by_merges(edges, word_sizes)
            if self._model.is_bpe
            else self._relax_by_score(edges)
        )
        positions = _backtrack_path(
            self._lengths[last_piece], lengths_to_offsets(word_sizes)
        )
        ids = last_piece[positions[1:]]
        separators = np.searchsorted(positions, np.cumsum(word_sizes)) - 1
        is_unknown = ids == self._unknown
        data = np.frombuffer(text.encode(), np.uint8)
        is_unknown[separators] = False
        byte_offsets = character_offsets(data)[positions]
        # An unknown character expands to its bytes. Without byte fallback, a run of them becomes one unknown piece.
        counts = np.where(
            is_unknown,
            np.diff(byte_offsets) if self._spells else ~np.roll(is_unknown, 1),
            1,
        )
        counts[separators] = 0
        token_idx, byte_idx = segment_indices(counts)
        output_ids = np.where(
            is_unknown[token_idx],
            self._byte_ids[data[byte_offsets[token_idx] + byte_idx]],
            ids[token_idx],
        )
        return list_array(
            output_ids.astype(np.int32),
            lengths_to_offsets(counts)[np.append(0, separators)],
        )

    def _edges(self, text: str) -> _LatticeEdges:
        padded = (text + "\0" * self._width).encode("utf-32-le")
        suffix_array = build_suffix_array(
            np.frombuffer(padded, "<u4", len(text)), self._width
        )
        suffixes = np.ndarray(len(text), f"<U{self._width}", padded, strides=4)
        lower_bounds = np.searchsorted(suffixes, self._lowest, "left", suffix_array)
        piece_idx, match_idx = segment_indices(
            np.searchsorted(suffixes, self._highest, "right", suffix_array)
            - lower_bounds
        )
        starts = suffix_array[lower_bounds[piece_idx] + match_idx]
        ids = self._ids[piece_idx]
        unknown_starts = np.flatnonzero(
            np.bincount(starts[self._lengths[ids] == 1], minlength=len(text)) == 0
        )
        starts = np.append(starts, unknown_starts)
        ids = np.append(ids, np.full(len(unknown_starts), self._unknown))
        # Pack each edge into one integer so that edges sort by end position, then by descending length.
        lengths = self._lengths[ids]
        vocab_size = len(self._lengths)
        packed, ids = np.divmod(
            np.sort(((starts + lengths) * self._width - lengths) * vocab_size + ids),
            vocab_size,
        )
        ends = packed // self._width + 1
        return _LatticeEdges(ends - self._lengths[ids], ends, ids)

    def _relax_by_score(self, edges: _LatticeEdges) -> np.ndarray:
        scores = list(self._model.scores)
        scores[self._unknown] = (
            min(scores[piece_id] for piece_id in self._ids) - UNKNOWN_PENALTY
        )
        best_score = [0.0] + [-inf] * edges.ends[-1]
        last_piece = [self._unknown] * (edges.ends[-1] + 1)
        for start, end, piece_id in zip(*map(memoryview, edges)):
            if best_score[start] + scores[piece_id] > best_score[end]:
                best_score[end], last_piece[end] = (
                    best_score[start] + scores[piece_id],
                    piece_id,
                )
        return np.array(last_piece)

    def _relax_by_merges(
        self, edges: _LatticeEdges, word_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the BPE path to each position.

        Exactly one edge into a position can follow its preceding piece: the single character, if no longer edge can.
        Longer edges span at least two positions, so all words are processed in lockstep, two positions at a time.
        """
        is_single_char = edges.ends - edges.starts == 1
        last_piece = np.append(self._unknown, edges.ids[is_single_char])
        starts, ends, ids = (column[~is_single_char] for column in edges)
        rounds = segment_indices(word_sizes)[1][ends - 1] // 2
        order = np.argsort(
            rounds.astype(np.min_scalar_type(word_sizes.max())), kind="stable"
        )
        for round_edges in np.split(order, np.flatnonzero(np.diff(rounds[order])) + 1):
            valid_edges = round_edges[
                self._stable.among(last_piece[starts[round_edges]], ids[round_edges])
            ]
            last_piece[ends[valid_edges]] = ids[valid_edges]
        return last_piece


def _backtrack_path(piece_lengths: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return the positions visited by repeatedly stepping back ``piece_lengths[position]`` from each word's end."""
    visited = np.zeros(len(piece_lengths), bool)
    positions = word_offsets[1:]
    visited[0] = True
    while len(positions):
        visited[positions] = True
        positions = positions - piece_lengths[positions]
        positions = positions[~visited[positions]]
    return np.flatnonzero(visited)


class _StablePairs(dict):
    """Caches whether BPE reproduces two pieces from their characters, keyed by ``left_id * vocab_size + right_id``."""

    def __init__(self, piece_texts: list[str], scores: list[float]) -> None:
        self._texts = piece_texts
        self._ranks = dict(zip(piece_texts, scores))

    def among(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs that are stable under BPE."""
        pair_keys = pa.array(
            left_ids * len(self._texts) + right_ids
        ).dictionary_encode()
        return np.fromiter(
            map(self.__getitem__, pair_keys.dictionary.to_numpy().tolist()), bool
        )[pair_keys.indices.to_numpy()]

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        left, right = (
            self._texts[piece_id] for piece_id in divmod(pair_key, len(self._texts))
        )
        self[pair_key] = is_stable = self._merged(left + right) == (
            [left, right] if left else [right]
        )
        return is_stable

    def _merged(self, text: str) -> list[str]:
        """Apply BPE: merge the best-ranked adjacent pair, leftmost on ties, until no pair forms a piece."""
        symbols, get_rank = list(text), self._ranks.get
        ranks = [get_rank(left + right, -inf) for left, right in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > -inf:
            idx = ranks.index(best_rank)
            symbols[idx] += symbols.pop(idx + 1)
            del ranks[idx]
            if idx > 0:
                ranks[idx - 1] = get_rank(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(symbols[idx] + symbols[idx + 1], -inf)
        return symbols
