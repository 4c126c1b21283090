"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample. The sample's suffix
automaton finds each longest match in one transition per byte. Encoding a phrase takes ``log2(sample length)`` bits, so
the phrase count estimates the text's cross-entropy, and the language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    concat_text_bytes,
    list_array,
    apply_text_udf,
    segment_indices,
    struct_array,
)
from reelmart.llm.words import WordBatch

UNDETERMINED_LANGUAGE = "und"
# Texts are split into blocks of this many bytes for vectorised parsing. Phrases never cross a block boundary.
BLOCK_BYTES = 512
EXCERPT_CHARS = 160


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts the substrings of a sample. State 0 means no match and has no outgoing transitions."""

    symbols: np.ndarray
    openings: np.ndarray
    moves: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton online (Blumer et al., 1985), with at most two states per byte."""
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        return cls._tabulated(transitions, len(sample))

    @classmethod
    def _tabulated(
        cls, transitions: list[dict[int, int]], sample_bytes: int
    ) -> SuffixAutomaton:
        """Build a dense transition table with one column per distinct sample byte and column 0 for all other bytes."""
        symbols = np.zeros(256, np.uint8)
        symbols[list(transitions[0])] = np.arange(1, len(transitions[0]) + 1)
        table = np.zeros(
            (len(transitions), len(transitions[0]) + 1),
            np.min_scalar_type(len(transitions)),
        )
        for state, targets in enumerate(transitions):
            for byte, target in targets.items():
                table[state, symbols[byte]] = target
        root_transitions, table[0] = table[0].astype(np.intp), 0
        return cls(symbols, root_transitions, table, sample_bytes)

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes. A byte absent from the sample is its own phrase."""
        states, phrase_counts = np.zeros((2, blocks.shape[1]), np.intp)
        for row in blocks:
            symbols = self.symbols.take(row)
            next_states = self.moves.take(states * self.moves.shape[1] + symbols)
            is_new_phrase = next_states == 0
            phrase_counts += is_new_phrase
            states = next_states + is_new_phrase * self.openings.take(symbols)
        return phrase_counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its confidence ``score`` from 0 to 1, and ``bits_per_byte`` for a full text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by ascending language name.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return apply_text_udf(
            self._identify, F.make_valid_utf8(text), schema, limit=2 << 20
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, offsets = concat_text_bytes(_normalise_texts(texts))
        text_lengths = np.maximum(np.diff(offsets), 1)
        bits = (
            self._code_lengths(data, offsets)
            if self.automata
            else np.zeros((1, len(texts)))
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_undetermined = ~has_letter | (not self.automata)
        # Random variation in phrase counts grows with the square root of the text length, so scale the margins by it.
        odds = np.exp2((bits.min(axis=0) - bits) / np.sqrt(text_lengths))
        labels = pa.array([UNDETERMINED_LANGUAGE, *self.automata])
        return struct_array(
            lang_pred=labels.take(
                np.where(is_undetermined, 0, bits.argmin(axis=0) + 1)
            ),
            score=np.where(is_undetermined, 0, 1 / odds.sum(axis=0)),
            bits_per_byte=pa.array(
                bits.min(axis=0) / text_lengths, mask=is_undetermined
            ),
        )

    def _code_lengths(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each text under each language."""
        text_lengths = np.diff(offsets)
        text_idx, block_idx = segment_indices(-(-text_lengths // BLOCK_BYTES))
        block_lengths = np.minimum(
            text_lengths[text_idx] - block_idx * BLOCK_BYTES, BLOCK_BYTES
        )
        blocks = np.zeros((len(text_idx), BLOCK_BYTES), np.uint8)
        blocks[np.arange(BLOCK_BYTES) < block_lengths[:, None]] = np.frombuffer(
            data, np.uint8
        )
        blocks = np.ascontiguousarray(blocks.T)
        bits = []
        for automaton in self.automata.values():
            # Samples never contain the zero byte, so each padding byte adds exactly one phrase to subtract.
            phrase_counts = automaton.phrases(blocks) - (BLOCK_BYTES - block_lengths)
            bits.append(
                np.bincount(text_idx, phrase_counts, len(text_lengths))
                * np.log2(automaton.sample_bytes + 256)
            )
        return np.array(bits)


def train_language_identifier(
    docs: DataFrame, *, excerpts: int = 200, max_languages: int = 200
) -> LanguageIdentifier:
    """Train an identifier on a sample of at most ``excerpts`` passages of ``EXCERPT_CHARS`` characters per ``lang``.

    Each passage comes from a different text; a hash of ``text`` determines which texts are sampled and at what offset.
    Rows with a null language or no letters are ignored, duplicate texts count once, and no other columns are read.
    Raises ``ValueError`` for more than ``max_languages`` languages, which bounds the model size at a few megabytes
    per language.
    """
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    passage = F.make_valid_utf8(F.substring("text", start, EXCERPT_CHARS))
    passages = labelled.select(
        "lang", text_hash.alias("draw"), passage.alias("passage")
    )
    candidates = passages.mapInPandas(
        partial(_sample_partition_excerpts, count=excerpts), passages.schema
    ).distinct()
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = (
        ranked.where(F.col("rank") <= excerpts)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("passage")))
    )
    languages = sample.orderBy("lang").limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    samples = {
        lang: b" ".join(_normalise_texts(pa.array(texts)).to_pylist())
        for lang, texts in languages
    }
    return LanguageIdentifier(
        {lang: SuffixAutomaton.of(sample) for lang, sample in samples.items()}
    )


def _sample_partition_excerpts(
    batches: Iterator[pd.DataFrame], count: int
) -> Iterator[pd.DataFrame]:
    """Keep a partition's ``count`` lowest-hash distinct passages per language, to limit skew in the shuffle."""
    sampled = []
    for batch in batches:
        sampled = [
            pd.concat([*sampled, batch])
            .drop_duplicates()
            .sort_values("draw")
            .groupby("lang")
            .head(count)
        ]
    yield from sampled


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and tokenise each text, then rejoin its words with a single space before each."""
    words = WordBatch.of(pc.utf8_lower(texts))
    return pc.binary_join_element_wise(
        b" ", pc.binary_join(list_array(words.values, words.offsets), b" "), b""
    )
