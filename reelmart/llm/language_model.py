"""Text scoring with a log-bilinear language model trained on the full corpus.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The network predicts
each token's symbol: end-of-text, one of the most frequent words, or a class of rarer words grouped by suffix hash.
Within a class, word probabilities use add-one smoothed corpus counts, with one slot reserved for unseen words. This
keeps the network at a fixed size while the vocabulary, which stays in a DataFrame, grows with the corpus.

Counts of frequent words are broadcast, which removes the hot keys from the join that looks up the remaining words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    list_array,
    flat_map_texts,
    lengths_to_offsets,
    apply_text_udf,
    iter_slices,
    struct_array,
)
from reelmart.llm.log_bilinear import LogBilinearModel
from reelmart.llm.steps import StepMaterializer
from reelmart.llm.words import WHITE_SPACE, WordBatch
from reelmart.operators.joins import lookup_join

# End-of-text symbol, also used as padding before the first word. Suffix classes are numbered next, then frequent words.
END_SYMBOL = 0
SUFFIX_BYTES = 3
# Longer words are never broadcast, so the number of broadcast words bounds the size of the broadcast.
MAX_FREQUENT_WORD_LENGTH = 64


@dataclass(frozen=True)
class SymbolTable:
    """The most frequent ``words`` and their ``counts``, in descending order. The first ``own`` get dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int
    classes: int

    def trigrams(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's two context symbols and target symbol, and each word's frequency rank (-1 if absent)."""
        unique_words, codes = words.encoded()
        ranks = pc.index_in(unique_words, self.words).fill_null(-1).to_numpy()
        suffixes = pc.binary_slice(
            unique_words, -SUFFIX_BYTES, 2**31
        ).dictionary_encode()
        classes = np.array(
            [
                zlib.crc32(suffix) % self.classes
                for suffix in suffixes.dictionary.to_pylist()
            ],
            int,
        )
        symbols = 1 + np.where(
            (ranks >= 0) & (ranks < self.own),
            self.classes + ranks,
            classes[suffixes.indices],
        )
        sequence = np.append(
            [END_SYMBOL, END_SYMBOL],
            np.insert(symbols[codes], words.offsets[1:], END_SYMBOL),
        )
        lag_2 = np.where(sequence[1:-1] == END_SYMBOL, END_SYMBOL, sequence[:-2])
        return np.stack([lag_2, sequence[1:-1], sequence[2:]], axis=1), ranks[codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a ``vocabulary`` of every training ``word`` and its ``count``, and a network over its symbols.

    A symbol's mass is the sum of ``count + 1`` over its words, treating end-of-text as a word.
    """

    vocabulary: DataFrame
    symbols: SymbolTable
    masses: np.ndarray
    network: LogBilinearModel
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

        ``score`` is the log10 probability of the full ``text``, and ``base_score`` is the same under a unigram model
        with add-one smoothing. ``n_known`` counts the tokens seen in training. A null text is treated as empty, so it
        has only the end-of-text token. Rows are scored independently, regardless of id, and other columns are ignored.
        """
        score_fn = partial(
            _score_texts,
            symbols=self.symbols,
            masses=self.masses,
            network=self.network,
            normalisers=self.network.log_normalisers(),
        )
        schema = "n_tokens long, n_known long, by_counts double, by_network double, rare array<binary>"
        scored = docs.select(
            "doc_id",
            apply_text_udf(score_fn, "text", schema, limit=2 << 20).alias("scored"),
        )
        with StepMaterializer(docs.sparkSession) as materializer:
            partial_scores = materializer.keep(
                scored.select(
                    F.monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
                )
            )
            rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
            matches_by_row = lookup_join(
                rare_words, self.vocabulary, "word", spread_by="row", how="inner"
            ).groupBy("row")
            rare_totals = matches_by_row.agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("by_rare"),
            )
            log_count_sum = F.col("by_counts") + F.coalesce("by_rare", F.lit(0))
            unigram_log_normaliser = math.log10(
                self.train_tokens + self.distinct_tokens + 1
            )
            result = partial_scores.join(rare_totals, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias(
                    "n_known"
                ),
                (log_count_sum - F.col("n_tokens") * unigram_log_normaliser).alias(
                    "base_score"
                ),
                (log_count_sum + F.col("by_network")).alias("score"),
            )
            return StepMaterializer(docs.sparkSession).keep(result)


def train_language_model(
    docs: DataFrame,
    *,
    own_symbols: int = 1023,
    classes: int = 1024,
    dimensions: int = 16,
    rounds: int = 4,
    broadcast_words: int = 100_000,
) -> LanguageModel:
    """Build the vocabulary and train the network on ``text``, using each row once. Null texts are treated as empty.

    Training runs for ``rounds`` rounds over disjoint splits of the corpus, each twice as large as the previous one. In
    each round, every task trains a local copy of the network and Spark averages their parameters, weighted by token
    count. If ``docs`` is empty, no tokens are known and the network stays untrained.
    """
    texts = docs.select("text")
    partial_counts = flat_map_texts(
        _count_words, texts, "word binary, count long", limit=4 << 20
    )
    vocabulary = StepMaterializer(docs.sparkSession).keep(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    short_words = vocabulary.filter(
        F.length("word").between(1, MAX_FREQUENT_WORD_LENGTH)
    )
    top_words = (
        short_words.orderBy(F.desc("count"), "word")
        .limit(max(broadcast_words, own_symbols))
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    symbols = SymbolTable(words, counts, min(own_symbols, len(words)), classes)
    masses, train_tokens, distinct_tokens = _compute_symbol_masses(vocabulary, symbols)
    network = LogBilinearModel.untrained(masses, dimensions)
    bucket = F.pmod(F.xxhash64("text"), F.lit(2**rounds - 1)) + 1
    for round_idx in range(rounds):
        network = _train_round(
            texts.filter(F.shiftright(bucket, round_idx) == 1), symbols, network
        )
    return LanguageModel(
        vocabulary, symbols, masses, network, train_tokens, distinct_tokens
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[dict]:
    """Count the occurrences of each word in a batch. The empty word represents the end-of-text token."""
    words, counts = (
        WordBatch.of(batch["text"], WHITE_SPACE).values.value_counts().flatten()
    )
    yield {
        "word": pa.concat_arrays([words, pa.array([b""])]),
        "count": np.append(counts, len(batch)),
    }


def _compute_symbol_masses(
    vocabulary: DataFrame, symbols: SymbolTable
) -> tuple[np.ndarray, int, int]:
    """Return each symbol's mass, the total training token count and the distinct training token count."""
    suffix = F.substring(
        "word", F.greatest(F.length("word") - SUFFIX_BYTES, F.lit(0)) + 1, SUFFIX_BYTES
    )
    symbol = F.when(F.length("word") == 0, END_SYMBOL).otherwise(
        F.crc32(suffix) % symbols.classes + 1
    )
    totals = vocabulary.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
    masses = np.append(
        np.ones(1 + symbols.classes, np.int64), symbols.counts[: symbols.own] + 1
    )
    for symbol_id, n_tokens, n_distinct in totals:
        masses[symbol_id] += (
            n_tokens if symbol_id == END_SYMBOL else n_tokens + n_distinct
        )
    for word, count in zip(symbols.words[: symbols.own].to_pylist(), symbols.counts):
        masses[zlib.crc32(word[-SUFFIX_BYTES:]) % symbols.classes + 1] -= count + 1
    return masses, sum(row[1] for row in totals), sum(row[2] for row in totals)


def _train_round(
    texts: DataFrame, symbols: SymbolTable, network: LogBilinearModel
) -> LogBilinearModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = replace(network, parameters=network.parameters.copy())
        n_tokens = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], limit=2 << 20):
                trigrams, _ = symbols.trigrams(
                    WordBatch.of(batch["text"][chunk], WHITE_SPACE)
                )
                local_network.learn(trigrams, np.random.default_rng(trigrams.sum()))
                n_tokens += len(trigrams)
        if n_tokens:
            n_rows = len(local_network.parameters)
            yield pa.record_batch(
                {
                    "row": range(n_rows),
                    "values": list(local_network.parameters),
                    "tokens": [n_tokens] * n_rows,
                }
            )

    partition_params = texts.mapInArrow(
        train_partition, "row long, values array<float>, tokens long"
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("values")), F.col("tokens").cast("double")
    )
    averaged = (
        partition_params.groupBy("row")
        .agg(vector_to_array(weighted_mean, "float32").alias("values"))
        .toArrow()
        .sort_by("row")
    )
    values = averaged["values"].combine_chunks().flatten().to_numpy()
    return (
        replace(network, parameters=values.reshape(network.parameters.shape))
        if len(values)
        else network
    )


def _score_texts(
    texts: pa.Array,
    symbols: SymbolTable,
    masses: np.ndarray,
    network: LogBilinearModel,
    normalisers: np.ndarray,
) -> pa.Array:
    """Compute each text's partial score, excluding the counts of its ``rare`` words, which are joined in later."""
    words = WordBatch.of(texts, WHITE_SPACE)
    trigrams, ranks = symbols.trigrams(words)
    log_probs = (
        network.scores(trigrams)
        - normalisers[trigrams[:, 0], trigrams[:, 1]]
        - np.log(masses)[trigrams[:, 2]]
    )
    is_rare, text_idx = ranks < 0, words.owners
    n_rare = np.bincount(text_idx[is_rare], minlength=len(texts))
    log_count_sum = np.bincount(
        text_idx[~is_rare], np.log10(symbols.counts + 1)[ranks[~is_rare]], len(texts)
    )
    return struct_array(
        n_tokens=words.counts + 1,
        n_known=words.counts - n_rare + (masses[END_SYMBOL] > 1),
        by_counts=log_count_sum + np.log10(masses[END_SYMBOL]),
        by_network=np.add.reduceat(log_probs, lengths_to_offsets(words.counts + 1)[:-1])
        / math.log(10),
        rare=list_array(words.values.filter(is_rare), lengths_to_offsets(n_rare)),
    )
