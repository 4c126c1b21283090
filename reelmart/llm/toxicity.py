"""A bag-of-subwords toxicity classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A word's embedding is the sum of its character n-gram embeddings, a text's embedding is the average over its words,
and a linear softmax layer maps that to a probability. The embeddings and the softmax layer are trained jointly. An
unseen misspelling still shares most of its n-grams with the original word.

Often only one word in a hundred is abusive, so only the n-grams most informative about the label get an embedding.
This stops noise from unrelated words from diluting the signal, and keeps the model small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    character_offsets,
    concat_text_bytes,
    list_array,
    flat_map_texts,
    lengths_to_offsets,
    apply_text_udf,
    segment_indices,
    struct_array,
)
from reelmart.llm.steps import StepMaterializer
from reelmart.llm.words import SpanHasher, WordBatch

NGRAM_LENGTHS = (3, 4, 5, 6)
# Smoothing term added to each text's word count, so that one ambiguous n-gram cannot flag a very short text as toxic.
NEUTRAL_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary's n-gram hashes, their embeddings, and a softmax layer over the clean and toxic classes."""

    ngrams: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, scoring the full text regardless of length.

        Null and empty texts get the same score as a text with no in-vocabulary n-grams.
        """
        return apply_text_udf(self._scores, text, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = (
            _NgramBags.of(texts, self.ngrams).times(self.vectors @ self.weights)
            + self.bias
        )
        return pa.array(_softmax(logits)[:, 1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 8000,
    vocabulary_size: int = 2048,
    dimensions: int = 16,
    epochs: int = 200,
) -> ToxicityModel:
    """Train on the full text of at most ``sample_size`` labelled documents, sampled by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other columns are
    ignored, as are rows with a null id or label. Duplicate ids are reduced to one example, which uses the maximum
    text and is toxic if any of its labels is. With no training examples, every text scores 0.1. At most
    ``sample_size * vocabulary_size`` feature values are collected to the driver for fitting.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with StepMaterializer(docs.sparkSession) as materializer:
        examples = materializer.keep(
            labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        ngrams, log_odds = _select_informative_ngrams(examples, vocabulary_size)
        bag = apply_text_udf(
            partial(_build_bag_lists, ngrams=ngrams),
            "text",
            "array<struct<ngram: int, share: float>>",
        )
        table = (
            examples.select("doc_id", "toxic", bag.alias("bag"))
            .toArrow()
            .sort_by("doc_id")
        )
    bags = _NgramBags.from_lists(table["bag"].combine_chunks(), len(ngrams))
    return ToxicityModel(
        ngrams,
        *_fit_classifier(
            bags, table["toxic"].to_numpy().astype(int), log_odds, dimensions, epochs
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below ``threshold``, preserving all columns and duplicates."""
    return docs.filter(model.score("text") < threshold)


@dataclass(frozen=True)
class _NgramBags:
    """A sparse text-by-n-gram matrix in COO format, holding n-gram counts normalised by smoothed word count."""

    texts: np.ndarray
    ngrams: np.ndarray
    shares: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> _NgramBags:
        words = WordBatch.of(texts)
        distinct_words, codes = words.encoded()
        word_indices, hashes = _hash_subwords(distinct_words)
        vocab_indices = (
            pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        text_indices, ngram_indices, counts = _occurrences(
            words.owners,
            codes,
            word_indices[vocab_indices >= 0],
            vocab_indices[vocab_indices >= 0],
        )
        return cls(
            text_indices,
            ngram_indices,
            counts / (words.counts[text_indices] + NEUTRAL_WORDS),
            (len(texts), len(vocabulary)),
        )

    @classmethod
    def from_lists(cls, lists: pa.Array, vocabulary_size: int) -> _NgramBags:
        ngrams, frequencies = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(
            lists.value_parent_indices().to_numpy(),
            ngrams,
            frequencies,
            (len(lists), vocabulary_size),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.texts, self.shares * column[self.ngrams], self.shape[0])
            for column in matrix.T
        ]
        return np.stack(sums, axis=1)

    def transposed(self) -> _NgramBags:
        return _NgramBags(self.ngrams, self.texts, self.shares, self.shape[::-1])


def _build_bag_lists(texts: pa.Array, ngrams: np.ndarray) -> pa.Array:
    bags = _NgramBags.of(texts, ngrams)
    entries = struct_array(
        ngram=bags.ngrams.astype(np.int32), share=bags.shares.astype(np.float32)
    )
    return list_array(
        entries, lengths_to_offsets(np.bincount(bags.texts, minlength=len(texts)))
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each subword (``<word>`` and its shorter character n-grams), sorted by word."""
    data, byte_offsets = concat_text_bytes(
        pc.binary_join_element_wise(b"<", words, b">", b"")
    )
    byte_values = np.frombuffer(data, np.uint8)
    char_starts = character_offsets(byte_values)
    word_offsets = np.searchsorted(char_starts, byte_offsets)
    lengths = np.diff(word_offsets)
    hasher = SpanHasher(byte_values.astype(np.uint64))
    word_index_arrays = [np.arange(len(words))]
    hashes = [hasher(byte_offsets[:-1], byte_offsets[1:])]
    for size in NGRAM_LENGTHS:
        word_indices, positions = segment_indices(
            np.where(lengths > size, lengths - size + 1, 0)
        )
        starts = word_offsets[word_indices] + positions
        word_index_arrays.append(word_indices)
        hashes.append(hasher(char_starts[starts], char_starts[starts + size]))
    word_indices = np.concatenate(word_index_arrays)
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], np.concatenate(hashes).view(np.int64)[order]


def _occurrences(
    text_indices: np.ndarray,
    codes: np.ndarray,
    word_indices: np.ndarray,
    ngram_indices: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Join each text's words to their n-grams and return the text index, n-gram index and count of each pair."""
    ngrams_per_word = np.bincount(word_indices, minlength=codes.max(initial=0) + 1)
    token_indices, positions = segment_indices(ngrams_per_word[codes])
    pairs, counts = np.unique(
        text_indices[token_indices] << 32
        | ngram_indices[
            lengths_to_offsets(ngrams_per_word)[codes][token_indices] + positions
        ],
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_ngram_documents(batch: pa.RecordBatch) -> Iterator[dict]:
    words = WordBatch.of(batch["text"])
    distinct_words, codes = words.encoded()
    word_indices, hashes = _hash_subwords(distinct_words)
    ngrams, inverse_indices = np.unique(hashes, return_inverse=True)
    text_indices, ngram_indices, _ = _occurrences(
        words.owners, codes, word_indices, inverse_indices
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    count = partial(np.bincount, minlength=len(ngrams))
    yield {
        "ngram": ngrams,
        "toxic": count(ngram_indices[is_toxic]),
        "clean": count(ngram_indices[~is_toxic]),
    }


def _select_informative_ngrams(
    examples: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` n-grams with the highest information gain, and the log odds ratio of each."""
    total_toxic, total_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    partial_counts = flat_map_texts(
        _count_ngram_documents,
        examples,
        "ngram long, toxic long, clean long",
        limit=1 << 18,
    )
    doc_counts = partial_counts.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    entropy = _entropy(toxic, clean) + _entropy(
        total_toxic - toxic, total_clean - clean
    )
    log_odds = F.log((toxic + 0.5) / (total_toxic + 1)) - F.log(
        (clean + 0.5) / (total_clean + 1)
    )
    top_ngrams = (
        doc_counts.orderBy(entropy, "ngram")
        .limit(count)
        .select("ngram", log_odds.alias("leaning"))
        .collect()
    )
    return np.array([row.ngram for row in top_ngrams], np.int64), np.array(
        [row.leaning for row in top_ngrams]
    )


def _entropy(toxic: Column, clean: Column) -> Column:
    return sum(
        F.when(
            class_count > 0, class_count * F.log((toxic + clean) / class_count)
        ).otherwise(0)
        for class_count in (toxic, clean)
    )


def _fit_classifier(
    bags: _NgramBags,
    labels: np.ndarray,
    log_odds: np.ndarray,
    dimensions: int,
    epochs: int,
) -> tuple[np.ndarray, ...]:
    """Jointly fit the embeddings, weights and bias with full-batch Adam, minimising cross-entropy plus weight decay.

    Each embedding is scaled by its n-gram's absolute log odds ratio, so weakly predictive n-grams are regularised most.
    """
    weight_decay, learning_rate = 0.2, 0.05
    scales = (100 * np.abs(log_odds) / np.abs(log_odds).max(initial=1))[:, None]
    rng = np.random.default_rng(0)
    targets = np.eye(2)[labels]
    embeddings = rng.normal(0, 0.01, (len(log_odds), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.log(targets.sum(axis=0) + (0.9, 0.1))
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (embeddings, weights, bias)
    ]
    for epoch in range(1, epochs + 1):
        errors = _softmax(bags.times(scales * embeddings @ weights) + bias) - targets
        ngram_gradients = scales * bags.transposed().times(errors)
        gradients = (
            ngram_gradients @ weights.T + weight_decay * embeddings,
            embeddings.T @ ngram_gradients + weight_decay * weights,
            errors.sum(axis=0),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            (embeddings, weights, bias), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-8)
            )
    return scales * embeddings, weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
