"""Queries that run each operator with its production settings on the full tables in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import new_scratch_path
from reelmart.llm.archive import PageArchive, build_page_index
from reelmart.llm.contamination import ContaminationDetector
from reelmart.llm.language import train_language_identifier
from reelmart.llm.language_model import train_language_model
from reelmart.llm.near_duplicates import NearDuplicateDetector
from reelmart.llm.piece_models import SentencePieceModel
from reelmart.llm.pieces import tokenize
from reelmart.llm.substrings import SubstringDeduplicator
from reelmart.llm.tables import in_fold, read_table
from reelmart.llm.toxicity import ToxicityModel, train_toxicity
from reelmart.llm.urls import UrlRule, classify_urls
from reelmart.llm.warc import read_warc

# (held-out fold, number of folds) for each model. The held-out fold is used for testing and never for training.
TOXICITY_FOLD = (0, 5)
LANGUAGE_FOLD = (2, 4)
LANGUAGE_MODEL_FOLD = (2, 7)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def train_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the held-out fold."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return train_toxicity(read_table(spark, corpus_dir, "documents"), train_labels)


def load_piece_model(path: str | None = None) -> SentencePieceModel:
    """Load the SentencePiece model from ``path``, defaulting to ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return SentencePieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its prediction at a 0.5 threshold, and a held-out flag."""
    score = train_corpus_toxicity_model(spark, corpus_dir).score("text").alias("score")
    scored = read_table(spark, corpus_dir, "documents").select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether its label was held out."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    prediction = train_language_identifier(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return tokenize(
        read_table(spark, corpus_dir, "documents"), load_piece_model(model_path)
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the default vocabulary."""
    return classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages in ``output_dir/store``, export them as WARC files to ``output_dir/warc``, and index those.

    ``output_dir`` defaults to a new scratch directory on shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "archive")
    PageArchive.of_pages(
        read_table(spark, corpus_dir, "pages"), f"{output_dir}/store"
    ).export(f"{output_dir}/warc")
    return build_page_index(read_warc(spark, f"{output_dir}/warc"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return SubstringDeduplicator().find(read_table(spark, corpus_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return NearDuplicateDetector().classes(read_table(spark, corpus_dir, "documents"))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and include a digest of the matched items."""
    report = ContaminationDetector().report(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    item_columns = F.size("items").cast("long").alias("n_items"), F.sha2(
        items_csv, 256
    ).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under the log-bilinear and unigram models, and a held-out flag."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)
