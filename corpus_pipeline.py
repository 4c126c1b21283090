"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode a corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. Null and empty texts pass the filters and are treated as duplicates of each other, as are
identical rows. Extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.contamination import ContaminationDetector
from reelmart.llm.near_duplicates import NearDuplicateDetector
from reelmart.llm.pieces import tokenize
from reelmart.llm.queries import train_corpus_toxicity_model, load_piece_model
from reelmart.llm.steps import StepMaterializer
from reelmart.llm.substrings import SubstringDeduplicator
from reelmart.llm.tables import read_table
from reelmart.llm.toxicity import drop_toxic
from reelmart.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return NearDuplicateDetector().drop(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings from all but their first document, drop blank results and recompute ``n_chars``."""
    return (
        SubstringDeduplicator()
        .remove(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return ContaminationDetector().drop(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return tokenize(docs, load_piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage's is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_step = StepMaterializer(spark)
    for _, stage in STAGES:
        current_step = StepMaterializer(spark)
        with previous_step:
            docs, previous_step = (
                current_step.keep(stage(spark, docs, sf_dir)),
                current_step,
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
