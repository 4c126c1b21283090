"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace
from reelmart.operators.joins import lookup_join

# While the seed is unchanged, a component's minimum-hash node absorbs one more hop of neighbors per step.
STEPS_PER_SEED = 4


def connected_components(
    edges_df: DataFrame, output_scratch: ScratchSpace | None = None
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a ``component``, the id of an arbitrary member.

    ``edges_df`` has two id columns. In each step, every node merges into the node with the smallest hash among
    itself and its neighbors. Each new hash shrinks any graph by a constant factor, so even a long chain takes a
    logarithmic number of progressively smaller steps, each of which is materialized to shared storage. Pass
    ``output_scratch`` to store the labels there and clean them up later.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        edges_df = scratch.keep(_canonicalize_edges(edges_df.toDF("a", "b")))
        mappings = []
        while not edges_df.isEmpty():
            mappings.append(
                scratch.keep(
                    _choose_merge_targets(
                        edges_df, seed=len(mappings) // STEPS_PER_SEED
                    )
                )
            )
            edges_df = scratch.keep(_contract_edges(edges_df, mappings[-1]))
        labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
        for mapping_df in reversed(mappings):
            resolved_df = lookup_join(
                mapping_df,
                labels_df.toDF("component", "final"),
                "component",
                spread_by="node",
            )
            labels_df = resolved_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return (output_scratch or ScratchSpace(edges_df.sparkSession)).keep(labels_df)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64("a", F.lit(seed))
    hash_b = F.xxhash64("b", F.lit(seed))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("target", "rank").alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabeled_df = lookup_join(
        edges_df, mapping_df.toDF("a", "new_a"), "a", spread_by="b"
    )
    relabeled_df = lookup_join(
        relabeled_df,
        mapping_df.toDF("b", "new_b"),
        "b",
        spread_by="a",
        profile=edges_df,
    )
    return _canonicalize_edges(relabeled_df.select("new_a", "new_b").toDF("a", "b"))
