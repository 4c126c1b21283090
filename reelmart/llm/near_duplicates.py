"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two texts are candidates if they share an LSH bucket (one band of their signatures), and are joined by an edge if their
exact similarity meets the threshold. A duplicate cluster is a connected component of that graph. Pairs within a bucket
are never enumerated, and bucket sizes are not capped:

1. Exact duplicates are collapsed into one text.
2. The most central member of each bucket is its hub, and the other members of a hub's buckets form its hub group. Each
   text is verified against its hubs. This takes linear time and resolves any number of near-duplicates of one original.
3. Only unmatched texts (``is_stray``), which failed verification against a hub, can add more edges. They are compared
   with the rest of the group in tiles (block pairs) of bounded size, and each tile returns only a spanning forest.
4. Oversized groups are first partitioned by an exact prefix filter, so texts sharing only boilerplate are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    list_array,
    lengths_to_offsets,
    apply_text_udf,
    iter_slices,
)
from reelmart.llm.shingles import ShingleSets
from reelmart.llm.steps import StepMaterializer, prefilter_by_keys
from reelmart.llm.words import mix64
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join

# Partition id for texts that may match on the hub's own shingles. Holds all texts if the hub group is not partitioned.
CORE = 0


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near-duplicates. With the defaults, a pair at the threshold shares a bucket with 99.99% probability."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    # Performance tuning only. A tile holds two blocks, each limited to roughly block_texts texts or block_bytes bytes.
    # Hub groups with more than crowd_texts members are partitioned.
    block_texts: int = 256
    block_bytes: int = 1 << 20
    crowd_texts: int = 4096

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

        Only ``doc_id`` and the full ``text`` are read. Null text is treated as empty, and texts with no words match
        only their exact duplicates. Repeated rows count as ordinary duplicates. ``class_id`` is null only if all ids
        in the cluster are null. Empty input yields no clusters.
        """
        return self._classified(docs).select(
            "doc_id", F.col("leader.doc_id").alias("class_id"), "class_size"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one full row per cluster, chosen by smallest id and then smallest text digest."""
        representatives = self._classified(docs).filter(
            F.col("leader") == _document_sort_key("doc_id", F.col("key"))
        )
        keyed_rows = docs.select(
            _document_sort_key("doc_id", _text_key()).alias("leader"),
            F.struct("*").alias("row"),
        )
        return (
            keyed_rows.dropDuplicates(["leader"])
            .join(representatives.select("leader").distinct(), "leader")
            .select("row.*")
        )

    def _classified(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select("doc_id", _text_key().alias("key"), "text")
        bucket_fn = partial(
            _compute_lsh_buckets,
            shingle_words=self.shingle_words,
            bands=self.bands,
            band_slots=self.band_slots,
        )
        with StepMaterializer(docs.sparkSession) as materializer:
            buckets = apply_text_udf(bucket_fn, "text", "array<long>").alias("buckets")
            sketches = materializer.keep(keyed_docs.select("doc_id", "key", buckets))
            edges = self._links(
                _assign_bucket_hubs(sketches, materializer), keyed_docs, materializer
            )
            components = connected_components(edges, materializer).toDF(
                "key", "component"
            )
            members = lookup_join(
                sketches.select("doc_id", "key"), components, "key", spread_by="doc_id"
            )
            members = materializer.keep(
                members.withColumn("component", F.coalesce("component", "key"))
            )
            representative = F.min(_document_sort_key("doc_id", F.col("key"))).alias(
                "leader"
            )
            clusters = members.groupBy("component").agg(
                representative, F.count("*").alias("class_size")
            )
            return StepMaterializer(docs.sparkSession).keep(
                lookup_join(members, clusters, "component", spread_by="doc_id")
            )

    def _links(
        self,
        hub_pairs: DataFrame,
        keyed_docs: DataFrame,
        materializer: StepMaterializer,
    ) -> DataFrame:
        """Return enough verified edges between distinct texts to connect every cluster."""
        verifier = _SimilarityVerifier(self.shingle_words, self.threshold)
        candidate_keys = hub_pairs.select(F.explode(F.array("key", "hub")).alias("key"))
        prefiltered = prefilter_by_keys(
            keyed_docs.select("key", "text"), candidate_keys, "key"
        ).dropDuplicates(["key"])
        texts = materializer.keep(
            prefiltered.join(candidate_keys.distinct(), "key", "left_semi")
        )
        hub_groups = hub_pairs.groupBy("hub").agg(
            (F.count("*") > self.crowd_texts).alias("is_crowded")
        )
        hubs = texts.toDF("hub", "hub_text").join(hub_groups, "hub")
        text_pairs = lookup_join(
            hub_pairs.join(texts, "key"),
            hubs,
            "hub",
            spread_by="key",
            profile=hub_pairs,
        )
        schema = (
            "key binary, hub binary, bytes long, is_stray boolean, parts array<long>"
        )
        checked_pairs = materializer.keep(
            text_pairs.mapInArrow(verifier.verify, schema)
        )
        tiles = (
            self._tiles(checked_pairs, materializer)
            .join(texts, "key")
            .groupBy("hub", "part", "low", "high")
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: verifier.connect(tile), "key binary, other binary"
        )
        return (
            checked_pairs.filter(~F.col("is_stray"))
            .select("key", "hub")
            .union(tile_edges)
        )

    def _tiles(
        self, checked_pairs: DataFrame, materializer: StepMaterializer
    ) -> DataFrame:
        """Hash each group partition into blocks, unmatched texts first. Pair blocks if either has unmatched texts."""
        members = checked_pairs.select(
            "key", "hub", "bytes", "is_stray", F.explode("parts").alias("part")
        )
        is_unmatched = F.col("is_stray")
        key_hash = F.xxhash64("key")
        block_fraction = F.least(
            F.greatest(F.col("bytes") / self.block_bytes, F.lit(1 / self.block_texts)),
            F.lit(1),
        )
        partitions = members.groupBy("hub", "part").agg(
            F.ceil(F.sum(F.when(is_unmatched, block_fraction))).alias("stray_blocks"),
            F.ceil(F.sum(F.when(is_unmatched, 0).otherwise(block_fraction))).alias(
                "settled_blocks"
            ),
            F.count("*").alias("texts"),
            F.bit_xor(key_hash).alias("roster"),
        )
        unresolved = materializer.keep(
            partitions.filter("stray_blocks > 0 AND texts > 1").dropDuplicates(
                ["hub", "roster"]
            )
        )
        unmatched_blocks = F.col("stray_blocks")
        matched_blocks = F.col("settled_blocks")
        block = F.when(is_unmatched, F.pmod(key_hash, unmatched_blocks)).otherwise(
            unmatched_blocks + F.pmod(key_hash, matched_blocks)
        )
        other_blocks = F.array_remove(
            F.sequence(
                F.lit(0),
                unmatched_blocks
                + F.when(is_unmatched, matched_blocks).otherwise(0)
                - 1,
            ),
            block,
        )
        partner_blocks = F.when(
            unmatched_blocks + matched_blocks == 1, F.array(block)
        ).otherwise(other_blocks)
        joined = lookup_join(
            members, unresolved, ["hub", "part"], spread_by="key", how="inner"
        )
        block_pairs = joined.select(
            "hub",
            "part",
            "key",
            "is_stray",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        return block_pairs.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )


def _compute_lsh_buckets(
    texts: pa.Array, shingle_words: int, bands: int, band_slots: int
) -> pa.Array:
    """Hash each band of each text's signature. Texts with no words get an empty list."""
    shingles = ShingleSets.of(texts, shingle_words)
    has_words = np.diff(shingles.offsets) > 0
    signatures = shingles.signatures(bands * band_slots)[has_words].reshape(
        -1, band_slots, bands
    )
    buckets = mix64(np.arange(bands, dtype=np.uint64))
    for slot in range(band_slots):
        buckets = mix64(buckets + signatures[:, slot])
    return list_array(
        buckets.ravel().view(np.int64), lengths_to_offsets(has_words * bands)
    )


def _assign_bucket_hubs(
    sketches: DataFrame, output_materializer: StepMaterializer
) -> DataFrame:
    """Pair each text's ``key`` with the ``hub`` of every hub group it belongs to.

    A bucket's hub is the member with the largest total bucket size, because an original collides with its
    near-duplicates more often than they collide with each other.
    """
    members = sketches.dropDuplicates(["key"]).select(
        "key", F.explode("buckets").alias("bucket")
    )
    with StepMaterializer(sketches.sparkSession) as materializer:
        bucket_sizes = materializer.keep(
            members.groupBy("bucket").count().filter("count > 1")
        )
        # Each text is in many buckets, so few buckets reach lookup_join's salting threshold. AQE handles the skew.
        centrality = F.sum("count").over(Window.partitionBy("key")).alias("reach")
        collisions = materializer.keep(
            prefilter_by_keys(members, bucket_sizes, "bucket")
            .join(bucket_sizes, "bucket")
            .select("bucket", "key", centrality)
        )
        hubs = materializer.keep(
            collisions.groupBy("bucket").agg(
                F.max(F.struct("reach", "key"))["key"].alias("hub")
            )
        )
        return output_materializer.keep(
            collisions.join(hubs, "bucket")
            .filter("key <> hub")
            .select("key", "hub")
            .distinct()
        )


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Verifies candidate pairs by computing the exact similarity of their full texts."""

    shingle_words: int
    threshold: float

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag texts that do not match their hub, and list the hub group partitions each text belongs to."""
        for batch in batches:
            for pairs in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], batch["hub_text"])
            ):
                texts = pa.concat_arrays(
                    [pairs["text"], pairs["hub_text"]]
                ).dictionary_encode()
                shingles = ShingleSets.of(texts.dictionary, self.shingle_words)
                index_pairs, is_oversized = (
                    texts.indices.to_numpy().reshape(2, -1).T,
                    pairs["is_crowded"].to_pylist(),
                )
                results = {
                    "key": pairs["key"],
                    "hub": pairs["hub"],
                    "bytes": pc.binary_length(pairs["text"]).cast(pa.int64()),
                    "is_stray": [
                        shingles.similarity(*pair) < self.threshold
                        for pair in index_pairs
                    ],
                    "parts": [
                        self._parts(shingles, *pair) if split else [CORE]
                        for pair, split in zip(index_pairs, is_oversized)
                    ],
                }
                yield pa.record_batch(results)

    def _parts(self, shingles: ShingleSets, text_idx: int, hub_idx: int) -> list[int]:
        novel_hashes, overlaps_hub = shingles.prefix(text_idx, hub_idx, self.threshold)
        return novel_hashes.view(np.int64).tolist() + [CORE] * overlaps_hub

    def connect(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of a tile's edges. Texts that matched the hub are already connected through it."""
        shingles = ShingleSets.of(tile["text"].combine_chunks(), self.shingle_words)
        is_unmatched = tile["is_stray"].to_numpy()
        is_candidate = shingles.similarity_bounds() >= self.threshold
        component = np.where(is_unmatched, np.arange(len(tile)), -1)
        edges = []
        for src in np.flatnonzero(is_unmatched):
            for dst in np.flatnonzero(
                is_candidate[src] & (component != component[src])
            ):
                if (
                    component[dst] != component[src]
                    and shingles.similarity(src, dst) >= self.threshold
                ):
                    component[component == component[dst]] = component[src]
                    edges.append((src, dst))
        src_indices, dst_indices = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "key": tile["key"].take(src_indices),
                "other": tile["key"].take(dst_indices),
            }
        )


def _text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _document_sort_key(id_column: str, text_key: Column) -> Column:
    """Build a sort key that orders rows by id (nulls last) and then by text key."""
    return F.struct(
        F.col(id_column).isNull().alias("is_nameless"),
        F.col(id_column).alias("doc_id"),
        text_key.alias("key"),
    )
