"""Cluster near-duplicate documents with MinHash LSH, a sequential Bayesian test and exact verification.

Only a spanning set of edges is needed, so no step materialises all candidate pairs.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. The leader of each LSH bucket is its smallest set, and all buckets with the same leader form a
   candidate group. Every candidate pair falls in some group, and a text is shuffled once per group
   rather than once per band.
3. Groups are split into blocks of bounded size, and one task clusters each block together with its
   leader. This fully resolves small groups and merges large runs of near duplicates into one
   component.
4. In large groups, members outside the main component are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from starloom.llm.batches import apply_text_kernel, encode_utf8, rebatch_by_group
from starloom.llm.frames import (
    no_broadcast,
    with_unique_key,
    restore_columns,
    materialise,
)
from starloom.llm.minhash import MinHash
from starloom.operators.components import connected_components
from starloom.operators.skew import SALT_COLUMN, detect_hot_keys, salted_join, with_salt

BLOCK_SHINGLES = 1 << 19

# Each text counts as at least 1 / _BLOCK_TEXTS of a block, which bounds the texts per block.
_BLOCK_TEXTS = 1 << 10

# Counting a group's shingles costs about as much as replicating its texts to this many blocks.
_MIN_BLOCKS_TO_PRUNE = 4

_CHUNK_BYTES = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add each document's `n_shingles`, `component_id` and a `kept` flag for the representative.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct n-grams of `shingle_words` words, or a single shingle if it has fewer words. Two
    documents share an edge if the Jaccard similarity of their full sets is at least `threshold`.
    A component's id is its smallest `doc_id`, and that document is kept.

    A null or blank text has an empty set and matches nothing. Null ids sort last, and duplicate
    rows are kept once. Shingles are compared by 64-bit hashes. Every edge is verified exactly, and
    an edge exactly at the threshold is missed with a probability of at most `miss_probability`.
    """
    minhash = MinHash(threshold, shingle_words, miss_probability)
    df = with_unique_key(docs)
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = apply_text_kernel(
        lambda: minhash.sketch, sketch_schema, portion_bytes=_CHUNK_BYTES
    )
    sketches = materialise(
        df.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    )
    shared_fields = [first(field).alias(field) for field in ("n_shingles", "buckets")]
    unique_sketches = sketches.where("n_shingles > 0").groupBy("digest")
    unique_sketches = materialise(
        unique_sketches.agg(F.min("key").alias("key"), *shared_fields)
    )

    members = _build_candidate_groups(unique_sketches)
    candidates = members.select("key").distinct()
    texts = df.select("key", "text").join(no_broadcast(candidates), "key", "semi")
    components = _SimilaritySearch(
        minhash, materialise(texts), block_shingles
    ).components(members)

    first_key = coalesce("component", "key").alias("first_key")
    first_keys = materialise(
        unique_sketches.join(components, "key", "left").select("digest", first_key)
    )
    doc_ids = df.selectExpr("key AS first_key", "doc_id AS first_id")
    representatives = salted_join(first_keys, doc_ids, "first_key")
    assignments = salted_join(
        sketches.drop("buckets"), representatives, "digest", "left"
    )
    is_representative = coalesce("first_key", "key") == col("key")
    component_id = when(is_representative, col("doc_id")).otherwise(col("first_id"))
    clustered = df.join(no_broadcast(assignments), "key")
    return restore_columns(
        clustered, docs, "n_shingles", component_id=component_id, kept=is_representative
    )


def _build_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    """Return the members (`key`, `n_shingles`) of each `leader`'s non-singleton buckets."""
    entries = unique_sketches.select(
        "key", "n_shingles", explode("buckets").alias("bucket")
    )
    rank = shiftleft("n_shingles", 32) + F.hash("key")
    leaders = entries.groupBy("bucket").agg(
        min_by("key", rank).alias("leader"), count("*").alias("size")
    )
    leaders = materialise(leaders.where("size > 1").drop("size"))
    hot_buckets = detect_hot_keys(entries, "bucket")
    members = with_salt(entries, "bucket", dealt=hot_buckets).join(
        no_broadcast(with_salt(leaders, "bucket", copied=hot_buckets)),
        ["bucket", SALT_COLUMN],
    )
    return materialise(members.select("key", "n_shingles", "leader").distinct())


class _SimilaritySearch:
    """Clusters candidate groups in tiles of one or two blocks, each processed by a single task."""

    def __init__(self, minhash: MinHash, texts: DataFrame, block_shingles: int):
        self._minhash = minhash
        self._texts = texts
        self._load = greatest(col("n_shingles") / block_shingles, lit(1 / _BLOCK_TEXTS))

    def components(self, members: DataFrame) -> DataFrame:
        """Map every `key` with an edge to its `component`, identified by its smallest key."""
        block_counts = materialise(
            members.groupBy("leader").agg(ceil(F.sum(self._load)).alias("blocks"))
        )
        members = salted_join(members, block_counts, "leader")
        leader_blocks = when(col("key") == col("leader"), _index_sequence("blocks"))
        block = explode(leader_blocks.otherwise(array(_assign_block("blocks"))))
        tiles = members.withColumn("block", block).withColumn(
            "tile", xxhash64("leader", "block")
        )
        components = _find_connected_components(
            self._link(tiles.withColumn("component", col("key")))
        )
        if block_counts.where("blocks > 1").isEmpty():
            return components

        large_groups = (
            members.where("blocks > 1").drop("blocks").join(components, "key", "left")
        )
        large_groups = self._with_sides(
            large_groups.withColumn("component", coalesce("component", "key"))
        )
        should_prune = col("outer_blocks") > _MIN_BLOCKS_TO_PRUNE
        if not large_groups.where(should_prune).isEmpty():
            pruned = self._with_sides(self._thinned(large_groups.where(should_prune)))
            large_groups = large_groups.where(~should_prune).unionByName(pruned)
        edges = self._link(_build_cross_block_tiles(large_groups))
        return (
            components
            if edges.isEmpty()
            else _find_connected_components(edges.unionByName(components))
        )

    def _with_sides(self, members: DataFrame) -> DataFrame:
        """Add each group's largest component as `main`, with block counts for it and for the rest."""
        members = materialise(
            members.select("leader", "key", "n_shingles", "component")
        )
        loads = members.groupBy("leader", "component").agg(
            F.sum(self._load).alias("load")
        )
        group_stats = loads.groupBy("leader").agg(
            F.max(struct("load", "component")).component.alias("main"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        return salted_join(
            members, materialise(group_stats.where("outer_blocks > 0")), "leader"
        )

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Prune texts that share too few shingles with all other components combined.

        These texts cannot gain another edge. This eliminates groups caused by shared boilerplate.
        """
        minhash = self._minhash

        def list_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                shingles.view(np.int64) for shingles in minhash.shingle_sets(texts)
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        texts = (
            members.select("key", "n_shingles", "component")
            .distinct()
            .join(self._texts, "key")
        )
        shingled = texts.withColumn(
            "shingle", apply_text_kernel(lambda: list_shingles, "array<long>")
        )
        shingles = materialise(
            shingled.drop("text").withColumn("shingle", explode("shingle"))
        )
        is_shared = (F.min("component") < F.max("component")).alias("is_shared")
        shared_shingles = materialise(
            shingles.groupBy("shingle").agg(is_shared).where("is_shared")
        )
        counts = (
            salted_join(shingles, shared_shingles, "shingle")
            .groupBy("key", "n_shingles")
            .count()
        )
        candidates = counts.where(minhash.reaches(col("count"), col("n_shingles")))
        return members.join(candidates, "key", "semi")

    def _link(self, tiles: DataFrame) -> DataFrame:
        """Map each component (as `key`) that merges within a tile to the smallest id in the merge."""
        minhash = self._minhash

        def merge_components(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, "tile", "text", _CHUNK_BYTES):
                batch = batch.take(
                    np.unique(batch["key"].to_numpy(), return_index=True)[1]
                )
                old_labels = batch["component"].to_numpy()
                new_labels = minhash.merge(batch["text"].combine_chunks(), old_labels)
                is_merged = np.isin(new_labels, new_labels[new_labels != old_labels])
                yield pa.record_batch(
                    {"key": old_labels[is_merged], "component": new_labels[is_merged]}
                )

        assignments = materialise(tiles.select("tile", "key", "component"))
        tile_texts = salted_join(assignments, self._texts, "key").withColumn(
            "text", encode_utf8()
        )
        # Matching is expensive per byte, so fix the partition count to prevent AQE coalescing.
        num_partitions = int(
            tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        by_tile = tile_texts.repartition(num_partitions, "tile").sortWithinPartitions(
            "tile"
        )
        return materialise(
            by_tile.mapInArrow(merge_components, "key long, component long")
        )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each outer block with every other block; two main blocks are never paired."""
    is_main = col("component") == col("main")
    main_block = col("outer_blocks") + _assign_block("main_blocks")
    block = when(is_main, main_block).otherwise(_assign_block("outer_blocks"))
    partner_count = col("outer_blocks") + when(is_main, 0).otherwise(col("main_blocks"))
    pair = least("block", "partner"), greatest("block", "partner")
    return (
        members.withColumns({"block": block, "partner_count": partner_count})
        .withColumn("partner", explode(_index_sequence("partner_count")))
        .where("partner != block")
        .withColumn("tile", xxhash64("leader", *pair))
    )


def _find_connected_components(star_edges: DataFrame) -> DataFrame:
    """Merge overlapping star graphs, where each `key` has its star's smallest key as `component`."""
    parents = materialise(
        star_edges.groupBy("key").agg(F.min("component").alias("node"))
    )
    root_edges = salted_join(star_edges, parents, "key").selectExpr(
        "component AS a", "node AS b"
    )
    components = materialise(connected_components(root_edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    node_labels = salted_join(components, min_nodes, "component")
    labelled = salted_join(
        parents, node_labels.select("node", "smallest"), "node", "left"
    )
    return materialise(
        labelled.select("key", coalesce("smallest", "node").alias("component"))
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("key"), col(block_count_col))


def _index_sequence(length_col: str) -> Column:
    return sequence(lit(0), col(length_col) - 1)
