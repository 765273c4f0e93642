"""Detect near-duplicate texts with a Jaccard self-join on word shingles and a MinHash LSH forest.

Based on Bawa, Condie and Ganesan (2005). Each distinct text gets one label of MinHash bytes per
tree. Sorted by tree and label, the labels form the leaves of the forest's tries, and texts under
the same node are adjacent. The required common prefix is shortened until the target recall is met.
Texts that share a node at that depth are compared exactly.

Texts that quote a common passage or use a common template can make a node arbitrarily large. Both
sources of skew are pruned losslessly and in linear time before pairwise comparison, using the
shingles unique to each text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from fleetprint.llm.keys import deduplicate_by_id, salted_join
from fleetprint.llm.links import deduplicate_by_digest, assign_components, link_tiles
from fleetprint.llm.shingles import (
    TRIE_HEIGHT,
    MinHasher,
    pairwise_intersection_sizes,
    shingle_sets,
)
from fleetprint.llm.words import map_texts
from fleetprint.storage import materialize, materialize_parquet

# Target block size. A block holds fewer texts if they would exceed the shingle budget.
TEXTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 19


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.9999,
    trees: int = 32,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are runs of letters and digits, matched case-insensitively. A text shorter than a shingle
    only matches texts with the same words, and a text with no words only matches its duplicates,
    ignoring whitespace. Null texts never match. Rows with a null ``doc_id`` are dropped, and rows
    that share an id are deduplicated, keeping the greatest text. Other columns are ignored, and
    empty input produces an empty result.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Texts may be of any length.
        threshold: Minimum Jaccard similarity for a link. Pairs below it are never linked.
        shingle_words: Number of words per shingle.
        target_recall: Required recall for pairs exactly at the threshold. Recall is higher for
            more similar pairs.
        trees: Number of tries in the forest. More trees allow longer prefixes and therefore fewer
            comparisons.
        block_texts: Target number of texts per comparison block.

    Returns:
        One row per document with ``doc_id``; ``n_links``, the number of directly linked documents;
        ``class_id``, the smallest ``doc_id`` in its connected component; and ``kept``, whether
        ``doc_id`` equals ``class_id``.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError(
            "The threshold must lie in (0, 1] and the target recall in (0, 1)."
        )
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    texts = deduplicate_by_id(texts, "id", "text")
    sketches = _compute_sketches(texts, shingle_words, threshold, trees)
    distinct = deduplicate_by_digest(sketches)

    depth = select_prefix_depth(distinct, threshold, trees, target_recall)
    anchors = _assign_anchors(_find_colliding_leaves(distinct, depth))
    metadata = anchors.join(
        distinct.select("id", "copies", "n_shingles", "checksum"), "id"
    )
    candidates = materialize_parquet(texts.join(metadata.hint("shuffle_hash"), "id"))

    equivalents = _group_equivalent_candidates(candidates, shingle_words, threshold)
    groups = equivalents.groupBy("family").agg(
        F.min("id").alias("id"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("n_twins"),
    )
    representatives = materialize_parquet(
        candidates.drop("copies", "text").join(groups.hint("shuffle_hash"), "id")
    )

    def compare_tile(
        members: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = shingle_sets(members.field("text"), shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = pairwise_intersection_sizes(sets)[np.ix_(left, right)]
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )

    block_assignments = _assign_blocks(representatives, block_texts).hint(
        "shuffle_hash"
    )
    links = link_tiles(
        candidates.select("id", "text").join(block_assignments, "id"), compare_tile
    )
    links = _propagate_links_to_equivalents(links, representatives, equivalents)
    return assign_components(sketches, distinct, links).toDF(
        "doc_id", "n_links", "class_id", "kept"
    )


def select_prefix_depth(
    distinct: DataFrame, threshold: float, trees: int, target_recall: float
) -> int:
    """Return the maximum prefix length at which the forest meets the target recall.

    Recall is measured on the corpus itself: every text has a *probe*, a subset of its shingles that
    just meets the threshold, and ``probe_depth`` is the longest prefix they share in any tree. The
    prefix is shortened until both the measured and the theoretical recall meet the target.
    """
    depth_counts = dict(distinct.groupBy("probe_depth").count().collect())
    for depth in range(TRIE_HEIGHT, 0, -1):
        n_found = sum(
            count for probe_depth, count in depth_counts.items() if probe_depth >= depth
        )
        expected_recall = 1 - (1 - threshold**depth) ** trees
        if expected_recall >= target_recall and n_found >= target_recall * sum(
            depth_counts.values()
        ):
            return depth
    raise ValueError(
        f"{trees} trees cannot reach a recall of {target_recall}; use more."
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: float, trees: int
) -> DataFrame:
    """Compute each text's shingle set digest, size and checksum, MinHash labels and probe depth."""
    hasher = MinHasher(trees)

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        splits = [
            np.split(shingles, [math.ceil(threshold * len(shingles))])
            for shingles in sets
        ]
        minima = np.array(
            [[hasher.minima(probe), hasher.minima(rest)] for probe, rest in splits]
        )
        labels = hasher.labels(minima.min(axis=1))
        probe_labels = hasher.labels(minima[:, 0])
        prefix_matches = np.logical_and.accumulate(labels == probe_labels, axis=2)
        columns = {
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "n_shingles": [len(shingles) for shingles in sets],
            "checksum": np.array(
                [np.bitwise_xor.reduce(shingles) for shingles in sets]
            ).view(np.int64),
            "labels": list(labels.view(">i8")[..., 0].astype(np.int64)),
            "probe_depth": prefix_matches.sum(axis=2).max(axis=1),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = """struct<digest: binary, n_shingles: bigint, checksum: bigint, labels: array<bigint>,
        probe_depth: bigint>"""
    sketch = when(col("text").isNotNull(), map_texts(sketch_batch, "text", schema))
    return materialize_parquet(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )


def _find_colliding_leaves(distinct: DataFrame, depth: int) -> DataFrame:
    """Return ``id, node`` for leaves that may share their node at ``depth`` with another leaf.

    Leaves are evenly range-partitioned, so a node may span partitions. The first and last leaves of
    a batch cannot be compared with both neighbours and are always kept.
    """
    sort_cols = "tree", "label", "id"
    prefix = shiftright("label", 8 * (TRIE_HEIGHT - depth))
    forest = (
        distinct.select("id", posexplode("labels").alias("tree", "label"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("id", xxhash64("tree", prefix).alias("node"))
    )

    def find_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            same_node = np.concatenate([[True], nodes[1:] == nodes[:-1], [True]])
            yield batch.filter(same_node[:-1] | same_node[1:])

    return materialize(forest.mapInArrow(find_collisions, "id bigint, node bigint"))


def _assign_anchors(leaves: DataFrame) -> DataFrame:
    """Return ``id, nodes, anchor`` for each text that shares a node with another text.

    The anchor is the smallest id under any of those nodes. Near-duplicates usually share an anchor.
    """
    nodes = leaves.groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("n_leaves")
    )
    return (
        salted_join(
            leaves, materialize(nodes.filter("n_leaves > 1")), "node", "n_leaves", "id"
        )
        .groupBy("id")
        .agg(collect_list("node").alias("nodes"), F.min("first").alias("anchor"))
    )


def _group_equivalent_candidates(
    candidates: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``id, copies, family`` for candidates that can still meet the threshold.

    A shingle unique to one candidate lowers its similarity to all others, so texts with too many
    are dropped. Texts of equal size that differ only in such shingles are *equivalent*: equally
    similar to any third text. If they also match each other, they share a ``family`` key.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets(batch, shingle_words)]
        )

    shingle = explode(map_texts(extract_shingles, "text", "array<bigint>")).alias(
        "shingle"
    )
    unique_shingle_stats = (
        candidates.select("id", shingle)
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_private"),
            bit_xor("shingle").alias("private_checksum"),
        )
    )
    size = col("n_shingles")
    n_unique = col("n_private")
    equivalents_match = (size - n_unique) / (size + n_unique) >= threshold
    group_keys = (
        size,
        expr("checksum ^ private_checksum"),
        when(~equivalents_match, col("id")),
    )
    return materialize(
        candidates.join(unique_shingle_stats, "id", "left")
        .fillna(0)
        .filter((size - n_unique) / size >= threshold)
        .select("id", "copies", concat_ws(":", *group_keys).alias("family"))
    )


def _assign_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Return each member's ``copies``, ``block`` and ``partners`` (the blocks under its nodes).

    Texts with the same anchor are colocated in one block, so they are shuffled once rather than
    once per tree. Oversized anchor groups are split across several blocks.
    """
    weight = greatest("n_shingles", lit(SHINGLES_PER_BLOCK // block_texts))
    anchors = members.groupBy("anchor").agg(
        F.count("*").alias("n_followers"),
        ceil(F.sum(weight) / SHINGLES_PER_BLOCK).alias("n_blocks"),
    )
    block = xxhash64("anchor", pmod(xxhash64("id"), col("n_blocks"))).alias("block")
    anchor_members = salted_join(
        members, anchors, "anchor", "n_followers", spread_by="id"
    )
    assignments = materialize(
        anchor_members.select("id", "copies", block, explode("nodes").alias("node"))
    )

    node_blocks = assignments.groupBy("node").agg(
        collect_set("block").alias("blocks"), F.count("*").alias("n_leaves")
    )
    return (
        salted_join(
            assignments,
            node_blocks.filter("n_leaves > 1"),
            "node",
            "n_leaves",
            spread_by="id",
        )
        .groupBy("id", "copies", "block")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("partners"))
    )


def _propagate_links_to_equivalents(
    links: DataFrame, representatives: DataFrame, equivalents: DataFrame
) -> DataFrame:
    """Return ``id, n_links, root``, giving each text its representative's and in-group links."""
    external_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_outside"))
    groups = representatives.join(external_counts, "id", "left").selectExpr(
        "family",
        "n_twins",
        "id AS root",
        "copies + coalesce(n_outside, 0) AS n_in_reach",
    )
    propagated = salted_join(equivalents, groups, "family", "n_twins", spread_by="id")
    roots = links.selectExpr("id", "0L AS n_links", "root")
    return materialize(
        roots.union(propagated.selectExpr("id", "n_in_reach - copies", "root"))
    )
