"""Detect near-duplicate embeddings using a flat, sharded proximity graph.

1. Assign each distinct vector to the shards of its nearest cluster centres.
2. Build a robust-pruned graph per shard and merge each vector's adjacency lists.
3. Within each shard, run a range-expanding greedy search for each vector over the merged lists.
4. Form candidate groups from the connected components of the search results across all shards.
   Compare all pairs within each group in double precision, in tiles of bounded size.
5. Audit recall by comparing a sample of vectors (*probes*) with all others by brute force. Each
   probe with no link gets a synthetic neighbour at the threshold, which the index must also find.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetprint.llm.components import connected_components
from fleetprint.llm.keys import deduplicate_by_id, salted_join, get_shuffle_partitions
from fleetprint.llm.links import deduplicate_by_digest, assign_components, link_tiles
from fleetprint.llm.proximity_graph import (
    NO_EDGE,
    GraphSettings,
    build_graph,
    kmeans,
    range_search,
)
from fleetprint.llm.words import ranges
from fleetprint.sources.tables import create_local_df
from fleetprint.storage import materialize, materialize_parquet

log = logging.getLogger(__name__)

# Maximum centroids per codebook. A cluster centre is the sum of one centroid from each codebook,
# so the data sent to the executors grows only logarithmically with the number of shards.
_CODEBOOK_SIZE = 256

# Search this far below the threshold to allow for rounding error and bridge small gaps.
_SIMILARITY_MARGIN = 0.02
_AUDIT_BLOCK_ROWS = 2048
_ASSIGNMENTS_PER_BATCH = 16_384

# Oversample so that very small samples still get the requested number of rows.
_EXTRA_SAMPLES = 64


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.95,
    sample_rows: int = 16_384,
    audit_rows: int = 2048,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and mark one per component to keep.

    Vectors that are null, empty, all zero, or contain a null or non-finite element are never
    linked, nor are vectors of different dimensions. Rows with a null ``vec_id`` are dropped, and
    rows that share an id are deduplicated, keeping the greatest vector. Other columns are ignored,
    and empty input produces an empty result.

    Args:
        embeddings: DataFrame with ``vec_id`` and ``embedding`` columns.
        threshold: Minimum cosine similarity for a link. Pairs below it are never linked.
        settings: Graph index parameters.
        min_recall: Minimum audited recall. The index is rebuilt with double the overlap and beam
            width until it is met, falling back to all-pairs comparison once that costs no more.
        sample_rows: Maximum number of vectors used to fit cluster centres. All vectors are indexed.
        audit_rows: Maximum number of vectors to audit. Where possible, they are held out from the
            training sample, whose vectors are easier to route than the rest.

    Returns:
        One row per vector with ``vec_id``; ``n_links``, the number of directly linked vectors;
        ``component_id``, the smallest ``vec_id`` in its connected component; ``kept``, whether
        ``vec_id`` equals ``component_id``; and ``audit_recall``, the lower of the mean recall of
        the audited vectors' true links and the recall of synthetic neighbours. Synthetic
        neighbours are not counted in any other column.
    """
    if min(sample_rows, audit_rows) < 1:
        raise ValueError("sample_rows and audit_rows must be at least 1.")
    vectors = _prepare_vectors(embeddings)
    distinct = deduplicate_by_digest(vectors)
    n_distinct = distinct.count()
    n_samples = sample_rows + audit_rows
    sample_key = pmod(xxhash64("id"), lit(max(n_distinct, 1)))
    sampled = distinct.where(sample_key < 2 * n_samples + _EXTRA_SAMPLES).select(
        "id", "vector"
    )
    sampled = sampled.orderBy(sample_key, "id").limit(n_samples).toArrow()
    training_sample = sampled[:sample_rows]
    probes = sampled[-audit_rows:]
    ground_truth = _true_partners(distinct, probes, threshold)
    synthetic = _generate_synthetic_neighbours(
        distinct, probes, ground_truth, threshold
    )
    synthetic_pairs = synthetic.toArrow()
    index_vectors = distinct.drop("digest").unionByName(
        synthetic.drop("probe", "probe_vector")
    )

    while True:
        n_shards = math.ceil(n_distinct * settings.overlap / settings.shard_rows)
        codebooks = _fit_codebooks(training_sample, n_shards)
        # Skip building the index if shard routing alone separates too many synthetic pairs.
        recall = _routed_together(synthetic_pairs, codebooks, settings.overlap)
        if recall >= min_recall:
            groups = _find_candidate_groups(
                index_vectors, codebooks, threshold, settings
            )
            links = _compare_within_groups(distinct, groups, threshold, settings)
            recall = min(
                _recall(links, ground_truth),
                _measure_synthetic_recall(groups, synthetic),
            )
        if recall >= min_recall:
            break
        log.warning("The audit found a recall of only %.3f with %s.", recall, settings)
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
        if settings.overlap * settings.shard_rows >= n_distinct:
            dimension_groups = distinct.selectExpr(
                "id", "bigint(size(vector)) AS shard"
            )
            links = _compare_within_groups(
                distinct, dimension_groups, threshold, settings
            )
            recall = _recall(links, ground_truth)
            break

    result = assign_components(vectors, distinct, links).withColumn(
        "audit_recall", lit(recall)
    )
    return result.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``id, vector, digest`` row per id, with a null digest for invalid vectors."""
    vectors = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    hashes = (xxhash64(lit(seed), "vector") for seed in range(2))
    digest = when(is_valid, concat_ws(":", *hashes))
    return deduplicate_by_id(vectors, "id", "vector").withColumn("digest", digest)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaled by powers of two to keep squares finite."""
    values = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return L2-normalized vectors as float32, which is precise enough for routing and search."""
    values = _rescale_vectors(vectors)
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    return (values / np.where(norms > 0, norms, 1)).astype(np.float32)


def _pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, pa.ListArray]]:
    """Group ids and vectors by vector dimension."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    return {
        dim: (ids[dims == dim], vectors.filter(dims == dim)) for dim in np.unique(dims)
    }


def _fit_codebooks(sample: pa.Table, n_shards: int) -> list[np.ndarray]:
    """Fit residual quantization codebooks with about ``n_shards`` centroid combinations."""
    if not sample.num_rows:
        return [np.zeros((1, 1), np.float32)]
    residuals = _normalize_vectors(
        max((vectors for _, vectors in _group_by_dimension(sample).values()), key=len)
    )
    n_levels = max(math.ceil(math.log(n_shards, _CODEBOOK_SIZE)), 1)
    codebooks = []
    for _ in range(n_levels):
        codebooks.append(kmeans(residuals, math.ceil(n_shards ** (1 / n_levels))))
        residuals = (
            residuals
            - codebooks[-1][_find_nearest_shards(residuals, codebooks[-1:], 1)[:, 0]]
        )
    return codebooks


def _find_nearest_shards(
    points: np.ndarray, codebooks: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return the indices of each point's nearest centres, using beam search over the codebooks."""
    batch_size = math.ceil(_ASSIGNMENTS_PER_BATCH / overlap)
    if len(points) > batch_size:
        batches = np.split(points, range(batch_size, len(points), batch_size))
        return np.vstack(
            [_find_nearest_shards(batch, codebooks, overlap) for batch in batches]
        )

    rows = np.arange(len(points))[:, None]
    shards = np.zeros((len(points), 1), np.int64)
    residuals = points[:, None, :]
    for codebook in codebooks:
        squared_norms = (residuals**2).sum(axis=2, keepdims=True) + (
            codebook**2
        ).sum(axis=1)
        distances = (squared_norms - 2 * residuals @ codebook.T).reshape(
            len(points), -1
        )
        paths, codes = np.divmod(distances.argsort(axis=1)[:, :overlap], len(codebook))
        shards = shards[rows, paths] * len(codebook) + codes
        residuals = residuals[rows, paths] - codebook[codes]
    return shards


def _find_candidate_groups(
    distinct: DataFrame,
    codebooks: list[np.ndarray],
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return ``id, shard`` for vectors with a neighbour in range, with one shard per component."""
    assigned = _with_shard_assignments(
        distinct, _assign_shards(distinct, codebooks, settings.overlap), settings
    )
    graph = _build_merged_graph(_explode_shard_assignments(assigned), settings).hint(
        "shuffle_hash"
    )
    search = partial(
        _search_tile, radius=threshold - _SIMILARITY_MARGIN, beam=settings.beam
    )
    candidate_links = link_tiles(
        _explode_shard_assignments(assigned.join(graph, "id")), search
    )
    members = connected_components(candidate_links.select("id", "root")).toDF(
        "id", "shard"
    )
    return members.union(members.selectExpr("shard AS id", "shard").distinct())


def _compare_within_groups(
    distinct: DataFrame, groups: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Compare all vector pairs within each group and return the per-tile results."""
    members = _explode_shard_assignments(
        _with_shard_assignments(distinct, groups, settings)
    )
    return link_tiles(members, partial(_compare_tile, threshold=threshold))


def _assign_shards(
    distinct: DataFrame, codebooks: list[np.ndarray], overlap: int
) -> DataFrame:
    """Return an ``id, shard`` row for each of a vector's nearest centres."""

    def route(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(_find_nearest_shards(_normalize_vectors(vectors), codebooks, overlap))
        )

    # Vectors of other dimensions are truncated or padded for routing only, and get separate shards.
    dim = codebooks[0].shape[1]
    resized = F.slice(concat("vector", array_repeat(lit(0).cast("float"), dim)), 1, dim)
    assignments = distinct.withColumn(
        "centre", explode(arrow_udf(route, "array<bigint>")(resized))
    )
    return materialize_parquet(
        assignments.select("id", xxhash64("centre", size("vector")).alias("shard"))
    )


def _with_shard_assignments(
    distinct: DataFrame, assignments: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Add a ``seats`` column listing each vector's shards and the number of blocks in each shard.

    Shard sizes are computed from ids only, so vectors are not replicated until block assignment.
    """
    shard_sizes = materialize(assignments.groupBy("shard").count())
    n_blocks = ceil(col("count") / (2 * settings.shard_rows)).alias("n_blocks")
    shards_by_id = (
        salted_join(assignments, shard_sizes, "shard", "count", spread_by="id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("shard", n_blocks))).alias("seats"))
    )
    return materialize_parquet(
        distinct.drop("digest").join(shards_by_id.hint("shuffle_hash"), "id")
    )


def _explode_shard_assignments(assigned: DataFrame) -> DataFrame:
    """Return one row per vector and shard, pairing its ``block`` with every block in the shard."""
    n_blocks = col("n_blocks")
    blocks = transform(sequence(lit(0), n_blocks - 1), lambda k: xxhash64("shard", k))
    block = xxhash64("shard", pmod(xxhash64("id", "shard"), n_blocks))
    return (
        assigned.select("*", inline("seats"))
        .withColumns({"block": block, "partners": blocks})
        .drop("seats", "shard", "n_blocks")
    )


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return each vector's ``neighbours`` across all shards and the blocks it is a medoid of."""

    def build_block_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        edges, medoids = build_graph(
            _normalize_vectors(block["vector"].combine_chunks()), settings
        )
        offsets = np.append(0, np.cumsum((edges != NO_EDGE).sum(axis=1))).astype(
            np.int32
        )
        neighbours = pa.ListArray.from_arrays(offsets, ids[edges[edges != NO_EDGE]])
        medoid_of = pa.array(
            block["block"].to_numpy(), mask=~np.isin(ids, ids[medoids])
        )
        return pa.table({"id": ids, "neighbours": neighbours, "medoid_of": medoid_of})

    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return (
        members.select("block", "id", "vector")
        .repartition(get_shuffle_partitions(members), "block")
        .groupBy("block")
        .applyInArrow(
            build_block_graph, "id bigint, neighbours array<bigint>, medoid_of bigint"
        )
        .groupBy("id")
        .agg(
            merged_neighbours.alias("neighbours"),
            collect_list("medoid_of").alias("medoid_of"),
        )
    )


def _search_tile(
    members: pa.StructArray,
    left: np.ndarray,
    right: np.ndarray,
    radius: float,
    beam: int,
) -> np.ndarray:
    """Return a mask of the tile's left-right pairs found by range search in either direction."""
    medoid_of = members.field("medoid_of")
    in_tile = np.isin(medoid_of.flatten(), members.field("block"))
    medoids = medoid_of.value_parent_indices().to_numpy()[in_tile]
    points = _normalize_vectors(members.field("vector"))
    in_range = range_search(points, _local_edges(members), medoids, radius, beam)
    return (in_range | in_range.T)[np.ix_(left, right)]


def _compare_tile(
    members: pa.StructArray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the tile's left-right pairs that meet the cosine similarity threshold."""
    vectors = _rescale_vectors(members.field("vector"))
    return _pairwise_cosine_similarity(vectors[left], vectors[right]) >= threshold


def _local_edges(members: pa.StructArray) -> np.ndarray:
    """Map the merged adjacency lists to tile-local indices, dropping edges that leave the tile."""
    neighbours = members.field("neighbours")
    targets = pd.Index(members.field("id").to_numpy()).get_indexer(
        neighbours.flatten().to_numpy()
    )
    in_tile = targets >= 0
    sources = neighbours.value_parent_indices().to_numpy()[in_tile]
    degrees = np.bincount(sources, minlength=len(members))
    edges = np.full((len(members), max(degrees.max(), 1)), NO_EDGE)
    edges[ranges(np.zeros_like(degrees), degrees)] = targets[in_tile]
    return edges


def _true_partners(
    distinct: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Count true neighbours by brute force, returning ``id, n_true`` for probes that have any."""
    probes_by_dim = {
        dim: (ids, _rescale_vectors(vectors))
        for dim, (ids, vectors) in _group_by_dimension(probes).items()
    }
    broadcast_probes = distinct.sparkSession.sparkContext.broadcast(probes_by_dim)

    def count_block_matches(block: pa.Table) -> Iterator[pa.RecordBatch]:
        for dim, (ids, vectors) in _group_by_dimension(block).items():
            if dim in broadcast_probes.value:
                probe_ids, probe_vectors = broadcast_probes.value[dim]
                is_match = (
                    _pairwise_cosine_similarity(
                        probe_vectors, _rescale_vectors(vectors)
                    )
                    >= threshold
                )
                counts = (is_match & (probe_ids[:, None] != ids)).sum(axis=1)
                yield pa.record_batch({"id": probe_ids, "n": counts}).filter(counts > 0)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
                yield from count_block_matches(
                    pa.table(batch[start : start + _AUDIT_BLOCK_ROWS])
                )

    partial_counts = distinct.select("id", "vector").mapInArrow(
        count_matches, "id bigint, n bigint"
    )
    return materialize(partial_counts.groupBy("id").agg(F.sum("n").alias("n_true")))


def _generate_synthetic_neighbours(
    distinct: DataFrame, probes: pa.Table, ground_truth: DataFrame, threshold: float
) -> DataFrame:
    """Generate a ``vector`` at the threshold, with an unused ``id``, for each unmatched ``probe``.

    This ensures every probe contributes to the audit, even if the data has few near-duplicates.
    """
    unmatched = probes.filter(
        ~np.isin(probes["id"].to_numpy(), ground_truth.toArrow()["id"].to_numpy())
    )
    rows = []
    unused_ids = iter(_find_unused_ids(distinct, len(unmatched)))
    for ids, vectors in _group_by_dimension(unmatched).values():
        points = _normalize_vectors(vectors)
        # Seed from the data so the noise is uncorrelated with how the vectors were generated.
        noise = np.random.default_rng(points[0].view(np.uint32)).normal(
            size=points.shape
        )
        noise -= (noise * points).sum(axis=1, keepdims=True) * points
        noise /= np.maximum(
            np.linalg.norm(noise, axis=1, keepdims=True), np.finfo(float).tiny
        )
        neighbours = threshold * points + math.sqrt(max(1 - threshold**2, 0)) * noise
        rows += zip(ids.tolist(), points.tolist(), neighbours.tolist(), unused_ids)
    schema = "probe bigint, probe_vector array<float>, vector array<float>, id bigint"
    return materialize_parquet(
        create_local_df(distinct.sparkSession, rows, schema).withColumn(
            "copies", lit(0)
        )
    )


def _find_unused_ids(distinct: DataFrame, n_ids: int) -> range:
    rng = np.random.default_rng(0)
    while True:
        start = int(rng.integers(2**62))
        if distinct.where(col("id").between(start, start + n_ids)).isEmpty():
            return range(start, start + n_ids)


def _routed_together(
    pairs: pa.Table, codebooks: list[np.ndarray], overlap: int
) -> float:
    """Return the fraction of synthetic pairs of the codebook dimension that share a shard."""
    dims = pairs["vector"].combine_chunks().value_lengths().to_numpy()
    pairs = pairs.filter(dims == codebooks[0].shape[1])
    if not pairs.num_rows:
        return 1.0
    pair_vectors = (
        _normalize_vectors(pairs[name].combine_chunks())
        for name in ("probe_vector", "vector")
    )
    probe_shards, neighbour_shards = (
        _find_nearest_shards(points, codebooks, overlap) for points in pair_vectors
    )
    return float(
        np.mean([np.isin(a, b).any() for a, b in zip(probe_shards, neighbour_shards)])
    )


def _measure_synthetic_recall(groups: DataFrame, synthetic: DataFrame) -> float:
    """Return the fraction of synthetic neighbours in the same candidate group as their probe."""
    n_synthetic = synthetic.count()
    pair_ids = synthetic.select("probe", explode(array("probe", "id")).alias("id"))
    matched_pairs = (
        groups.join(broadcast(pair_ids), "id")
        .groupBy("probe", "shard")
        .count()
        .where("count = 2")
    )
    return round(matched_pairs.count() / n_synthetic, 6) if n_synthetic else 1.0


def _recall(links: DataFrame, ground_truth: DataFrame) -> float:
    n_audited = ground_truth.count()
    recall_sum = F.sum(col("n_partners") / col("n_true"))
    total = links.join(broadcast(ground_truth), "id").agg(recall_sum).first()[0] or 0.0
    return round(total / n_audited, 6) if n_audited else 1.0
