"""Shared helpers for similarity joins: link counts and components without materializing pairs.

Exact duplicates are first collapsed into one weighted member. Members are assigned to *blocks* of
bounded size, and a *tile* compares a block with itself or with one other block. Every pair belongs
to one tile, which returns one row per member: its link count and the smallest id reachable within
the tile. A large near-duplicate group is thus split into many small tasks, with no row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    min_by,
    struct,
)

from fleetprint.llm.components import connected_components
from fleetprint.llm.keys import salted_join, get_shuffle_partitions
from fleetprint.storage import materialize, materialize_parquet

# Maps a tile's members and its left and right indices to a boolean left-by-right link matrix.
TileComparator = Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Materialize the lowest-``id`` row per non-null ``digest``, with a ``copies`` count."""
    other_cols = [name for name in df.columns if name not in ("id", "digest")]
    return materialize_parquet(
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            *(min_by(name, "id").alias(name) for name in other_cols),
        )
    )


def link_tiles(members_df: DataFrame, comparator: TileComparator) -> DataFrame:
    """Return ``id, n_partners, n_links, root`` for each linked member of each tile.

    ``members_df`` must have ``id``, ``copies``, ``block``, any columns ``comparator`` reads, and
    ``partners``, the blocks to compare the member with. ``n_partners`` counts linked members and
    ``n_links`` sums their copies.

    Within-block comparisons run in the partition where the block is aggregated. Only members with
    partners in other blocks are shuffled a second time.
    """
    row_struct = struct(
        *(name for name in members_df.columns if name != "partners")
    ).alias("row")
    blocks_df = (
        members_df.repartition(get_shuffle_partitions(members_df), "block")
        .groupBy("block")
        .agg(collect_list(struct("partners", row_struct)).alias("all"))
    )
    partner = explode(array_distinct(flatten("all.partners")))
    candidates = F.filter(
        "all", lambda member: array_contains(member["partners"], col("partner"))
    )
    sides_df = blocks_df.withColumn("partner", partner).select(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        candidates["row"].alias("side"),
    )
    cross_block_df = (
        sides_df.filter("low != high")
        .repartition(get_shuffle_partitions(members_df), "low", "high")
        .groupBy("low", "high")
        .agg(flatten(collect_list("side")).alias("members"))
    )
    tiles_df = cross_block_df.select("members").union(
        sides_df.filter("low = high").select("side")
    )

    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    _compute_tile_links(tile.values, comparator)
                    for tile in batch["members"]
                ]
            )

    schema = "id bigint, n_partners bigint, n_links bigint, root bigint"
    return materialize(tiles_df.mapInArrow(compute_links, schema))


def assign_components(
    df: DataFrame, distinct_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Expand deduplicated tile results to ``id, n_links, component, kept`` for every row of ``df``.

    Rows with a null ``digest`` have no links.
    """
    link_counts_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components_df = materialize(
        distinct_df.join(link_counts_df, "id", "left")
        .join(connected_components(links_df.select("id", "root")), "id", "left")
        .selectExpr(
            "digest",
            "copies",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, id) AS component",
        )
    )
    linkable_df = df.select("id", "digest").filter("digest IS NOT NULL")
    null_digest_df = df.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component"
    )
    return (
        salted_join(linkable_df, components_df, "digest", "copies", spread_by="id")
        .select(*null_digest_df.columns)
        .union(null_digest_df)
        .withColumn("kept", col("id") == col("component"))
    )


def _compute_tile_links(
    members: pa.StructArray, comparator: TileComparator
) -> pa.RecordBatch:
    members = members.sort(by="id")
    ids, copies, block = (
        members.field(name).to_numpy() for name in ("id", "copies", "block")
    )
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(left, right)] = comparator(members, left, right)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    ids = ids[linked_indices]
    return pa.record_batch(
        {
            "id": ids,
            "n_partners": adjacency.sum(axis=1),
            "n_links": np.einsum("ij,j->i", adjacency, copies[linked_indices]),
            "root": ids[_find_component_roots(adjacency)],
        }
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        neighbour_roots = np.broadcast_to(roots, adjacency.shape).min(
            1, where=adjacency, initial=len(adjacency)
        )
        new_roots = np.minimum(roots, neighbour_roots)
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]
