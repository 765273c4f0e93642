"""A flat, robust-pruned proximity graph over one shard of unit vectors, for use inside tasks.

After Subramanya et al. (2019). All searches of a batch advance together, one hop per step. A
shard is small, so the state of the searches is a matrix of similarities, with ``UNSEEN`` wherever
a query has not reached a node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNVISITED = np.float32(-np.inf)
NO_EDGE = -1

_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class GraphSettings:
    """The shape of the index.

    Attributes:
        shard_rows: The number of vectors that a cluster shard is aimed at.
        overlap: In how many shards each vector lies.
        degree: The most edges that a node gets from one shard.
        alpha: An edge is pruned if a kept neighbour is this many times closer to its end.
        beam: How many of the nearest nodes a greedy search keeps in hand.
        medoids: The number of entry points of a shard.
    """

    shard_rows: int = 768
    overlap: int = 3
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    medoids: int = 16


def kmeans(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """At most ``k`` centroids by Lloyd's method, starting from the first points."""
    centroids = points[:k].copy()
    for _ in range(steps):
        nearest = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
        membership = (nearest == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
    return centroids


def build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's out-neighbours, padded with ``NO_EDGE``, and the medoids.

    Nodes are inserted in growing batches. Each searches the graph so far, keeps a robust-pruned
    choice of what it saw, and is offered to those nodes in return.
    """
    order = np.random.default_rng(0).permutation(len(points))
    medoids = np.unique(
        (kmeans(points[order], settings.medoids) @ points.T).argmax(axis=1)
    )
    edges = np.full((len(points), settings.degree), NO_EDGE)
    waiting = np.concatenate([medoids, order[~np.isin(order, medoids)]])
    size = len(medoids)
    while len(waiting):
        batch = waiting[:size]
        waiting = waiting[size:]
        size = min(2 * size, _QUERIES_PER_BATCH)
        starts = np.tile(medoids, (len(batch), 1))
        seen = greedy_search(points, edges, batch, starts, settings.beam)
        seen[np.arange(len(batch)), batch] = UNVISITED
        edges[batch] = robust_prune(
            points, batch, _top_k_indices(seen, 2 * settings.degree), settings
        )
        _add_reverse_edges(points, edges, batch, seen, settings)
    return edges, medoids


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """For each node, its nearest candidates but those that a nearer one leads to well enough."""
    distance = 1 - _similarities(points, nodes, candidates)
    order = distance.argsort(axis=1, kind="stable")
    candidates, distance = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, distance)
    )
    vectors = points[candidates]
    # Between unit vectors, one minus the cosine is half the squared distance.
    covers = (
        settings.alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        <= distance[:, None, :]
    )

    kept = candidates != NO_EDGE
    for k in range(candidates.shape[1]):
        kept[:, k + 1 :] &= ~(kept[:, k, None] & covers[:, k, k + 1 :])
    first = (~kept).argsort(axis=1, kind="stable")[:, : settings.degree]
    return np.take_along_axis(np.where(kept, candidates, NO_EDGE), first, axis=1)


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Each query's similarity to every node that it meets on its way from its row of ``starts``.

    A search expands the best of its ``beam`` nearest nodes until all of them are expanded.
    """
    # NO_EDGE indexes a last, spare column.
    seen = np.full((len(queries), len(points) + 1), UNVISITED)
    active = np.arange(len(queries))[:, None]
    nodes = np.full((len(queries), beam), NO_EDGE)
    scores = np.full((len(queries), beam), UNVISITED)
    step = starts
    while len(active):
        step = np.where(seen[active, step] == UNVISITED, step, NO_EDGE)
        seen[active, step] = found = _similarities(points, queries[active[:, 0]], step)
        nodes = np.hstack([nodes, step])
        scores = np.hstack([scores, found])
        rows = np.arange(len(active))
        best = scores.argpartition(-beam, axis=1)[:, -beam:]
        nodes = nodes[rows[:, None], best]
        scores = scores[rows[:, None], best]

        # An expanded node keeps its place in the beam, but gives up its name.
        pick = np.where(nodes == NO_EDGE, UNVISITED, scores).argmax(axis=1)
        expanded, nodes[rows, pick] = nodes[rows, pick], NO_EDGE
        going = expanded != NO_EDGE
        active = active[going]
        nodes = nodes[going]
        scores = scores[going]
        step = edges[expanded[going]]
    return seen[:, :-1]


def range_search(
    points: np.ndarray, edges: np.ndarray, medoids: np.ndarray, radius: float, beam: int
) -> np.ndarray:
    """For every node as a query, the nodes that it finds with a similarity of ``radius`` or more.

    A greedy search leads from the medoids and the query's own node into the range. The search then
    widens by expanding every node in range, along edges in either direction, until none is left. So
    the beam does not limit the number of results.
    """
    n_nodes = len(points)
    adjacent = np.zeros((n_nodes, n_nodes + 1), bool)
    adjacent[np.arange(n_nodes)[:, None], edges] = True
    adjacent = adjacent[:, :-1] | adjacent[:, :-1].T

    in_range = np.zeros((n_nodes, n_nodes), bool)
    for first in range(0, n_nodes, _QUERIES_PER_BATCH):
        queries = np.arange(first, min(first + _QUERIES_PER_BATCH, n_nodes))
        starts = np.column_stack([np.tile(medoids, (len(queries), 1)), queries])
        frontier = greedy_search(points, edges, queries, starts, beam) >= radius
        while len(queries):
            in_range[queries] |= frontier
            sources = frontier.any(axis=0)
            reached = frontier[:, sources].astype(np.float32) @ adjacent[sources] > 0
            frontier = reached & ~in_range[queries]
            targets = frontier.any(axis=0)
            frontier[:, targets] &= points[queries] @ points[targets].T >= radius
            going = frontier.any(axis=1)
            queries = queries[going]
            frontier = frontier[going]
    return in_range


def _similarities(
    points: np.ndarray, nodes: np.ndarray, others: np.ndarray
) -> np.ndarray:
    cosines = (points.take(others, axis=0) @ points[nodes, :, None])[:, :, 0]
    return np.where(others == NO_EDGE, UNVISITED, cosines)


def _top_k_indices(similarities: np.ndarray, k: int) -> np.ndarray:
    """The columns of the ``k`` greatest entries of each row, padded with ``NO_EDGE``."""
    padded = np.hstack([similarities, np.full((len(similarities), k), UNVISITED)])
    best = padded.argpartition(-k, axis=1)[:, -k:]
    return np.where(
        np.take_along_axis(padded, best, axis=1) == UNVISITED, NO_EDGE, best
    )


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    seen: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Offer the nodes of ``batch`` to their new neighbours, and prune those again."""
    sources, slots = np.nonzero(edges[batch] != NO_EDGE)
    ends = edges[batch[sources], slots]
    targets, rows = np.unique(ends, return_inverse=True)
    offers = np.full((len(targets), len(batch)), UNVISITED)
    offers[rows, sources] = seen[sources, ends]
    offered = np.append(batch, NO_EDGE)[_top_k_indices(offers, settings.degree)]
    edges[targets] = robust_prune(
        points, targets, np.hstack([edges[targets], offered]), settings
    )
