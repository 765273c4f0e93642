from math import inf, nan

import numpy as np

from fleetprint.llm import embedding_dedup
from fleetprint.llm.embedding_dedup import dedup_embeddings
from fleetprint.llm.proximity_graph import (
    NO_EDGE,
    GraphSettings,
    build_graph,
    greedy_search,
    robust_prune,
)
from fleetprint.sources.tables import create_local_df
from tests.llm.support import summarize_components, with_clashing_columns
from tests.support import collect_sorted_rows

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def table(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
    return np.array(summarize_components(range(len(vectors)), pairs.tolist()))


def test_recall_with_a_third_of_the_vectors_in_one_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(900, 64)))
    near_duplicates = sample_vectors_at_cosine(
        rng, base_vectors[:400], rng.uniform(0.94, 0.99, (400, 1))
    )
    cluster = sample_vectors_at_cosine(
        rng, np.tile(base_vectors[-1], (700, 1)), rng.uniform(0.97, 1, (700, 1))
    )
    vectors = np.vstack(
        [base_vectors, near_duplicates, cluster, np.tile(near_duplicates[0], (100, 1))]
    ).astype(np.float32)

    settings = GraphSettings(shard_rows=200)
    result_df = dedup_embeddings(table(spark, enumerate(vectors)), settings=settings)
    actual = np.array(collect_sorted_rows(result_df, *COLUMNS))
    expected = brute_force_components(vectors)
    has_links = expected[:, 1] > 0
    recall = (actual[has_links, 1] / expected[has_links, 1]).mean()
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    assert recall >= 0.98
    assert (actual[1300:2000] == expected[1300:2000]).all()
    assert abs(result_df.first().audit_recall - recall) < 0.02


def test_failed_recall_audit_widens_the_index(spark, monkeypatch, caplog):
    monkeypatch.setattr(embedding_dedup, "_CODEBOOK_SIZE", 6)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(rng, base_vectors, 0.955)]
    ).astype(np.float32)
    low_recall_settings = GraphSettings(shard_rows=30, overlap=1)
    result_df = dedup_embeddings(
        table(spark, enumerate(vectors)), settings=low_recall_settings, min_recall=0.9
    )
    assert "recall of only" in caplog.text
    assert result_df.filter("n_links > 0").count() >= 0.9 * len(vectors)


def test_finds_all_links_in_cluster_spanning_many_shards(spark, caplog):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(200, 64)))
    cluster = sample_vectors_at_cosine(rng, np.tile(base_vectors[0], (600, 1)), 0.98)
    vectors = np.vstack([base_vectors, cluster]).astype(np.float32)
    settings = GraphSettings(shard_rows=40)
    result_df = dedup_embeddings(table(spark, enumerate(vectors)), settings=settings)
    np.testing.assert_array_equal(
        collect_sorted_rows(result_df, *COLUMNS), brute_force_components(vectors)
    )
    assert "recall of only" not in caplog.text


def test_falls_back_to_all_pairs_after_repeated_audit_failures(spark, monkeypatch):
    def stub_search_tile(members, left, right, **_):
        return np.zeros((len(left), len(right)), bool)

    monkeypatch.setattr(embedding_dedup, "_search_tile", stub_search_tile)
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(100, 32)))
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(rng, base_vectors, 0.955)]
    ).astype(np.float32)
    settings = GraphSettings(shard_rows=30)
    result_df = dedup_embeddings(table(spark, enumerate(vectors)), settings=settings)
    np.testing.assert_array_equal(
        collect_sorted_rows(result_df, *COLUMNS), brute_force_components(vectors)
    )
    assert result_df.first().audit_recall == 1


def test_finds_isolated_pairs_when_audit_sample_has_no_links(spark, monkeypatch):
    no_links_df = create_local_df(spark, [], "id bigint, n_true bigint")
    monkeypatch.setattr(embedding_dedup, "_true_partners", lambda *_: no_links_df)
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(rng, base_vectors[:100], 0.951)]
    ).astype(np.float32)
    low_recall_settings = GraphSettings(shard_rows=60, overlap=1)
    embeddings_df = table(spark, enumerate(vectors))
    result_df = dedup_embeddings(
        embeddings_df, settings=low_recall_settings, sample_rows=200, audit_rows=400
    )
    actual = np.array(collect_sorted_rows(result_df, *COLUMNS))
    expected = brute_force_components(vectors)
    recall = actual[:, 1].sum() / expected[:, 1].sum()
    assert (actual[:, 0] == expected[:, 0]).all()
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert recall >= 0.95
    assert abs(result_df.first().audit_recall - recall) < 0.03


def test_all_pairs_fallback_only_links_vectors_of_equal_dimension(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_routed_together", lambda *_: 0.0)
    vectors = [
        [1.0, 0.0],
        [2.0, 0.1],
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
        [0.0, 1.0],
        [1.0],
    ]
    actual = collect_sorted_rows(
        dedup_embeddings(table(spark, enumerate(vectors))), *COLUMNS
    )
    assert actual == summarize_components(range(6), [(0, 1), (2, 3)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3e38, 0.0]),
        (21, [1e-40, 0.0]),
        (22, [1e-40, 0.0]),
    ]
    rows += [
        (22, [1e-40, 0.0]),
        (22, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (24, [2.0, 0.0, 0.0]),
        (25, [-1.0, 0.0]),
        (26, [0.0, 1.0]),
        (27, [0.3286, 1.0]),
    ]
    rows += [(28, [-0.3288, 1.0])]
    pairs = [(20, 21), (20, 22), (21, 22), (23, 24), (26, 27)]
    expected = summarize_components([*range(14), *range(20, 29)], pairs)
    assert (
        collect_sorted_rows(dedup_embeddings(table(spark, rows)), *COLUMNS) == expected
    )


def test_handles_empty_table(spark):
    assert dedup_embeddings(table(spark, [])).count() == 0


def test_pruning_drops_candidates_reachable_via_a_nearer_neighbour():
    angles = np.radians([0, 10, 12, -30, 170])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[4, 3, 2, 1]]), GraphSettings(degree=4)
    )
    assert neighbours.tolist() == [[1, 3, 4, NO_EDGE]]


def test_greedy_search_reaches_target_from_medoids_without_full_scan():
    points = l2_normalize(np.random.default_rng(2).normal(size=(1500, 16))).astype(
        np.float32
    )
    edges, medoids = build_graph(points, GraphSettings())
    queries = np.arange(300)
    visited = np.isfinite(
        greedy_search(points, edges, queries, np.tile(medoids, (300, 1)), beam=12)
    )
    assert visited[queries, queries].mean() > 0.97
    assert visited.mean() < 0.2
