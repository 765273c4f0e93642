from itertools import combinations

import numpy as np
import pytest

from fleetprint.llm import jobs, links
from fleetprint.llm.jaccard_join import jaccard_join, select_prefix_depth
from fleetprint.llm.shingles import pairwise_intersection_sizes
from fleetprint.sources.tables import create_local_df
from tests.llm.support import (
    replace_words,
    create_documents_df,
    summarize_components,
    read_local_rows,
    tokenize_words,
    generate_words,
)
from tests.support import collect_sorted_rows


def brute_force_components(words_by_id: dict[int, list[str]]) -> list[tuple]:
    shingles = {
        doc_id: {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return summarize_components(shingles, pairs)


def test_corpus_near_duplicates_match_brute_force(spark, corpus_dir):
    rows = read_local_rows(corpus_dir, "documents")
    expected = brute_force_components(
        {row["doc_id"]: tokenize_words(row["text"]) for row in rows}
    )
    assert sum(not is_kept for *_, is_kept in expected) > 30
    assert collect_sorted_rows(jobs.near_duplicate_texts(spark, corpus_dir)) == expected


def test_handles_large_clusters_chains_and_threshold_ties_across_small_blocks(spark):
    base_doc = generate_words(1, 120)
    long_doc = generate_words(2, 400)
    boilerplate = generate_words(3, 60)
    threshold_doc = generate_words(4, 104)
    texts = [base_doc] * 150 + [replace_words(base_doc, k) for k in range(70)]
    texts += [replace_words(base_doc, k, k + 30, k + 60) for k in range(20)]
    texts += [long_doc[k : k + 100] for k in range(0, 300, 8)]
    texts += [boilerplate + generate_words(10 + k, k) for k in range(30)]
    texts += [
        threshold_doc,
        threshold_doc[:84],
        threshold_doc[:83][::-1],
        threshold_doc[21:],
    ]
    words_by_id = {(k * 7919) % 1009 - 500: words for k, words in enumerate(texts)}
    result_df = jaccard_join(
        create_documents_df(spark, words_by_id.items()), block_texts=16
    )
    assert collect_sorted_rows(result_df) == brute_force_components(words_by_id)


def test_common_passages_and_templates_skip_pairwise_comparison(spark, monkeypatch):
    def spy_link_tiles(members, compare):
        member_counts.append(members.count())
        return links.link_tiles(members, compare)

    passage = generate_words(1, 100)
    template = generate_words(2, 100)
    member_counts = []
    texts = [passage + generate_words(10 + k, 26) for k in range(300)]
    texts += [[*template[:50], f"field{k}", *template[50:]] for k in range(300)]
    texts += [texts[-1], texts[-2] + generate_words(3, 20), template]
    texts += [[*template[:20], f"a{k}", *template[20:40]] for k in range(3)]
    monkeypatch.setattr("fleetprint.llm.jaccard_join.link_tiles", spy_link_tiles)
    result_df = jaccard_join(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == brute_force_components(
        dict(enumerate(texts))
    )
    assert member_counts[0] <= 7


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(0, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "?!"),
        (6, "?! "),
        (7, "..."),
    ]
    rows += [
        (8, "Two words"),
        (9, "two, WORDS"),
        (9, "two, WORDS"),
        (9, "a lesser text"),
    ]
    rows += [
        (None, "Two words"),
        (10, long_doc),
        (11, replace_words(long_doc, 199_000)),
    ]
    rows += [(12, long_doc[:100_000] + generate_words(1, 100_000))]
    expected = summarize_components(range(1, 13), [(3, 4), (5, 6), (8, 9), (10, 11)])
    assert (
        collect_sorted_rows(jaccard_join(create_documents_df(spark, rows))) == expected
    )


def test_handles_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).count() == 0


def test_prefix_depth_decreases_until_theoretical_and_probe_recall_meet_target(spark):
    def select_depth(probe_depths, target_recall):
        probes_df = create_local_df(spark, zip(probe_depths), "probe_depth int")
        return select_prefix_depth(probes_df, 0.8, 32, target_recall)

    assert [
        select_depth([8] * 10, target_recall) for target_recall in (0.99, 0.999, 0.9999)
    ] == [8, 7, 6]
    assert select_depth([8] * 9 + [3], 0.99) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        select_depth([0], 0.5)


def test_intersection_sizes_are_exact_for_rare_and_common_shingles():
    rng = np.random.default_rng(0)
    shingles = [np.unique(rng.zipf(1.1, 30_000).astype(np.uint64)) for _ in range(14)]
    sizes = pairwise_intersection_sizes(shingles)
    for a, b in combinations(range(14), 2):
        assert (
            sizes[a, b] == sizes[b, a] == len(np.intersect1d(shingles[a], shingles[b]))
        )
