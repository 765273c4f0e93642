import re
from itertools import combinations

import pytest

from fleetprint import storage
from fleetprint.llm import decontamination, jobs
from fleetprint.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from fleetprint.sources.tables import create_local_df
from tests.llm.support import (
    assert_runs_in_the_jvm,
    replace_words,
    create_documents_df,
    read_local_rows,
    tokenize_words,
    generate_words,
)
from tests.support import executed_plans, collect_sorted_rows, session_settings

BENCHMARK_WORDS = generate_words(0, 30)


def create_benchmark_df(spark, items):
    rows = [
        (item_id, " ".join(text) if isinstance(text, list) else text)
        for item_id, text in items
    ]
    return create_local_df(spark, rows, "item_id bigint, text string")


def brute_force_overlap(doc_words, item_words):
    """Return the first and last overlapping word indexes and the minimum substitutions, or None."""
    windows = [
        (k, sum(a != b for a, b in zip(doc_words[k : k + 13], item_words[j : j + 13])))
        for k in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    ]
    if matches := [window for window in windows if window[1] <= 2]:
        return matches[0][0], matches[-1][0] + 12, min(count for _, count in matches)


@pytest.mark.parametrize("max_broadcast_rows", [0, storage.MAX_BROADCAST_ROWS])
def test_overlaps_with_substitutions_match_brute_force(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    position_sets = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    passages = [
        replace_words(BENCHMARK_WORDS[k % 18 :][:13], *positions)
        for k, positions in enumerate(position_sets)
    ]
    passages += [
        BENCHMARK_WORDS,
        BENCHMARK_WORDS[:12],
        BENCHMARK_WORDS[:11],
        BENCHMARK_WORDS[:10],
        replace_words(BENCHMARK_WORDS, *range(0, 30, 5)),
    ]
    texts = [
        generate_words(k + 1, k % 3) + words + generate_words(-k, k % 2)
        for k, words in enumerate(passages)
    ]
    expected = [
        (k, *overlap)
        for k, words in enumerate(texts)
        if (overlap := brute_force_overlap(words, BENCHMARK_WORDS))
    ]

    overlap = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(7, BENCHMARK_WORDS)]),
    )
    assert_runs_in_the_jvm(overlap)
    assert 92 <= len(expected) < len(texts)
    assert (
        collect_sorted_rows(
            overlap, "doc_id", "first_word", "last_word", "substitutions"
        )
        == expected
    )


@pytest.mark.parametrize("filter_rows", [1, decontamination.FILTER_ROWS])
def test_large_benchmark_shuffles_salted_seeds_without_full_text(
    spark, monkeypatch, filter_rows
):
    """A filter sized for one row is saturated, so every seed passes it."""
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "FILTER_ROWS", filter_rows)
    texts = [
        generate_words(k + 1, 20) + (BENCHMARK_WORDS if k % 3 == 0 else [])
        for k in range(600)
    ]
    docs_df = create_documents_df(
        spark, enumerate([*texts, generate_words(-1, 30_000) + BENCHMARK_WORDS])
    )
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, executed_plans(spark) as plans:
        actual = collect_sorted_rows(
            find_overlaps(docs_df, create_benchmark_df(spark, [(7, BENCHMARK_WORDS)])),
            "doc_id",
            "first_word",
        )
    assert actual == [*((k, 20) for k in range(0, 600, 3)), (600, 30_000)]

    shuffle_pattern = r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\((.*)"
    shuffled_columns, partition_keys = zip(
        *re.findall(shuffle_pattern, "\n".join(plans))
    )
    assert not re.search(r"\b(words|text)#", " ".join(shuffled_columns))
    assert any("_salt" in key for key in partition_keys)


def test_flags_documents_that_quote_the_benchmark(spark, corpus_dir):
    def extract_ngrams(text):
        words = tokenize_words(text)
        return {tuple(words[k : k + 13]) for k in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_local_rows(corpus_dir, "benchmark")
        )
    )
    docs = read_local_rows(corpus_dir, "documents")
    expected = sorted(
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in docs
    )
    flags_df = jobs.benchmark_contamination(spark, corpus_dir)
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated") == expected


def test_handles_edge_case_rows(spark):
    short_item = generate_words(5, 8)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    items = [
        (9, BENCHMARK_WORDS),
        (2, BENCHMARK_WORDS),
        (2, BENCHMARK_WORDS),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, short_item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, ["x", *short_item]),
        (5, replace_words(short_item, 7)),
    ]
    rows += [
        (6, generate_words(6, 200_000) + BENCHMARK_WORDS),
        (7, ", ".join(BENCHMARK_WORDS).upper()),
        (7, "clean"),
    ]
    rows += [
        (7, "clean"),
        (8, cjk_text[2:17]),
        (None, BENCHMARK_WORDS),
        (None, "unnamed"),
    ]
    docs_df = create_documents_df(spark, rows)
    items = create_benchmark_df(spark, [*items, (6, cjk_text)])

    flags_df = flag_contamination(docs_df, items).fillna(-1)
    assert flags_df.count() == len(rows)
    actual = collect_sorted_rows(
        flags_df.filter("contaminated"), "doc_id", "n_items", "item_id", "first_word"
    )
    assert actual == [
        (-1, 1, 2, 0),
        (4, 1, -1, 1),
        (6, 1, 2, 200_000),
        (7, 1, 2, 0),
        (8, 1, 6, 0),
    ]
    clean_df = decontaminate(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.fillna(-1), "doc_id") == list(
        zip([-1, 1, 2, 3, 5, 7, 7])
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_WORDS)]),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_documents_df(spark, [(1, BENCHMARK_WORDS)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))
