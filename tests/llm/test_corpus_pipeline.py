import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array, struct
from tokenizers import Tokenizer

import corpus_pipeline
from fleetprint.llm import jobs
from fleetprint.llm.tables import SCHEMAS
from fleetprint.sources.tables import create_local_df
from fleetprint.storage import materialize_parquet
from tests.llm.support import (
    replace_words,
    read_local_rows,
    generate_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

# The email address is synthetic test data.
PII_TEXT = " ".join([*generate_words(3, 40), "jo@mail.example.org"])


def table(spark, rows, lang="aa"):
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    records = [
        (doc_id, text, lang, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return with_clashing_columns(create_local_df(spark, records, SCHEMAS["documents"]))


@pytest.fixture(scope="module")
def odd_docs(spark, corpus_dir):
    benchmark_text = read_local_rows(corpus_dir, "benchmark")[0]["text"]
    rows = [
        (1, generate_words(1, 200)),
        (2, replace_words(generate_words(1, 200), 50)),
        (3, PII_TEXT),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, "12 34"),
        (7, [*generate_words(7, 50), benchmark_text]),
        (8, generate_words(8, 50_000)),
        (8, generate_words(8, 50_000)),
    ]
    return table(spark, [*rows, (None, generate_words(9, 30))])


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [0, 1, 2, 3, 7, 8, 8]),
        (corpus_pipeline.drop_near_duplicates, [0, 1, 3, 4, 5, 6, 7, 8]),
        (corpus_pipeline.drop_benchmark_leaks, [0, 1, 2, 3, 4, 5, 6, 8, 8]),
        (corpus_pipeline.replace_personal_data, [0, 1, 2, 3, 4, 5, 6, 7, 8, 8]),
    ],
)
def test_each_stage_handles_edge_cases(spark, corpus_dir, odd_docs, stage, kept):
    result = materialize_parquet(stage(spark, odd_docs, corpus_dir))
    assert result.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(result.fillna(0), "doc_id") == list(zip(kept))
    is_pii_stage = stage is corpus_pipeline.replace_personal_data
    assert (
        collect_sorted_rows(result.filter("text != ''").exceptAll(odd_docs), "doc_id")
        == [(3,)] * is_pii_stage
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, corpus_dir
):
    docs = table(spark, [(1, "some words"), (2, "123")], lang=None)
    result = corpus_pipeline.keep_known_languages(spark, docs, corpus_dir)
    assert collect_sorted_rows(result, "doc_id") == [(1,)]


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, corpus_dir))
    assert docs.count() == 0


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus_dir):
    def collect_doc_ids(job, condition):
        return {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                job(spark, corpus_dir).filter(condition), "doc_id"
            )
        }

    chunks_by_doc = corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id")
    sorted_chunks = sort_array(collect_list(struct("start", "ids")))["ids"]
    packed = {
        doc_id: b"".join(chunks)
        for doc_id, chunks in chunks_by_doc.agg(sorted_chunks).collect()
    }
    contaminated_ids = collect_doc_ids(jobs.benchmark_contamination, "contaminated")
    clean_ids = collect_doc_ids(jobs.near_duplicate_texts, "kept") - contaminated_ids
    assert packed.keys() == clean_ids

    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    pii_ids = collect_doc_ids(jobs.surrogate_texts, "n_mentions > 0")
    for row in read_local_rows(corpus_dir, "documents"):
        raw_tokens = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        assert (packed.get(row["doc_id"]) == raw_tokens.tobytes()) == (
            row["doc_id"] in clean_ids - pii_ids
        )
