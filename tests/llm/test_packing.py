import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetprint.llm import jobs, packing, tokenizing
from fleetprint.llm.packing import pack_documents
from tests.llm.support import create_documents_df, read_local_rows, generate_words
from tests.support import get_query_plan, collect_sorted_rows, session_settings

EDGE_CASE_FRAGMENTS = [
    *"aZ'sé1.,İΣ中\u0301 \t\n\x0b\x1c\x85\xa0 \x00😀",
    "<|endoftext|>",
    "'ll",
]
TEXTS = (
    st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer_path())


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def both_ways(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return reference_tokenizer, tokenizing.Encoder(reference_tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_word_cache_does_not_change_token_ids(both_ways, texts):
    reference_tokenizer, encoder = both_ways
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [encode_text(reference_tokenizer, text) for text in texts]


def test_encodes_correctly_after_word_cache_reset(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 20)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    for text in (" ".join(generate_words(seed, 15)) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


def test_packed_pieces_contain_each_token_exactly_once(spark, corpus_dir, tokenizer):
    pieces = jobs.packed_pieces(spark, corpus_dir).toPandas().sort_values("start")
    pieces_by_doc = dict(list(pieces.groupby("doc_id")))
    for row in read_local_rows(corpus_dir, "documents"):
        ids, doc_pieces = np.array(
            [*encode_text(tokenizer, row["text"]), 2], "<u4"
        ), pieces_by_doc.pop(row["doc_id"])
        assert [*doc_pieces.start, len(ids)] == [0, *doc_pieces.length.cumsum()]
        assert set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, doc_pieces.start[1:])
        ]
    assert not pieces_by_doc
    assert sorted(pieces.sequence_id) == list(range(len(pieces)))
    assert set(pieces.length) <= {2**k for k in range(13)}


def test_uses_broadcast_join_when_partitions_exceed_max_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TASKS", 2)
    docs_df = create_documents_df(
        spark, [(k, "a " * k) for k in range(40)]
    ).repartition(7)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_df = pack_documents(
            docs_df, jobs.default_tokenizer_path(), jobs.EOS_TOKEN_ID
        )
        assert "BroadcastHashJoin" in get_query_plan(packed_df)
        sequence_ids, lengths = zip(
            *collect_sorted_rows(packed_df, "sequence_id", "length")
        )
    assert sequence_ids == tuple(range(len(sequence_ids)))
    assert list(lengths) == sorted(
        1 << k for n in range(1, 41) for k in range(6) if n >> k & 1
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    long_text = " ".join(generate_words(0, 50_000))
    rows = [(1, None), (2, ""), (3, "a " * 12), (4, "b " * 15), (4, "b " * 15)]
    rows += [(None, "c"), (5, long_text)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        packed_df = pack_documents(
            create_documents_df(spark, rows).coalesce(2),
            jobs.default_tokenizer_path(),
            2,
            max_length=8,
        )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)

    def get_piece_lengths(doc_id):
        return [piece.length for piece in pieces if piece.doc_id == doc_id]

    assert [get_piece_lengths(doc_id) for doc_id in (1, 2, 3, 4, None)] == [
        [1],
        [1],
        [8, 4, 1],
        [8] * 4,
        [2],
    ]
    token_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == 5)
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *encode_text(tokenizer, long_text),
        2,
    ]

    pieces.sort(key=lambda piece: (piece.bucket, piece.bucket_position))
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))
    assert sum(piece.bucket_position == 0 for piece in pieces) == 4


def test_handles_empty_table_and_rejects_invalid_max_length(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), jobs.default_tokenizer_path(), 2
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []),
            jobs.default_tokenizer_path(),
            2,
            max_length=1000,
        )
