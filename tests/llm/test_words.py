import unicodedata

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetprint.llm.words import Words, iter_chunk_slices


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("abBéЖж中\u0301 1,—\n\x00😀"), max_size=5))
def test_hashes_match_iff_words_are_equal(texts):
    pattern = r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+"
    tokenized = [
        regex.findall(pattern, unicodedata.normalize("NFC", t or "").lower())
        for t in texts
    ]
    expected = [word for words in tokenized for word in words]
    words = Words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_hash_is_independent_of_batch():
    single_word = Words(pa.array(["word"]))
    batch = Words(pa.array(["x" * 999, "a WORD."]))
    assert single_word.hashes[0] == batch.hashes[-1]


def test_invalid_bytes_separate_words():
    assert Words(pa.array([b"one\xfftwo"])).counts.tolist() == [2]


def test_chunks_cover_every_text_once():
    texts = pa.array([None, "a" * 25, "", "bb", "c" * 9, None, "d"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == texts.to_pylist()
