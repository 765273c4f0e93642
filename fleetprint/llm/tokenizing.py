"""Tokenize batches of text, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetprint.llm.words import decode

# A worker clears its cache once it exceeds this many words (about 80 MB).
MAX_KNOWN_WORDS = 2_000_000

# The cache is sharded by word length to keep the lookup hash tables small.
_CACHE_SHARDS = 16

# Latin-1 letters, and a pattern for a word of those letters with any trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()
)
_WORD_WITH_PUNCTUATION_PATTERN = f"^([{_LETTERS}]+)([!-/:;?]*)$"
_PROBE_TEXT = f" It's  1 2,\tAnd\n\nSO... . Café, on!? {_LETTERS}\r\n"


class Encoder:
    """A tokenizer without special tokens, truncation or padding.

    Many tokenizers ignore whitespace and case, and tokenize words and trailing punctuation
    independently. Most of those parts repeat, so their ids are cached, and uncached alphabetic
    words are passed directly to the tokenizer's model. This is about ten times faster than
    tokenizing whole texts, which is the fallback if the two methods disagree on a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_reads(letter) for letter in _LETTERS
        }
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._is_wordwise = self._tokenize_whole(probe).equals(
            self._tokenize_by_word(probe)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count (0 for a null text)."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        ids = (
            self._tokenize_by_word(texts)
            if self._is_wordwise
            else self._tokenize_whole(texts)
        )
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), np.diff(ids.offsets).astype(np.int64)

    def _tokenize_whole(self, texts: pa.Array) -> pa.ListArray:
        return _to_list_array(map(self._ids_of, decode(texts)))

    def _tokenize_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        spaced_words = pc.replace_substring_regex(
            distinct_words, _WORD_WITH_PUNCTUATION_PATTERN, r"\1 \2"
        )
        is_unmatched = pc.equal(spaced_words, distinct_words)
        parts = pc.ascii_split_whitespace(
            pc.if_else(is_unmatched, distinct_words, pc.ascii_lower(spaced_words))
        )
        return _concat_ids_by_group(
            words,
            _concat_ids_by_group(parts, self._recall(parts.flatten())).take(
                dict_encoded.indices
            ),
        )

    def _recall(self, parts: pa.Array) -> pa.ListArray:
        if (
            sum(len(cached_parts) for cached_parts, _ in self._shelves)
            > MAX_KNOWN_WORDS
        ):
            self._forget()
        shard_ids = (pc.binary_length(parts).to_numpy() % _CACHE_SHARDS).astype(
            np.uint8
        )
        shard_results = [
            self._recall_from(k, parts.filter(shard_ids == k))
            for k in range(_CACHE_SHARDS)
        ]
        inverse_order = np.empty(len(parts), np.int64)
        inverse_order[shard_ids.argsort(kind="stable")] = np.arange(len(parts))
        return pa.concat_arrays(shard_results).take(inverse_order)

    def _recall_from(self, shard_id: int, parts: pa.Array) -> pa.ListArray:
        (cached_parts, ids), tokenize = (
            self._shelves[shard_id],
            self._tokenizer.model.tokenize,
        )
        dict_encoded = pa.concat_arrays([cached_parts, parts]).dictionary_encode()
        cache_misses = dict_encoded.dictionary[len(cached_parts) :]
        alphabetic_mask = np.asarray(
            pc.match_substring_regex(cache_misses, f"^[{_LETTERS}]+$")
        ).tolist()
        new_ids = _to_list_array(
            (
                [token.id for token in tokenize(part.translate(self._spelling))]
                if is_alphabetic
                else self._ids_of(part)
            )
            for part, is_alphabetic in zip(
                decode(cache_misses), alphabetic_mask, strict=True
            )
        )
        ids = pa.concat_arrays([ids, new_ids])
        self._shelves[shard_id] = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[len(cached_parts) :])

    def _forget(self) -> None:
        self._shelves = [
            (pa.array([], pa.string()), _to_list_array([]))
        ] * _CACHE_SHARDS

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_reads(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(x for x, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    offsets, ids = array("i", [0]), array("I")
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _concat_ids_by_group(groups: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the ``ids`` of each group's members."""
    return pa.ListArray.from_arrays(ids.offsets.take(groups.offsets), ids.flatten())


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's cached encoder.

    The tokenizer definition is broadcast, so executors need no copy of the file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
