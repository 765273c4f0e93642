"""Vectorized character classification, tokenization and word hashing for use in Spark tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetprint.session import configure_arrow_batch_size

LOWER, UPPER, IDEOGRAPH, MARK, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL = (
    1 << k for k in range(9)
)
LETTER = LOWER | UPPER | IDEOGRAPH
ALPHANUMERIC = LETTER | MARK | DIGIT
VISIBLE = ALPHANUMERIC | STOP | PUNCTUATION | SYMBOL

# Sentence terminators, and other common punctuation excluding brackets and dashes.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_PUNCTUATION = ",;:'\"¿¡，、；：،"

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values (Steele et al. 2014)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate every ``range(start, start + count)``, returning range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


class SpanHasher:
    """Position-independent 64-bit rolling hash of any span of a sequence, in O(1) per span."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unshift = pow(_HASH_BASE, -len(values), 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(shifted * self._unshift)


class Words:
    """A batch of texts tokenized into words: maximal runs of characters matching ``class_mask``.

    Texts are NFC-normalized and case is ignored. Each ideograph is a separate word. Null texts are
    treated as empty.

    Attributes:
        kinds: Class of each character in the texts, which are joined and padded with spaces.
        starts, ends: Character offsets of each word in the joined text.
        hashes: 64-bit hash of each word.
        owners: Index of the text that contains each word.
        first, counts: Index of each text's first word, and its word count.
        hash_span: Hasher for character spans. Non-word characters are hashed as spaces.
    """

    def __init__(self, texts: pa.Array, class_mask: int = ALPHANUMERIC):
        strings = [unicodedata.normalize("NFC", text or "") for text in decode(texts)]
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32).astype(np.intp)
        class_lookup, hash_lookup = _build_character_tables(code_points, class_mask)
        self.kinds = class_lookup[code_points]
        self.hash_span = SpanHasher(hash_lookup[code_points])

        is_word_char = (self.kinds & class_mask) != 0
        is_joinable = is_word_char & (self.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.hashes = self.hash_span(self.starts, self.ends)

        bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(s) + 1 for s in strings)])
        )
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(strings)), self.counts)

    def contents(self) -> np.ndarray:
        """Return a bitmask of the character classes present in each word."""
        bounds = np.column_stack([self.starts, self.ends]).ravel()
        return np.bitwise_or.reduceat(self.kinds, bounds)[::2]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def share(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return self.total(values) / np.maximum(self.counts, 1)


def decode(texts: pa.Array) -> list[str | None]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [None if text is None else text.decode(errors="replace") for text in raw]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to a text column in chunks, as an Arrow UDF returning ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(text)


def _build_character_tables(
    code_points: np.ndarray, class_mask: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and hash lookup tables for ``code_points``, indexed by code point."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    characters = [chr(code) for code in unique_codes]
    class_lookup = np.zeros(unique_codes[-1] + 1, np.uint16)
    class_lookup[unique_codes] = [
        _classify_character(character) for character in characters
    ]
    normalized = np.where(
        class_lookup[unique_codes] & class_mask,
        [ord(c.lower()[0]) for c in characters],
        ord(" "),
    )
    hash_lookup = np.zeros(unique_codes[-1] + 1, np.uint64)
    hash_lookup[unique_codes] = mix64(normalized.astype(np.uint64))
    return class_lookup, hash_lookup


def _classify_character(character: str) -> int:
    if character.isalpha():
        if unicodedata.name(character, "").startswith("CJK"):
            return IDEOGRAPH
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return SPACE
    if character in _SENTENCE_TERMINATORS:
        return STOP
    category = unicodedata.category(character)
    if character in _PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return PUNCTUATION
    return {"M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
