"""Word shingle sets, their MinHash labels and their exact overlaps, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetprint.llm.words import VISIBLE, SpanHasher, Words, mix64, ranges

# A label has one byte per level of a trie, and so fits a 64-bit integer.
TRIE_HEIGHT = 8

_SHINGLES_PER_BATCH = 1024
_MAX_RARE_FREQUENCY = 8


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words, as sorted 64-bit hashes.

    A shorter text is one shingle. So is a text without words: that of its other visible characters.
    """
    words = Words(texts)
    counts = np.maximum(words.counts - width + 1, 1)
    owners, starts = ranges(words.first, counts)
    hashes = SpanHasher(words.hashes)(
        starts, starts + np.minimum(words.counts, width)[owners]
    )
    if (wordless := words.counts == 0).any():
        marks = Words(texts.filter(wordless), VISIBLE)
        hashes[wordless[owners]] = SpanHasher(marks.hashes)(
            marks.first, marks.first + marks.counts
        )
    ordered = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        shingles[np.append(True, shingles[1:] != shingles[:-1])] for shingles in ordered
    ]


class MinHasher:
    """MinHash values under ``trees * TRIE_HEIGHT`` fixed permutations."""

    def __init__(self, trees: int):
        numbers = np.arange(1, trees * TRIE_HEIGHT + 1, dtype=np.uint64)
        self._multipliers = mix64(numbers).astype(np.uint32) | 1

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full_like(self._multipliers, np.iinfo(np.uint32).max)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            part = shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
            lowest = np.minimum(lowest, (part * self._multipliers).min(axis=0))
        return lowest

    @staticmethod
    def labels(minima: np.ndarray) -> np.ndarray:
        """One byte for each minimum of each set, shaped ``[sets, trees, TRIE_HEIGHT]``."""
        return (
            mix64(minima.astype(np.uint64))
            .astype(np.uint8)
            .reshape(len(minima), -1, TRIE_HEIGHT)
        )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles any two different sets share, as a symmetric matrix.

    A shingle held by few sets is counted pair by pair. The others are few, and go through a matrix
    product; so neither near copies nor unrelated texts are slow.
    """
    n_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    holders = np.repeat(np.arange(n_sets), [len(one) for one in sets])[order]
    numbers = np.cumsum(np.append(False, np.diff(shingles[order]) != 0))
    n_holders = np.bincount(numbers)[numbers]

    rare = (n_holders > 1) & (n_holders <= _MAX_RARE_FREQUENCY)
    shared = _count_pairs(holders[rare], numbers[rare], n_sets)

    common = n_holders > _MAX_RARE_FREQUENCY
    holders = holders[common]
    columns = np.cumsum(np.diff(numbers[common], prepend=-1) != 0) - 1
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        part = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        holds = np.zeros((n_sets, _SHINGLES_PER_BATCH), np.float32)
        holds[holders[part], columns[part] - start] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def _count_pairs(holders: np.ndarray, numbers: np.ndarray, n_sets: int) -> np.ndarray:
    """Overlaps from postings sorted by shingle number, none longer than ``_RARE``."""
    shared = np.zeros((n_sets, n_sets), np.int64)
    for gap in range(1, min(_MAX_RARE_FREQUENCY, n_sets)):
        same = numbers[gap:] == numbers[:-gap]
        cells = holders[gap:][same] * n_sets + holders[:-gap][same]
        shared += np.bincount(cells, minlength=shared.size).reshape(shared.shape)
    return shared + shared.T
