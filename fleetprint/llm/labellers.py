"""Weak supervision for text quality: labelling functions and a model of their accuracies."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetprint.llm.linear import SparseRows, sigmoid
from fleetprint.llm.words import (
    ALPHANUMERIC,
    IDEOGRAPH,
    LETTER,
    LOWER,
    STOP,
    SYMBOL,
    UPPER,
    VISIBLE,
    Words,
    mix64,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Below this token count, missing or repeated tokens are not a meaningful signal.
_MIN_TOKENS = 20

# Prior on each labeller's accuracy: its mean, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.75, 8
_EM_STEPS = 200


class Tokens(Words):
    """Tokens (runs of visible characters) for a batch of texts, with per-token feature flags."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, VISIBLE)
        char_classes = self.contents()
        lengths = self.ends - self.starts
        last = self.kinds[self.ends - 1]
        second_last = self.kinds[self.ends - 2] * (lengths > 1)
        self.has_letter = (char_classes & LETTER) != 0
        self.has_symbol = (char_classes & SYMBOL) != 0
        self.shouts = ((char_classes & LETTER) == UPPER) & (lengths > 2)
        self.piles_marks = (lengths > 1) & (((last | second_last) & ALPHANUMERIC) == 0)
        self.stutters = self.hashes == self.previous(self.hashes)
        is_noisy = self.has_symbol | self.shouts | self.piles_marks | self.stutters
        self.is_plain = self.has_letter & ~is_noisy
        self.is_short_word = (
            ((char_classes == LOWER) | (char_classes == IDEOGRAPH))
            & (lengths <= 3)
            & ~is_noisy
        )
        self.ends_sentence = (last == STOP) & ~is_noisy

        self.shapes = np.zeros(len(lengths), np.uint64)
        for feature in (
            char_classes,
            last,
            second_last,
            np.minimum(lengths, 4),
            self.stutters,
        ):
            self.shapes = (self.shapes << 10) | feature.astype(np.uint64)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self.first[self.counts > 0]] = 0
        return shifted

    def pairs(self, values: np.ndarray) -> np.ndarray:
        """Return bigram hashes combining each token's value with the previous token's."""
        return mix64(mix64(self.previous(values) + 1) ^ values)

    def variety(self, hashes: np.ndarray) -> np.ndarray:
        """Return each text's type-token ratio: distinct ``hashes`` divided by token count."""
        distinct = SparseRows.count(self.owners, hashes >> 33, len(self.counts))
        return np.bincount(distinct.rows, minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )


# A labeller returns GOOD, ABSTAIN or BAD for each text.
Labeller = Callable[[Tokens], np.ndarray]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _label_by_plain_words(tokens: Tokens) -> np.ndarray:
    plain_word_ratio = tokens.share(tokens.is_plain)
    return vote(good=plain_word_ratio >= 0.8, bad=plain_word_ratio < 0.6)


def _label_by_function_words(tokens: Tokens) -> np.ndarray:
    short_word_ratio = tokens.share(tokens.is_short_word)
    return vote(
        good=short_word_ratio >= 0.2,
        bad=(short_word_ratio < 0.08) & (tokens.counts >= _MIN_TOKENS),
    )


def _label_by_sentence_rate(tokens: Tokens) -> np.ndarray:
    sentence_rate = tokens.share(
        tokens.ends_sentence & tokens.previous(tokens.is_plain)
    )
    return vote(
        good=sentence_rate >= 1 / 30,
        bad=(sentence_rate < 1 / 150) & (tokens.counts >= 100),
    )


def _label_by_lexical_diversity(tokens: Tokens) -> np.ndarray:
    """Vote BAD if the vocabulary is small relative to the square root of length (Heaps' law)."""
    diversity = tokens.variety(tokens.hashes) * np.sqrt(tokens.counts)
    return vote(bad=(diversity < 2.5) & (tokens.counts >= _MIN_TOKENS))


def _label_by_repeated_bigrams(tokens: Tokens) -> np.ndarray:
    distinct_bigram_ratio = tokens.variety(tokens.pairs(tokens.hashes))
    return vote(bad=(distinct_bigram_ratio < 0.3) & (tokens.counts >= _MIN_TOKENS))


LABELLERS: Mapping[str, Labeller] = {
    "plain_words": _label_by_plain_words,
    "function_words": _label_by_function_words,
    "sentences": _label_by_sentence_rate,
    "vocabulary": _label_by_lexical_diversity,
    "repeated_pairs": _label_by_repeated_bigrams,
    "stutter": lambda tokens: vote(bad=tokens.share(tokens.stutters) > 0.4),
    "symbols": lambda tokens: vote(bad=tokens.share(tokens.has_symbol) > 0.25),
    "shouting": lambda tokens: vote(bad=tokens.share(tokens.shouts) > 0.5),
    "piled_marks": lambda tokens: vote(bad=tokens.share(tokens.piles_marks) > 0.3),
    "letters": lambda tokens: vote(bad=tokens.share(tokens.has_letter) < 0.65),
}


@dataclass(frozen=True)
class LabelModel:
    """A model of conditionally independent labellers, one accuracy each (Dawid and Skene 1979).

    Attributes:
        prior: The prior probability that a text is good.
        accuracies: Each labeller's accuracy when it does not abstain.
    """

    prior: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization over distinct vote patterns, weighted by ``counts``.

        Accuracies are clipped to at least 0.5 to prevent label switching between good and bad.
        """
        model = cls(0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
        n_votes = counts @ (patterns != ABSTAIN)
        for _ in range(_EM_STEPS):
            n_good = counts * model.posterior(patterns)
            n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (
                patterns == BAD
            )
            accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                n_votes + _PRIOR_VOTES
            )
            model = cls(
                (n_good.sum() + 1) / (counts.sum() + 2), np.maximum(accuracies, 0.5)
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        return sigmoid(_log_odds(self.prior) + votes @ _log_odds(self.accuracies))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
