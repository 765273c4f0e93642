"""Word-level language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known 5-grams, backing off to
4-grams if it has none, and so on down to single characters. The prediction is the language with
the highest total score over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, pmod, xxhash64

from fleetprint.llm.words import (
    LETTER,
    MARK,
    Words,
    iter_chunk_slices,
    map_texts,
    ranges,
)
from fleetprint.session import configure_arrow_batch_size
from fleetprint.sources.tables import create_local_df
from fleetprint.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Default frequency for a feature that was not observed in a language.
UNSEEN_FREQUENCY = 1e-7

# Character n-gram features have order 1 to _MAX_NGRAM_ORDER. Order 0 denotes whole words.
_MAX_NGRAM_ORDER = 5
_COUNTING_CHUNK_BYTES = 1 << 20
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and character n-grams.

    Attributes:
        languages: The languages seen in training, sorted.
        entries: Arrays ``feature``, ``language`` and ``gain``, sorted by feature. The gain is
            ``log(frequency / UNSEEN_FREQUENCY)``.
    """

    languages: list[str]
    entries: Broadcast

    @classmethod
    def fit(
        cls, docs: DataFrame, max_documents: int = 10_000, min_frequency: float = 5e-6
    ) -> LanguageModel:
        """Fit feature frequencies on rows with a non-null ``lang`` and a letter in ``text``.

        Duplicate rows are all counted, and other columns are ignored. If no rows qualify, the
        model has no languages.

        Args:
            docs: Training data with ``text`` and ``lang`` columns.
            max_documents: Approximate cap on documents per language. Larger languages are
                downsampled by a hash of the text.
            min_frequency: Rarer features are treated as unseen. This limits the model to
                ``6 / min_frequency`` entries per language, regardless of corpus size.
        """
        configure_arrow_batch_size(spark := docs.sparkSession)
        labelled = (
            docs.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
        )
        doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"There are more than {MAX_LANGUAGES} different values of lang."
            )

        rates = [
            (lang, lang_id, max_documents / n_docs)
            for lang_id, (lang, n_docs) in enumerate(doc_counts)
        ]
        rates = create_local_df(
            spark, rates, "lang string, language bigint, rate double"
        )
        hash_fraction = (
            pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
        )
        sample = labelled.join(broadcast(rates), "lang").where(
            hash_fraction < col("rate")
        )
        counts = materialize(
            sample.select("language", "text")
            .mapInArrow(
                _count_features,
                "language bigint, order bigint, feature bigint, n double",
            )
            .groupBy("language", "order", "feature")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        frequency = col("n") / col("total")
        entries = (
            counts.join(broadcast(totals), ["language", "order"])
            .where(frequency >= max(min_frequency, UNSEEN_FREQUENCY))
            .select(
                "feature", "language", log(frequency / UNSEEN_FREQUENCY).alias("gain")
            )
            .toArrow()
            .sort_by([("feature", "ascending"), ("language", "ascending")])
        )
        arrays = {name: entries[name].to_numpy() for name in entries.column_names}
        return cls(
            [lang for lang, _ in doc_counts], spark.sparkContext.broadcast(arrays)
        )

    def identify(self, text: Column | str) -> Column:
        """Predict the language of a text of any length, as a ``lang_pred`` and ``score`` struct.

        The score is the predicted language's posterior probability times the fraction of words
        with a known feature, so it is 0 for an unseen script. Ties resolve to the first language
        in sort order. Returns ``und`` and 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        languages, entries = self.languages, self.entries

        def predict(texts: pa.Array) -> pa.Array:
            words = Words(texts, LETTER | MARK)
            word_codes, unique_indices = _factorize_words(words)
            gains, is_known = _score_words(
                words, unique_indices, entries.value, max(len(languages), 1)
            )
            totals = np.column_stack(
                [words.total(column[word_codes]) for column in gains.T]
            )
            posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            can_predict = (words.total((words.contents() & LETTER) != 0) > 0) & bool(
                languages
            )
            predicted_ids = np.where(can_predict, totals.argmax(axis=1), len(languages))
            columns = {
                "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_ids),
                "score": can_predict * posterior * words.share(is_known[word_codes]),
            }
            return pa.record_batch(columns).to_struct_array()

        return map_texts(predict, text, "struct<lang_pred: string, score: double>")


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each word, and the index of one occurrence per distinct word."""
    word_codes, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[word_codes] = np.arange(len(word_codes))
    return word_codes, unique_indices


def _extract_ngram_features(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract features of one order, returning each one's position in ``word_indices`` and hash.

    N-grams longer than one character include the spaces around their word.
    """
    if order == 0:
        return np.arange(len(word_indices)), words.hashes[word_indices].view(np.int64)
    padding = int(order > 1)
    starts = words.starts[word_indices] - padding
    ends = words.ends[word_indices] + padding
    parent_indices, starts = ranges(starts, np.maximum(ends - starts - order + 1, 0))
    return parent_indices, (words.hash_span(starts, starts + order) + order).view(
        np.int64
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = batch["text"].filter(languages == language)
            for chunk in iter_chunk_slices(texts, _COUNTING_CHUNK_BYTES):
                yield from _count_language_features(
                    Words(texts[chunk], LETTER | MARK), language
                )


def _count_language_features(words: Words, language: int) -> Iterator[pa.RecordBatch]:
    word_codes, unique_indices = _factorize_words(words)
    word_counts = np.bincount(word_codes)
    for order in range(_MAX_NGRAM_ORDER + 1):
        parent_indices, keys = _extract_ngram_features(words, unique_indices, order)
        feature_codes, features = pd.factorize(keys)
        yield pa.record_batch(
            {
                "language": np.full(len(features), language),
                "order": np.full(len(features), order),
                "feature": features,
                "n": np.bincount(feature_codes, word_counts[parent_indices]).astype(
                    float
                ),
            }
        )


def _score_words(
    words: Words,
    word_indices: np.ndarray,
    entries: dict[str, np.ndarray],
    n_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected word's gain per language, and whether it has any known feature."""
    gains = np.zeros((len(word_indices), n_languages))
    n_known = np.zeros(len(word_indices), np.int64)
    for order in (0, *range(_MAX_NGRAM_ORDER, 0, -1)):
        pending = np.flatnonzero(n_known == 0)
        parent_indices, keys = _extract_ngram_features(
            words, word_indices[pending], order
        )
        parent_indices = pending[parent_indices]
        feature_codes, keys = pd.factorize(keys, sort=True)
        first_entry = np.searchsorted(entries["feature"], keys, "left")[feature_codes]
        n_entries = (
            np.searchsorted(entries["feature"], keys, "right")[feature_codes]
            - first_entry
        )
        n_known += np.bincount(
            parent_indices[n_entries > 0], minlength=len(word_indices)
        )

        feature_indices, entry_indices = ranges(first_entry, n_entries)
        flat_indices = (
            parent_indices[feature_indices] * n_languages
            + entries["language"][entry_indices]
        )
        gains += np.bincount(
            flat_indices, entries["gain"][entry_indices], gains.size
        ).reshape(gains.shape)
    return gains / np.maximum(n_known, 1)[:, None], n_known > 0
