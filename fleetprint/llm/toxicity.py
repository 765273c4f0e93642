"""Toxicity severity scoring with cumulative-link ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, pmod, xxhash64

from fleetprint.llm.keys import deduplicate_by_id
from fleetprint.llm.linear import SPARSE_ROW_TYPE, CumulativeLink, SparseRows
from fleetprint.llm.words import Words, iter_chunk_slices, map_texts
from fleetprint.storage import materialize, materialize_parquet

# Prefix lengths used for stemming, so that inflected forms of a word share features.
_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-count ratio of a feature. Offensive ones need a higher ratio and a high G statistic.
_MIN_ASSOCIATION = 1.5
_OFFENSIVE_LEAN, _OFFENSIVE_G = 3.0, 16.0

_L1, _L2 = 1.0, 0.01
_COUNTING_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Sparse word and stem features that discriminate between harmful and harmless texts.

    Attributes:
        keys: One hash per feature, 64 bits wide to avoid collisions with harmless words.
        leans: Each feature's log-count ratio (Wang and Manning 2012). Scaling by it lets rare
            features contribute.
        offensive: Whether each feature occurs almost exclusively in harmful texts.
    """

    keys: np.ndarray
    leans: np.ndarray
    offensive: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return each text's scaled ``log(1 + count)`` features and its offensive word count."""
        words = Words(texts)
        word_indices, keys = _extract_features(words)
        columns = pd.Index(self.keys).get_indexer(keys)
        word_indices = word_indices[columns >= 0]
        columns = columns[columns >= 0]
        counts = SparseRows.count(words.owners[word_indices], columns, len(texts))
        offensive_text_indices = words.owners[
            np.unique(word_indices[self.offensive[columns]])
        ]
        values = np.log1p(counts.values) * self.leans[counts.columns]
        return replace(counts, values=values), np.bincount(
            offensive_text_indices, minlength=len(texts)
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per feature, shared across all grade thresholds."""

    vocabulary: Vocabulary
    link: CumulativeLink

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        grades: DataFrame,
        n_grades: int,
        intensities: Sequence[int] = (),
        max_rows_per_grade: int = 10_000,
        max_features: int = 2048,
    ) -> SeverityModel:
        """Fit the model on the documents that have a grade.

        Rows with a null ID, a null text, or a null or out-of-range grade are skipped. Rows are
        deduplicated by ID, keeping the maximum grade and the maximum text. Extra columns are
        ignored. With no training data, the model predicts grade 0 for every text.

        Args:
            docs: Documents with ``doc_id`` and ``text``.
            grades: Labels with ``doc_id`` and ``grade``, from 0 (harmless) to ``n_grades - 1``.
            n_grades: Number of grades in the labels, at least 2.
            intensities: Offensive word count thresholds that add higher grades, for use with
                binary labels. A top-grade text gains one grade for each threshold it reaches.
            max_rows_per_grade: Grades with more documents are downsampled to this size by ID hash
                and reweighted to compensate.
            max_features: Maximum vocabulary size. With the row limit, this bounds solver memory.
        """
        if n_grades < 2:
            raise ValueError("There must be at least two grades.")
        sampled, grade_weights = _stratified_sample(
            grades, n_grades, max_rows_per_grade
        )
        graded_docs = materialize_parquet(
            docs.select("doc_id", "text").dropna().join(broadcast(sampled), "doc_id")
        )
        graded_docs = deduplicate_by_id(graded_docs, "doc_id", "text")
        vocabulary = _select_discriminative_features(graded_docs, max_features)

        def encode(texts: pa.Array) -> pa.Array:
            features, n_offensive = vocabulary.encode(texts)
            return pa.StructArray.from_arrays(
                [features.to_arrow(), n_offensive], ["x", "n"]
            )

        encoded = map_texts(encode, "text", f"struct<x: {SPARSE_ROW_TYPE}, n: bigint>")
        train_data = graded_docs.withColumn("encoded", encoded).select(
            "doc_id", "grade", "encoded.*"
        )
        train_data = train_data.toArrow().sort_by("doc_id")
        n_classes = n_grades + len(intensities)
        if not train_data.num_rows:
            return cls(
                vocabulary, CumulativeLink(np.zeros(0), np.full(n_classes - 1, np.inf))
            )

        labels = train_data["grade"].to_numpy()
        grade_offsets = np.searchsorted(
            sorted(intensities), train_data["n"], "right"
        ) * (labels == n_grades - 1)
        weights = grade_weights[labels] / grade_weights[labels].mean()
        targets = np.eye(n_classes)[labels + grade_offsets] * weights[:, None]
        features = SparseRows.from_arrow(train_data["x"].combine_chunks())
        link = CumulativeLink.fit(features, len(vocabulary.keys), targets, _L1, _L2)
        return cls(vocabulary, link)

    def assess(self, text: Column | str) -> Column:
        """Score a full text of any length as a struct of ``severity``, ``grade`` and ``exceeds``.

        ``severity`` is the expected grade and ``grade`` is the median, with ties rounded down.
        ``exceeds[k]`` is the probability of a grade above ``k``. Harmless words are not features,
        so padding does not dilute the score, and null or empty texts score as fully harmless.
        """
        link, vocabulary = self.link, self.vocabulary

        def predict(texts: pa.Array) -> pa.Array:
            exceedance_probs = link.exceeds(vocabulary.encode(texts)[0])
            columns = {
                "severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1),
                "exceeds": list(exceedance_probs),
            }
            return pa.record_batch(columns).to_struct_array()

        return_type = "struct<severity: double, grade: bigint, exceeds: array<double>>"
        return map_texts(predict, text, return_type)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash key of every word and stem."""
    word_indices = [np.arange(len(words.hashes))]
    keys = [words.hashes]
    for length in _STEM_LENGTHS:
        word_indices.append(
            long_words := np.flatnonzero(words.ends - words.starts > length)
        )
        keys.append(
            words.hash_span(
                words.starts[long_words] - 1, words.starts[long_words] + length
            )
        )
    return np.concatenate(word_indices), np.concatenate(keys).view(np.int64)


def _stratified_sample(
    grades: DataFrame, n_grades: int, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return up to ``max_rows`` IDs per grade, and each grade's inverse sampling rate."""
    valid_grades = materialize(
        grades.where(col("doc_id").isNotNull() & col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    grade_counts = dict(valid_grades.groupBy("grade").count().collect())
    grade_weights = np.array(
        [max(grade_counts.get(grade, 0) / max_rows, 1) for grade in range(n_grades)]
    )

    def sample_grade(grade: int) -> DataFrame:
        hash_bucket = pmod(xxhash64("doc_id"), lit(grade_counts.get(grade, 1)))
        candidates = valid_grades.where(
            (col("grade") == grade) & (hash_bucket < 2 * max_rows)
        )
        return candidates.orderBy(hash_bucket, "doc_id").limit(max_rows)

    return reduce(DataFrame.union, map(sample_grade, range(n_grades))), grade_weights


def _select_discriminative_features(
    graded_docs: DataFrame, max_features: int
) -> Vocabulary:
    """Select the features most significantly associated with ``grade > 0``, by G statistic."""
    counts = materialize(
        graded_docs.mapInArrow(
            _count_document_frequencies, "key bigint, harmless double, harmful double"
        )
        .groupBy("key")
        .agg(F.sum("harmless").alias("harmless"), F.sum("harmful").alias("harmful"))
        .where("harmless + harmful > 1")
    )
    harmless = col("harmless")
    harmful = col("harmful")
    totals = [
        (total or 0) + 1
        for total in counts.agg(F.sum(harmless), F.sum(harmful)).first()
    ]

    def log_ratio(count: Column, total: float) -> Column:
        expected_share = total / sum(totals)
        return log(
            (count + expected_share) / ((harmless + harmful + 1) * expected_share)
        )

    log_harmless = log_ratio(harmless, totals[0])
    log_harmful = log_ratio(harmful, totals[1])
    top_features = (
        counts.withColumns(
            {
                "lean": log_harmful - log_harmless,
                "g": 2 * (harmless * log_harmless + harmful * log_harmful),
            }
        )
        .where(col("lean") > _MIN_ASSOCIATION)
        .orderBy(desc("g"), "key")
        .limit(max_features)
        .toArrow()
    )
    keys, log_ratios, g_stats = (
        top_features[name].to_numpy() for name in ("key", "lean", "g")
    )
    return Vocabulary(
        keys, log_ratios, (log_ratios > _OFFENSIVE_LEAN) & (g_stats > _OFFENSIVE_G)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the harmless and harmful documents containing each feature."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _COUNTING_CHUNK_BYTES):
            words = Words(batch["text"][chunk])
            word_indices, keys = _extract_features(words)
            feature_indices, keys = pd.factorize(keys)
            term_counts = SparseRows.count(
                words.owners[word_indices], feature_indices, len(words.counts)
            )
            is_harmful = batch["grade"][chunk].to_numpy()[term_counts.rows] > 0
            yield pa.record_batch(
                {
                    "key": keys,
                    "harmless": np.bincount(term_counts.columns, ~is_harmful).astype(
                        float
                    ),
                    "harmful": np.bincount(term_counts.columns, is_harmful).astype(
                        float
                    ),
                }
            )
