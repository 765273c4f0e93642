"""Learn a quality score from heuristics alone using weak supervision (Ratner et al. 2016).

Overlapping labellers vote on every document. A label model estimates their accuracies from their
agreement across the corpus and converts each document's votes into a probability of high quality.
These soft labels train a logistic scorer on hashed features, which can also score texts on which
the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleetprint.llm.labellers import LABELLERS, Labeller, LabelModel, Tokens
from fleetprint.llm.linear import SPARSE_ROW_TYPE, CumulativeLink, SparseRows
from fleetprint.llm.words import map_texts, mix64

# Caps the size of the vote pattern table, which has at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

# Words are hashed into one range of feature columns, and shapes and shape bigrams into another.
_HASH_BUCKETS = 1 << 12
_L2_PENALTY = 0.05
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the scorer trained on their votes."""

    accuracies: dict[str, float]
    scorer: CumulativeLink

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        max_rows: int = 5000,
    ) -> QualityModel:
        """Fit the model on the ``text`` column of ``docs_df``; no labels are needed.

        Null and blank texts are skipped. Duplicate texts all count towards the accuracies but are
        deduplicated for the scorer. Other columns are ignored. Empty input produces a model that
        scores every non-blank text 0.5.

        Args:
            docs_df: The corpus. Accuracies are estimated on all of it, without sampling.
            labellers: The labelling functions, keyed by name.
            max_rows: The maximum number of texts used to train the scorer, sampled by hash.
        """
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers.")
        texts_df = docs_df.select("text").filter(col("text").rlike(r"\S"))

        def apply_labellers(chunk: pa.Array) -> pa.Array:
            tokens = Tokens(chunk)
            vote_matrix = np.column_stack(
                [labeller(tokens) for labeller in labellers.values()]
            )
            return pa.array(list(vote_matrix.astype(np.int8)))

        def to_vote_matrix(table: pa.Table) -> np.ndarray:
            return (
                table["votes"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(labellers))
            )

        votes = map_texts(apply_labellers, "text", "array<tinyint>").alias("votes")
        vote_patterns = texts_df.select(votes).groupBy("votes").count().toArrow()
        counts = vote_patterns["count"].to_numpy()
        label_model = LabelModel.fit(to_vote_matrix(vote_patterns), counts)

        training_rows = _sample_training_rows(
            texts_df, votes, max_rows, int(counts.sum())
        )
        soft_labels = label_model.posterior(to_vote_matrix(training_rows))
        features = SparseRows.from_arrow(training_rows["features"].combine_chunks())
        targets = np.column_stack([1 - soft_labels, soft_labels])
        scorer = CumulativeLink.fit(
            features, 2 * _HASH_BUCKETS, targets, l1=0.0, l2=_L2_PENALTY
        )
        return cls(
            dict(zip(labellers, label_model.accuracies.tolist(), strict=True)), scorer
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the untruncated text is high quality; 0 if null or blank."""

        def predict(texts: pa.Array) -> pa.Array:
            tokens = Tokens(texts)
            return pa.array(
                self.scorer.exceeds(_extract_features(tokens))[:, 0]
                * (tokens.counts > 0)
            )

        return map_texts(predict, text, "double")


def _sample_training_rows(
    texts_df: DataFrame, votes: Column, max_rows: int, n_texts: int
) -> pa.Table:
    """Collect the votes and features of the distinct texts with the lowest hashes."""
    sample_key = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    features = map_texts(
        lambda chunk: _extract_features(Tokens(chunk)).to_arrow(),
        "text",
        SPARSE_ROW_TYPE,
    )
    sampled_df = texts_df.filter(
        sample_key < 1.25 * max_rows / max(n_texts, 1)
    ).distinct()
    training_df = sampled_df.select(
        sample_key.alias("draw"), votes, features.alias("features")
    )
    return training_df.orderBy("draw").limit(max_rows).toArrow()


def _extract_features(tokens: Tokens) -> SparseRows:
    """Return square-root relative frequencies of hashed tokens, token shapes and shape bigrams."""
    columns = [
        tokens.hashes % _HASH_BUCKETS,
        mix64(tokens.shapes) % _HASH_BUCKETS + _HASH_BUCKETS,
        tokens.pairs(tokens.shapes) % _HASH_BUCKETS + _HASH_BUCKETS,
    ]
    rows = np.tile(tokens.owners, len(columns))
    counts = SparseRows.count(rows, np.concatenate(columns), len(tokens.counts))
    return replace(counts, values=np.sqrt(counts.values / tokens.counts[counts.rows]))
