"""Fitted statistics for encoding unscaled point features as model input sequences."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, expr, lit, min_by, nvl

from fleetprint.operators.lengths import cap_from_percentile, fit_cap, length_percentile
from fleetprint.operators.scaling import FEATURES, SCALED_FEATURES, FeatureRanges
from fleetprint.operators.sequences import build_sequences

# Non-null on exactly one row per trajectory in a point features table.
TRAJECTORY_LENGTH = "if(step = 0, n_points, NULL)"

_KEY_COLUMNS = ("trajectory_id", "request_id", "trajectory_number")


@dataclass(frozen=True)
class Encoding:
    """Scales features by ``ranges`` and truncates sequences to ``length_cap`` steps."""

    ranges: FeatureRanges
    length_cap: int

    @staticmethod
    def measures() -> list[Column]:
        """Return the aggregate expressions over unscaled features that :meth:`from_row` reads."""
        return [
            *FeatureRanges.measures(),
            _length_cap_aggregate(expr(TRAJECTORY_LENGTH)),
        ]

    @staticmethod
    def merged_measures() -> list[Column]:
        """Return the equivalent of :meth:`measures` for :func:`compute_trajectory_stats` output."""
        return [
            *FeatureRanges.merged_measures(),
            _length_cap_aggregate(col("n_points")),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Encoding:
        return cls(FeatureRanges.from_row(row), row["length_cap"])

    @classmethod
    def fit(cls, features: DataFrame) -> Encoding:
        """Fit the feature ranges and the 95th-percentile length cap on unscaled features."""
        return cls.from_row(features.agg(*cls.measures()).first())

    @classmethod
    def cap_only(cls, trajectories: DataFrame) -> Encoding:
        """Fit only the length cap, using identity ranges that leave features unscaled."""
        ranges = FeatureRanges(
            (0.0,) * len(SCALED_FEATURES), (1.0,) * len(SCALED_FEATURES)
        )
        return cls(ranges, fit_cap(trajectories, "n_points") or 1)

    def narrowed_to_quartiles(self, features: DataFrame) -> Encoding:
        return replace(self, ranges=self.ranges.narrowed_to_quartiles(features))

    def sequences(self, features: DataFrame, element_type: str = "double") -> DataFrame:
        """Build one scaled sequence per trajectory from unscaled log or trace features.

        Non-feature columns, such as a label, take their values from the first step.
        """
        if self.length_cap < 1:
            raise ValueError(
                f"A length cap of {self.length_cap} leaves no step to read."
            )
        keys = [name for name in _KEY_COLUMNS if name in features.columns]
        passthrough_cols = [
            name for name in features.columns if name not in (*keys, "step", *FEATURES)
        ]
        return build_sequences(
            self.ranges.scale(features),
            self.length_cap,
            keys,
            passthrough_cols,
            element_type,
        )


def compute_trajectory_stats(features: DataFrame) -> DataFrame:
    """Return one row per trajectory with its ``n_points`` and feature ranges.

    The ranges and length cap for any subset of trajectories can be derived from these rows without
    rescanning the fixes. Non-feature columns take their values from the first step.
    """
    passthrough_cols = set(features.columns) - {
        "trajectory_id",
        "step",
        "n_points",
        *FEATURES,
    }
    return features.groupBy("trajectory_id").agg(
        *(min_by(name, "step").alias(name) for name in sorted(passthrough_cols)),
        count("*").alias("n_points"),
        *FeatureRanges.measures(),
    )


def _length_cap_aggregate(length: Column) -> Column:
    return nvl(cap_from_percentile(length_percentile(length)), lit(1)).alias(
        "length_cap"
    )
