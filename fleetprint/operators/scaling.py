"""Model input features and min-max scaling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from fleetprint.operators.quantiles import exact_quantiles

# Classifier input features, in the order expected by the input layer.
FEATURES = (
    "longitude",
    "latitude",
    "status",
    "distance",
    "speed",
    "total_distance",
    "average_speed",
    "sin_time",
    "cos_time",
)

# Features to scale, in the order in which a saved model stores their ranges.
SCALED_FEATURES = (
    "longitude",
    "latitude",
    "distance",
    "speed",
    "total_distance",
    "average_speed",
)

# Trajectory-level features, which are constant across all fixes of a trajectory.
TRIP_FEATURES = ("total_distance", "average_speed")
STEP_FEATURES = tuple(name for name in FEATURES if name not in TRIP_FEATURES)


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each of :data:`SCALED_FEATURES`."""

    low: tuple[float, ...]
    high: tuple[float, ...]

    @staticmethod
    def measures() -> list[Column]:
        """Return the ``range_min`` and ``range_max`` aggregates that :meth:`from_row` reads."""

        def aggregate_bounds(agg_func: str) -> Column:
            bounds_sql = ", ".join(
                f"coalesce({agg_func}({name}), 0d)" for name in SCALED_FEATURES
            )
            return expr(f"array({bounds_sql}) AS range_{agg_func}")

        return [aggregate_bounds("min"), aggregate_bounds("max")]

    @staticmethod
    def merged_measures() -> list[Column]:
        """Return aggregates that merge existing per-row ``range_min`` and ``range_max`` arrays."""

        def merge_bounds(agg_func: str) -> Column:
            indices = range(len(SCALED_FEATURES))
            bounds_sql = ", ".join(
                f"coalesce({agg_func}(range_{agg_func}[{i}]), 0d)" for i in indices
            )
            return expr(f"array({bounds_sql}) AS range_{agg_func}")

        return [merge_bounds("min"), merge_bounds("max")]

    @classmethod
    def from_row(cls, row: Row) -> FeatureRanges:
        return cls(tuple(row["range_min"]), tuple(row["range_max"]))

    @classmethod
    def fit(cls, features: DataFrame) -> FeatureRanges:
        """Fit the min-max ranges on unscaled features."""
        return cls.from_row(features.agg(*cls.measures()).first())

    def narrowed_to_quartiles(self, features: DataFrame) -> FeatureRanges:
        """Return interquartile ranges, keeping the current range where the quartiles are equal.

        A single GPS outlier can widen the min-max range until a whole city scales to one value.
        Quartiles preserve the differences in location and speed that distinguish drivers.
        """
        unpivoted = features.unpivot([], list(SCALED_FEATURES), "feature", "value")
        quartile_rows = exact_quantiles(
            unpivoted, ["feature"], "value", [0.25, 0.75]
        ).collect()
        quartiles = {(row.feature, row.fraction): row.quantile for row in quartile_rows}
        iqr_bounds = [
            (quartiles.get((name, 0.25)), quartiles.get((name, 0.75)))
            for name in SCALED_FEATURES
        ]
        current_bounds = zip(self.low, self.high)
        return FeatureRanges(
            *zip(
                *(
                    new if new[0] != new[1] else old
                    for new, old in zip(iqr_bounds, current_bounds)
                )
            )
        )

    def as_sql(self) -> dict[str, tuple[str, str]]:
        """Return each feature's minimum and maximum as SQL constants."""
        if any(
            len(values) != len(SCALED_FEATURES) or None in values
            for values in (self.low, self.high)
        ):
            raise ValueError(
                f"{self} does not give a range for each of {SCALED_FEATURES}."
            )
        bounds = zip(SCALED_FEATURES, self.low, self.high)
        return {
            name: (f"double('{low}')", f"double('{high}')")
            for name, low, high in bounds
        }

    def scale(self, features: DataFrame) -> DataFrame:
        """Scale each range to [0, 1] without clipping. A zero-width range yields 0."""
        return _min_max_scale(features, self.as_sql())


def scale_per_group(features: DataFrame, group_key: str) -> DataFrame:
    """Min-max scale features within each ``group_key`` group. Group sizes must be bounded."""
    bounds = {name: (f"min_{name}", f"max_{name}") for name in SCALED_FEATURES}
    min_max_cols = {
        f"{agg_func}_{name}": expr(
            f"{agg_func}({name}) OVER (PARTITION BY {group_key})"
        )
        for name in SCALED_FEATURES
        for agg_func in ("min", "max")
    }
    return _min_max_scale(features.withColumns(min_max_cols), bounds).drop(
        *min_max_cols
    )


def scale_by_columns(features: DataFrame) -> DataFrame:
    """Scale each row using its own ``range_min`` and ``range_max`` columns."""
    indexed_names = enumerate(SCALED_FEATURES)
    return _min_max_scale(
        features,
        {name: (f"range_min[{i}]", f"range_max[{i}]") for i, name in indexed_names},
    )


def _min_max_scale(
    features: DataFrame, bounds: Mapping[str, tuple[str, str]]
) -> DataFrame:
    return features.withColumns(
        {
            name: expr(f"if({high} > {low}, ({name} - {low}) / ({high} - {low}), 0d)")
            for name, (low, high) in bounds.items()
        }
    )
