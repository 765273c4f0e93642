"""Value ranges of the scaled features, and drift relative to a model's training ranges.

Both use per-trajectory aggregates, so the point-level feature table is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from fleetprint.operators.runs import RunAggregate
from fleetprint.operators.scaling import SCALED_FEATURES, TRIP_FEATURES, FeatureRanges
from fleetprint.operators.trajectories import TrackLog


def compute_feature_ranges(track_log: TrackLog) -> DataFrame:
    """Return one row per scaled ``feature`` with ``min_value`` and ``max_value`` over all fixes."""
    trip_aggs, global_aggs = {}, []
    for name in SCALED_FEATURES:
        for stat, agg_func in (("min", RunAggregate.min), ("max", RunAggregate.max)):
            column = name if name in TRIP_FEATURES else f"{stat}_{name}"
            global_aggs.append(f"{stat}({column}) AS {stat}_{name}")
            if name not in TRIP_FEATURES:
                trip_aggs[column] = agg_func(name)
    bounds = track_log.trips(**trip_aggs).selectExpr(*global_aggs)
    return bounds.selectExpr(
        f"{_unpivot_features_sql('min', 'max')} AS (feature, min_value, max_value)"
    )


def daily_drift(track_log: TrackLog, ranges: FeatureRanges) -> DataFrame:
    """Count the fixes below and above ``ranges`` for each day and scaled feature."""
    trip_aggs = {}
    daily_aggs = ["sum(n_points) AS n_points"]
    for name, (low, high) in ranges.as_sql().items():
        for side, out_of_range in (
            ("below", f"{name} < {low}"),
            ("above", f"{name} > {high}"),
        ):
            column = f"{side}_{name}"
            if name in TRIP_FEATURES:
                daily_aggs.append(f"sum(if({out_of_range}, n_points, 0)) AS {column}")
            else:
                trip_aggs[column] = RunAggregate.sum(f"int({out_of_range})")
                daily_aggs.append(f"sum({column}) AS {column}")
    return (
        track_log.trips(**trip_aggs)
        .groupBy(to_date("start_time").alias("fix_date"))
        .agg(*map(expr, daily_aggs))
        .selectExpr(
            "*",
            f"{_unpivot_features_sql('below', 'above')} AS (feature, n_below, n_above)",
        )
        .select("fix_date", "feature", "n_points", "n_below", "n_above")
    )


def _unpivot_features_sql(first_prefix: str, second_prefix: str) -> str:
    """Build SQL that unpivots each feature's two ``<prefix>_<feature>`` columns into one row."""
    stack_args = ", ".join(
        f"'{name}', {first_prefix}_{name}, {second_prefix}_{name}"
        for name in SCALED_FEATURES
    )
    return f"stack({len(SCALED_FEATURES)}, {stack_args})"
