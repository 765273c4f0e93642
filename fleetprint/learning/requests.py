"""Inference for requests to identify a raw trace.

Each request is classified by its first trajectory. Every distinct request produces exactly one row
with ``n_steps``, the number of fixes passed to the model, and ``prediction``, which is null if the
trace has no usable fix.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, min_by

from fleetprint.learning.model import TrajectoryModel
from fleetprint.operators import traces
from fleetprint.operators.cleaning import with_fix_date
from fleetprint.operators.encoding import (
    TRAJECTORY_LENGTH,
    Encoding,
    compute_trajectory_stats,
)
from fleetprint.operators.labels import filter_labelled
from fleetprint.operators.lengths import cap_from_percentile, length_percentile
from fleetprint.operators.scaling import FEATURES, scale_by_columns, scale_per_group
from fleetprint.operators.sequences import build_sequences
from fleetprint.operators.splits import select_first_points
from fleetprint.operators.trajectories import TrackLog
from fleetprint.storage import materialize

REQUESTS_PER_TASK = 50_000
STEPS_PER_TASK = 2_000_000


def answer(requests: DataFrame, model: Transformer) -> DataFrame:
    """Classify each trace using the model's stored scaling ranges and length cap.

    Accepts any transformer that, like :class:`TrajectoryModel`, maps point features to a
    ``length`` and a ``prediction`` per trajectory.
    """
    first_trajectories = _select_first_trajectories(requests, traces.features(requests))
    return _join_predictions_to_requests(requests, model.transform(first_trajectories))


def answer_self_scaled(requests: DataFrame, model: TrajectoryModel) -> DataFrame:
    """Classify each trace using its own scaling ranges and length cap instead of the model's."""
    percentile = length_percentile(expr(TRAJECTORY_LENGTH))
    length_cap = cap_from_percentile(percentile.over(Window.partitionBy("request_id")))
    scaled = scale_per_group(traces.features(requests), "request_id").withColumn(
        "cap", length_cap
    )
    first_trajectories = _select_first_trajectories(requests, scaled)
    sequences = build_sequences(
        first_trajectories, col("cap"), ["request_id"], element_type="double"
    )
    return _join_predictions_to_requests(requests, model.score(sequences))


def predict_labelled_days(
    points: DataFrame, labels: DataFrame, model: TrajectoryModel
) -> DataFrame:
    """Score each labelled plate-day as a request and return its ``label`` and both predictions.

    ``stored`` is the :func:`answer` prediction and ``self`` is the :func:`answer_self_scaled` one.
    A day of fixes may be too large for one row, so it is never collected into an array. Its scaling
    ranges and length cap are aggregated from per-trajectory statistics instead.
    """
    features = TrackLog(points).features("plate", "fix_time")
    trajectory_stats = with_fix_date(compute_trajectory_stats(features))
    daily_stats = trajectory_stats.groupBy("plate", "fix_date").agg(
        F.min("trajectory_id").alias("trajectory_id"),
        min_by("n_points", "trajectory_id").alias("first_length"),
        *Encoding.merged_measures(),
    )
    required_length = least(
        "first_length", greatest("length_cap", lit(model.encoding.length_cap))
    )
    daily_stats = filter_labelled(daily_stats, labels, model.n_classes).withColumn(
        "n_points", required_length
    )
    steps = features.select("trajectory_id", "step", *FEATURES)
    first_points = materialize(select_first_points(steps, daily_stats))

    parallelism = points.sparkSession.sparkContext.defaultParallelism
    first_points = first_points.repartition(
        max(parallelism, first_points.count() // STEPS_PER_TASK), "trajectory_id"
    )
    model_scaled_preds = model.transform(first_points.select(*steps.columns, "label"))
    self_scaled_preds = model.score(
        build_sequences(
            scale_by_columns(first_points), col("length_cap"), element_type="double"
        )
    )
    return model_scaled_preds.selectExpr(
        "trajectory_id", "label", "prediction AS stored"
    ).join(
        self_scaled_preds.selectExpr("trajectory_id", "prediction AS self"),
        "trajectory_id",
    )


def _select_first_trajectories(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Select each request's first trajectory and size the partitions by request count.

    Spark would size them by bytes, which underestimates the cost of scoring.
    """
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, requests.count() // REQUESTS_PER_TASK)
    return features.filter("trajectory_number = 1").repartition(
        n_partitions, "request_id"
    )


def _join_predictions_to_requests(
    requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    return (
        requests.select("request_id")
        .distinct()
        .join(predictions, "request_id", "left")
        .selectExpr("request_id", "nvl(length, 0) AS n_steps", "prediction")
    )
