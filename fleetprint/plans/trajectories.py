"""Jobs that segment ``gps_points`` into trajectories and compute their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetprint.operators import activity, lengths, quality
from fleetprint.operators.labels import get_label_distribution
from fleetprint.operators.trajectories import Boundary, TrackLog
from fleetprint.sources.tables import read_labels, read_points

_STEP_COLUMNS = ("point_id", "distance", "time_diff", "speed")


def segment_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix a trajectory ID and step, splitting each plate-day on status changes."""
    return TrackLog(read_points(spark, data_dir)).segments("point_id")


def segment_status_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix a trajectory ID and step, splitting only on status changes."""
    return TrackLog(read_points(spark, data_dir), Boundary.STATUS_ONLY).segments(
        "point_id"
    )


def step_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed since the previous fix in the same plate-day."""
    return TrackLog(read_points(spark, data_dir)).motion.select(*_STEP_COLUMNS)


def step_motion_status_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed per fix, ignoring day and plate boundaries."""
    track_log = TrackLog(read_points(spark, data_dir), Boundary.STATUS_ONLY)
    return track_log.motion.select(*_STEP_COLUMNS)


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table: plate, time range, point count, distance and speed per trajectory."""
    return TrackLog(read_points(spark, data_dir)).trips()


def approx_trajectory_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trajectory's distance on a sphere, which is cheaper than the geodesic."""
    return activity.spherical_trip_distances(read_points(spark, data_dir))


def boundary_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status-only trajectories that span multiple days or plates."""
    return quality.find_boundary_merges(read_points(spark, data_dir))


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trajectory lengths: count, mean, standard deviation, range and quartiles."""
    return lengths.summarize_lengths(_load_trajectory_lengths(spark, data_dir))


def length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of trajectory lengths."""
    return lengths.get_length_distribution(_load_trajectory_lengths(spark, data_dir))


def length_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sequence length cap at the 95th percentile and report how much data is retained."""
    return lengths.summarize_truncation(_load_trajectory_lengths(spark, data_dir))


def driver_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trajectory lengths per plate, including the fixes truncated by the global cap."""
    return lengths.summarize_lengths_by_plate(_load_trajectory_lengths(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trajectory length with a mergeable sketch."""
    return lengths.approximate_quantiles(_load_trajectory_lengths(spark, data_dir))


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and how much data lacks a valid label before training."""
    return get_label_distribution(
        _load_trajectory_lengths(spark, data_dir), read_labels(spark, data_dir)
    )


def _load_trajectory_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return TrackLog(read_points(spark, data_dir)).lengths()
