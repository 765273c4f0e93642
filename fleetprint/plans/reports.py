"""Fleet activity reports built from ``gps_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetprint.operators import activity
from fleetprint.operators.trajectories import TrackLog
from fleetprint.sources.tables import read_labels, read_points


def driver_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, total distance and average speed by plate and status."""
    return activity.status_summary(TrackLog(read_points(spark, data_dir)).trips())


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and active/idle distance and duration by plate and day."""
    return activity.daily_activity(TrackLog(read_points(spark, data_dir)).trips())


def class_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and median speed by class and hour of day."""
    return activity.hourly_activity_by_class(
        read_points(spark, data_dir), read_labels(spark, data_dir)
    )


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle stops lasting at least three minutes."""
    return activity.detect_stops(read_points(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active trips, distinct plates and mean duration by origin and destination cell."""
    return activity.origin_destination_flows(read_points(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plate's median and 95th percentile speed, which are robust to GPS outliers."""
    return activity.speed_quantiles(read_points(spark, data_dir))


def approx_cell_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet coverage: fix count and approximate distinct plate count per grid cell."""
    return activity.coverage(read_points(spark, data_dir))
