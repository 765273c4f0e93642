"""Data quality checks for a GPS log: invalid fixes, and anomalies that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    when,
)

from fleetprint.functions.clock import parse_time, seconds_between
from fleetprint.operators.blocks import RangeBlocks
from fleetprint.operators.cleaning import is_complete, is_out_of_range, usable_points
from fleetprint.operators.runs import RunAggregate
from fleetprint.operators.trajectories import SAME_PLATE_DAY, Boundary, TrackLog


def find_invalid_points(points: DataFrame) -> DataFrame:
    """Return the raw fixes that cleaning drops or repairs, with the first matching ``reason``."""
    reason = (
        when(~is_complete(points), "missing_value")
        .when(parse_time(col("fix_time")).isNull(), "bad_time")
        .when(col("latitude") == 0, "zero_latitude")
        .when(is_out_of_range(), "out_of_range")
    )
    invalid_points = points.withColumn("reason", reason).filter("reason IS NOT NULL")
    return invalid_points.withColumn("dropped", col("reason") != "out_of_range")


def count_late_arrivals(points: DataFrame) -> DataFrame:
    """Count usable fixes per ``file_day`` that arrived days late or out of order for their plate."""
    blocks = RangeBlocks(
        points, ["plate", "point_id"], ["fix_time"], prepare=usable_points
    )
    return (
        blocks.rows.select(
            "file_day",
            expr("greatest(datediff(file_day, to_date(fix_time)), 0) AS days_late"),
            (col("fix_time") < blocks.running_max("fix_time")).alias("out_of_order"),
        )
        .groupBy("file_day")
        .agg(
            count("*").alias("n_points"),
            count_if(col("days_late") > 0).alias("n_late"),
            F.max("days_late").alias("max_days_late"),
            count_if("out_of_order").alias("n_out_of_order"),
        )
    )


def find_duplicate_fixes(points: DataFrame) -> DataFrame:
    """Return duplicate ``(plate, fix_time)`` keys, with a summary of how their fixes differ."""
    return (
        usable_points(points)
        .groupBy("plate", "fix_time")
        .agg(
            count("*").alias("n_points"),
            count_distinct("longitude", "latitude", "status").alias("n_variants"),
            (F.min("status") != F.max("status")).alias("status_conflict"),
            F.min("point_id").alias("first_point_id"),
            F.max("point_id").alias("last_point_id"),
        )
        .filter("n_points > 1")
    )


def find_speed_outliers(points: DataFrame, max_speed: float = 50.0) -> DataFrame:
    """Return steps faster than ``max_speed`` m/s, assuming a minimum duration of one second."""
    return (
        TrackLog(points, remember=["point_id", "zeroed"])
        .motion.filter(col("distance") > max_speed * expr("greatest(time_diff, 1d)"))
        .selectExpr(
            "point_id",
            "previous_point_id",
            "plate",
            "distance",
            "time_diff",
            "zeroed OR previous_zeroed AS zeroed",
        )
    )


def find_reporting_gaps(points: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Return gaps longer than ``max_gap_seconds`` between fixes of the same vehicle and day."""
    return (
        TrackLog(points)
        .steps.filter("same_track")
        .select(
            "point_id",
            "plate",
            col("previous_fix_time").alias("gap_start"),
            col("fix_time").alias("gap_end"),
            seconds_between("previous_fix_time", "fix_time")
            .cast("bigint")
            .alias("gap_seconds"),
            (~col("starts_trajectory")).alias("inside_trajectory"),
        )
        .filter(col("gap_seconds") > max_gap_seconds)
    )


def find_boundary_merges(points: DataFrame) -> DataFrame:
    """Return status-only trajectories that span days or plates, with mislabelled fix counts."""
    log = TrackLog(points, Boundary.STATUS_ONLY)
    starts_plate_day = f"int(starts_trajectory OR NOT ({SAME_PLATE_DAY}))"
    plate_stats = log.runs(log.steps).summarize(
        {"n_days": RunAggregate.sum(starts_plate_day), "length": RunAggregate.size()},
        by=["plate"],
    )
    return (
        plate_stats.groupBy("trajectory_id")
        .agg(
            F.min("plate").alias("first_plate"),
            count("*").alias("n_plates"),
            F.sum("n_days").alias("n_plate_days"),
            F.sum("length").alias("n_points"),
            (F.sum("length") - min_by("length", "plate")).alias("n_mislabelled"),
        )
        .filter("n_plate_days > 1")
    )
