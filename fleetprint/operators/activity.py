"""Fleet activity metrics: trips, stops, origin-destination flows, coverage and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    to_date,
)

from fleetprint.functions.clock import seconds_between
from fleetprint.functions.geodesy import great_circle_distance, grid_cell_index
from fleetprint.operators.cleaning import clean
from fleetprint.operators.labels import filter_labelled_fixes
from fleetprint.operators.quantiles import exact_quantiles
from fleetprint.operators.runs import RunAggregate, Runs
from fleetprint.operators.trajectories import (
    POSITION,
    STEP_ORIGIN,
    TRIP_AGGREGATES,
    TrackLog,
    with_step_origin,
)
from fleetprint.storage import materialize

IS_ACTIVE = "status = 1"


def status_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip and fix counts, distance and mean per-trip speed by plate and status."""
    return trips.groupBy("plate", "status").agg(
        count("*").alias("n_trajectories"),
        F.sum("n_points").alias("n_points"),
        F.sum("total_distance").alias("total_distance"),
        avg("average_speed").alias("average_speed"),
    )


def daily_activity(trips: DataFrame) -> DataFrame:
    """Aggregate time span, trip counts, and active and idle distance and time by plate and day."""
    seconds = seconds_between("start_time", "end_time").cast("bigint")
    return (
        trips.withColumns({"fix_date": to_date("start_time"), "seconds": seconds})
        .groupBy("plate", "fix_date")
        .agg(
            F.min("start_time").alias("first_time"),
            F.max("end_time").alias("last_time"),
            count("*").alias("n_trajectories"),
            expr(f"count_if({IS_ACTIVE}) AS n_active"),
            expr(f"sum(if({IS_ACTIVE}, total_distance, 0d)) AS active_distance"),
            expr(f"sum(if({IS_ACTIVE}, seconds, 0L)) AS active_seconds"),
            expr(f"sum(if({IS_ACTIVE}, 0d, total_distance)) AS idle_distance"),
            expr(f"sum(if({IS_ACTIVE}, 0L, seconds)) AS idle_seconds"),
        )
    )


def hourly_activity_by_class(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute fix and plate counts, active share and exact median speed by class and hour of day."""
    keys = ["label", "hour_of_day"]
    track_log = TrackLog(points)
    speeds = materialize(
        filter_labelled_fixes(track_log, track_log.motion, labels).selectExpr(
            "plate",
            "label",
            "hour(fix_time) AS hour_of_day",
            f"{IS_ACTIVE} AS active",
            "speed",
        )
    )
    counts = speeds.groupBy(*keys).agg(
        count("*").alias("n_points"),
        count_distinct("plate").alias("n_plates"),
        (count_if("active") / count("*")).alias("active_share"),
    )
    medians = exact_quantiles(speeds, keys, "speed", [0.5])
    return counts.join(medians.selectExpr(*keys, "quantile AS median_speed"), keys)


def detect_stops(points: DataFrame, min_seconds: int = 180) -> DataFrame:
    """Find trajectory segments that stay at one reported position for at least ``min_seconds``."""
    track_log = TrackLog(points, remember=["reported_longitude", "reported_latitude"])
    starts_run = """starts_trajectory OR reported_longitude != previous_reported_longitude
                                 OR reported_latitude != previous_reported_latitude"""
    position_aggs = {name: RunAggregate.first(f"reported_{name}") for name in POSITION}
    duration = seconds_between("start_time", "end_time").cast("bigint")
    stops = Runs(track_log.blocks, track_log.steps, starts_run, "stay_id").summarize(
        TRIP_AGGREGATES
        | position_aggs
        | {"first_point_id": RunAggregate.first("point_id")},
        having=duration >= min_seconds,
    )
    columns = ["first_point_id", "plate", "status", *POSITION, "start_time"]
    return stops.select(*columns, duration.alias("duration_seconds"), "n_points")


def origin_destination_flows(points: DataFrame) -> DataFrame:
    """Aggregate active trips with at least two fixes by origin and destination grid cell."""
    track_log = TrackLog(points)
    cells = track_log.steps.withColumns(
        {"x": grid_cell_index("longitude"), "y": grid_cell_index("latitude")}
    )
    endpoint_aggs = {
        "origin_x": RunAggregate.first("x"),
        "origin_y": RunAggregate.first("y"),
        "destination_x": RunAggregate.last("x"),
        "destination_y": RunAggregate.last("y"),
    }
    is_trip = expr(f"{IS_ACTIVE} AND n_points > 1")
    trips = track_log.runs(cells).summarize(
        TRIP_AGGREGATES | endpoint_aggs, having=is_trip
    )
    return trips.groupBy(*endpoint_aggs).agg(
        count("*").alias("n_trips"),
        count_distinct("plate").alias("n_plates"),
        avg(seconds_between("start_time", "end_time")).alias("mean_seconds"),
    )


def coverage(points: DataFrame) -> DataFrame:
    """Count fixes and estimate distinct plates (about 1% standard error) per grid cell."""
    return (
        clean(points)
        .groupBy(
            grid_cell_index("longitude").alias("cell_x"),
            grid_cell_index("latitude").alias("cell_y"),
        )
        .agg(
            count("*").alias("n_points"),
            hll_sketch_estimate(hll_sketch_agg("plate", 13)).alias("n_plates"),
        )
    )


def speed_quantiles(points: DataFrame) -> DataFrame:
    """Estimate median and 95th percentile speed per plate and status, within rank error 0.001."""
    return (
        TrackLog(points)
        .motion.groupBy("plate", "status")
        .agg(
            count("*").alias("n_points"),
            percentile_approx("speed", [0.5, 0.95], 1000).alias("speeds"),
        )
        .selectExpr(
            "plate",
            "status",
            "n_points",
            "speeds[0] AS speed_p50",
            "speeds[1] AS speed_p95",
        )
    )


def spherical_trip_distances(points: DataFrame) -> DataFrame:
    """Compute each trajectory's great-circle length in metres, within 0.57% of the geodesic."""
    track_log = TrackLog(points)
    distance = great_circle_distance(STEP_ORIGIN, POSITION)
    steps = with_step_origin(track_log.steps).withColumn("distance", distance)
    trip_aggs = {
        "first_point_id": RunAggregate.first("point_id"),
        "plate": RunAggregate.first("plate"),
        "n_points": RunAggregate.size(),
        "total_distance": RunAggregate.sum("distance"),
    }
    return track_log.runs(steps).summarize(trip_aggs).select(*trip_aggs)
