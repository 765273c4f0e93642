"""Unlabelled traces: requests that each contain one vehicle's fixes as a nested array.

A trace arrives as a single row, so unlike a vehicle's log it is known to fit in one task. The
shuffle that deduplicates retried requests leaves the rows partitioned by request, and every window
and aggregation here reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    posexplode,
    row_number,
)

from fleetprint.functions.clock import encode_cyclic_time, seconds_since_midnight
from fleetprint.operators.cleaning import clean
from fleetprint.operators.scaling import FEATURES
from fleetprint.operators.trajectories import POSITION, with_motion

TRAJECTORY_KEYS = ("request_id", "trajectory_number")


def flatten(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and explode them to one raw fix per row, with a 0-based ``point_index``."""
    return (
        requests.dropDuplicates(["request_id"])
        .select("request_id", posexplode("points").alias("point_index", "point"))
        .select("request_id", "point_index", "point.*")
    )


def segment_traces(requests: DataFrame) -> DataFrame:
    """Return cleaned fixes with their ``trajectory_number`` (1-based per request) and ``step``.

    A trajectory is a maximal run of fixes with the same status, ordered by time and then array
    position. A trace covers a single trip by one vehicle, so it is not split at midnight.
    """
    request_window = Window.partitionBy("request_id").orderBy("fix_time", "point_index")
    cumulative_window = request_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(request_window)
        for name in ("fix_time", "status", *POSITION)
    }
    start_position = F.max(expr("if(starts_trajectory, position, NULL)")).over(
        cumulative_window
    )
    return (
        clean(flatten(requests))
        .withColumns(lag_cols | {"position": row_number().over(request_window)})
        .selectExpr(
            "*",
            "position > 1 AS same_track",
            "NOT status <=> previous_status AS starts_trajectory",
        )
        .withColumns(
            {
                "trajectory_number": count_if("starts_trajectory")
                .over(cumulative_window)
                .cast("int"),
                "step": col("position") - start_position,
            }
        )
    )


def features(requests: DataFrame, *columns: str) -> DataFrame:
    """Compute the nine unscaled model features for every cleaned fix.

    Each row also includes ``columns``, its trajectory's keys and ``n_points``, and its ``step``.
    """
    trajectory_window = Window.partitionBy(*TRAJECTORY_KEYS)
    trajectory_stats = {
        "n_points": count("*").over(trajectory_window),
        "total_distance": F.sum("distance").over(trajectory_window),
        "average_speed": avg("speed").over(trajectory_window),
    }
    cyclic_time = encode_cyclic_time(seconds_since_midnight("fix_time"))
    points = with_motion(segment_traces(requests)).withColumns(
        trajectory_stats | cyclic_time
    )
    return points.selectExpr(*TRAJECTORY_KEYS, "step", "n_points", *columns, *FEATURES)


def get_first_trajectories(requests: DataFrame) -> DataFrame:
    """Summarize each request's first trajectory and count the points and trajectories after it."""
    first_trajectory_filter = "FILTER (WHERE trajectory_number = 1)"
    return (
        segment_traces(requests)
        .groupBy("request_id")
        .agg(
            expr(f"min(status) {first_trajectory_filter} AS status"),
            expr(f"min(fix_time) {first_trajectory_filter} AS start_time"),
            expr(f"max(fix_time) {first_trajectory_filter} AS end_time"),
            expr("int(count_if(trajectory_number = 1)) AS n_points"),
            expr("int(count_if(trajectory_number > 1)) AS n_ignored_points"),
            expr("max(trajectory_number) - 1 AS n_ignored_trajectories"),
        )
    )
