"""Segment a fleet's GPS log into trajectories and compute motion features."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fleetprint.functions.clock import (
    encode_cyclic_time,
    seconds_between,
    seconds_since_midnight,
)
from fleetprint.functions.geodesy import with_geodesic_distance
from fleetprint.operators.blocks import RangeBlocks
from fleetprint.operators.cleaning import clean
from fleetprint.operators.runs import RunAggregate, Runs

POSITION = ("longitude", "latitude")
STEP_ORIGIN = ("from_longitude", "from_latitude")

TRIP_AGGREGATES = {
    "plate": RunAggregate.first("plate"),
    "status": RunAggregate.first("status"),
    "start_time": RunAggregate.first("fix_time"),
    "end_time": RunAggregate.last("fix_time"),
    "n_points": RunAggregate.size(),
}


class Boundary(StrEnum):
    """Where to split trajectories in addition to status changes."""

    PLATE_DAY = "plate_day"
    """Also split when the vehicle or calendar day changes."""

    STATUS_ONLY = "status_only"
    """Split on status changes only, so a trajectory may span days and vehicles."""


SAME_PLATE_DAY = (
    "plate <=> previous_plate AND date(fix_time) <=> date(previous_fix_time)"
)
_SAME_TRACK = {
    Boundary.PLATE_DAY: SAME_PLATE_DAY,
    Boundary.STATUS_ONLY: "previous_plate IS NOT NULL",
}


class TrackLog:
    """A log of GPS fixes, cleaned and sorted by plate and time.

    A trajectory is a maximal run of consecutive fixes with the same status, split further at
    ``boundary``. Each trajectory gets a sequential ``trajectory_id`` starting at 1.

    Args:
        points: Raw or cleaned fixes with ``plate``, ``longitude``, ``latitude``, ``fix_time`` and
            ``status``.
        boundary: See :class:`Boundary`.
        tie_break: Columns that uniquely order fixes with the same plate and timestamp.
        remember: Additional columns to lag by one row, exposed as ``previous_<name>``.

    Attributes:
        steps: One row per cleaned fix. ``previous_<name>`` holds the previous fix's value,
            ``same_track`` is true if no boundary separates the two fixes, and
            ``starts_trajectory`` marks the first fix of each trajectory.
    """

    def __init__(
        self,
        points: DataFrame,
        boundary: Boundary = Boundary.PLATE_DAY,
        tie_break: Sequence[str] = ("point_id",),
        remember: Sequence[str] = (),
    ):
        lag_columns = ["plate", "fix_time", "status", *POSITION, *remember]
        self.blocks = RangeBlocks(
            points, ["plate", "fix_time", *tie_break], lag_columns, prepare=clean
        )
        lag_exprs = {
            f"previous_{name}": self.blocks.previous(name) for name in lag_columns
        }
        self.steps = self.blocks.rows.withColumns(lag_exprs).selectExpr(
            "*",
            f"{_SAME_TRACK[boundary]} AS same_track",
            f"NOT ({_SAME_TRACK[boundary]} AND status <=> previous_status) AS starts_trajectory",
        )

    @cached_property
    def motion(self) -> DataFrame:
        """:attr:`steps` with each fix's ``distance``, ``time_diff`` and ``speed``."""
        return with_motion(self.steps)

    def runs(self, steps: DataFrame) -> Runs:
        """Group ``steps`` (:attr:`steps` plus any additional columns) into trajectories."""
        return Runs(self.blocks, steps, "starts_trajectory", "trajectory_id")

    def segments(self, *columns: str) -> DataFrame:
        """Return ``columns``, ``trajectory_id`` and the 0-based ``step`` index for each fix."""
        return self.runs(self.steps).annotate(columns).drop("run_length")

    def lengths(self) -> DataFrame:
        """Return ``trajectory_id``, ``plate`` and ``length`` (fix count) for each trajectory."""
        aggregates = {
            "plate": RunAggregate.first("plate"),
            "length": RunAggregate.size(),
        }
        return self.runs(self.steps).summarize(aggregates)

    def trips(self, **extra_aggs: RunAggregate) -> DataFrame:
        """Return each trajectory's plate, status, times, size, motion stats and ``extra_aggs``.

        ``average_speed`` is the unweighted mean of the per-fix speeds, including the first fix's
        0, rather than distance divided by duration.
        """
        motion_aggs = {
            "total_distance": RunAggregate.sum("distance"),
            "speed_sum": RunAggregate.sum("speed"),
        }
        trips = self.runs(self.motion).summarize(
            TRIP_AGGREGATES | motion_aggs | extra_aggs
        )
        return trips.withColumn("average_speed", expr("speed_sum / n_points")).drop(
            "speed_sum"
        )

    def features(self, *columns: str, **sums: str) -> DataFrame:
        """Compute the nine unscaled model features for each fix.

        Each row also has ``columns``, ``trajectory_id``, ``step``, ``n_points`` (the trajectory
        length) and any additional per-trajectory ``sums``. The result is materialized, so
        reusing it does not repeat the sort.
        """
        required_columns = dict.fromkeys(
            [*columns, *POSITION, "fix_time", "status", "distance", "speed"]
        )
        sums |= {"total_distance": "distance", "speeds": "speed"}
        points = self.runs(self.motion).annotate(list(required_columns), **sums)
        temp_columns = {"fix_time", "run_length", "speeds"} - set(columns)
        trajectory_stats = {
            "n_points": col("run_length"),
            "average_speed": expr("speeds / run_length"),
        }
        time_of_day = encode_cyclic_time(seconds_since_midnight("fix_time"))
        return points.withColumns(trajectory_stats | time_of_day).drop(*temp_columns)


def with_step_origin(steps: DataFrame) -> DataFrame:
    """Add :data:`STEP_ORIGIN`: the previous position, or the current one at a trajectory start."""
    origin_exprs = (
        f"if(starts_trajectory, {coord}, previous_{coord}) AS from_{coord}"
        for coord in POSITION
    )
    return steps.selectExpr("*", *origin_exprs)


def with_motion(steps: DataFrame) -> DataFrame:
    """Add ``distance`` (m), ``time_diff`` (s) and ``speed`` (m/s) since the previous fix.

    Distance resets at the start of each trajectory. Elapsed time carries across status changes
    and resets only on a new track. Speed is 0 unless the elapsed time is positive.
    """
    elapsed = seconds_between("previous_fix_time", "fix_time")
    with_time_diff = steps.withColumn(
        "time_diff", when(col("same_track"), elapsed).otherwise(0.0)
    )
    with_distance = with_geodesic_distance(
        with_step_origin(with_time_diff), "distance", STEP_ORIGIN, POSITION
    )
    return with_distance.withColumn(
        "speed", expr("if(time_diff > 0d, distance / time_diff, 0d)")
    )
