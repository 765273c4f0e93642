"""Daily windowed streams that finalize each day's results once the watermark passes it.

A GPS fix is dropped as late if it arrives more than ``MAX_DAYS_LATE`` days after its event date,
so the watermark is based on ``file_day``. Spark's built-in watermark would have to use
``fix_time``, where one receiver with a future-dated clock would mark the whole fleet's data as
late. Open windows are stored in a table rather than the state store, which would assign a
high-volume vehicle's entire day to a single task.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, datediff, expr

from fleetprint.functions.clock import truncate_to_hour
from fleetprint.operators.activity import IS_ACTIVE
from fleetprint.operators.cleaning import usable_points, with_fix_date
from fleetprint.operators.runs import RunAggregate
from fleetprint.operators.trajectories import TrackLog
from fleetprint.storage import StoragePath, materialize
from fleetprint.streaming.job import StreamJob

MAX_DAYS_LATE = 2


class DailyWindowStream(StreamJob):
    """Consumes raw fixes in ``file_day`` order and emits each daily window once, when it closes.

    An out-of-order batch may contain on-time fixes for a closed window. The batch then fails before
    writing any output, instead of dropping those fixes. Use ``CurrentTrips`` for unordered input.
    """

    @abstractmethod
    def reduce(self, points: DataFrame) -> DataFrame:
        """Reduce a batch's fixes to state rows with ``fix_date`` and the latest ``file_day``."""

    @abstractmethod
    def finish(self, state_df: DataFrame) -> DataFrame:
        """Compute the final results for a set of days from their accumulated state."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        points = with_fix_date(usable_points(batch_df))
        on_time_points = points.filter(
            datediff("file_day", "fix_date") <= MAX_DAYS_LATE
        )
        state_df = materialize(self.reduce(on_time_points))
        min_fix_date, max_file_day = state_df.agg(
            F.min("fix_date"), F.max("file_day")
        ).first()

        watermark = date.min
        if batch_id > 0:
            watermark = date.fromisoformat(self._progress(batch_id - 1)["open_from"])
            state_df = state_df.unionByName(self._open_days(batch_id - 1))
        if min_fix_date and min_fix_date < watermark:
            raise ValueError(
                f"A delivery out of turn has fixes for {min_fix_date}, which has closed."
            )
        if max_file_day:
            watermark = max(watermark, max_file_day - timedelta(MAX_DAYS_LATE))

        is_open = expr(f"fix_date >= DATE '{watermark}'")
        self._emit(self.finish(state_df.filter(~is_open)), batch_id)
        state_df.filter(is_open).write.parquet(
            self._slot(batch_id).path, mode="overwrite"
        )
        progress = {"batch_id": batch_id, "open_from": watermark.isoformat()}
        (self._slot(batch_id) / "_progress").write_bytes(json.dumps(progress).encode())

    def flush(self) -> None:
        """Emit the windows that are still open. Call only after a run has ended normally.

        Results are written under the next batch ID. If the stream resumes, that batch overwrites
        them, so no day is duplicated.
        """
        written_slots = [
            slot for slot in (0, 1) if (self._slot(slot) / "_progress").exists()
        ]
        if written_slots:
            last_batch_id = max(
                self._progress(slot)["batch_id"] for slot in written_slots
            )
            self._emit(self.finish(self._open_days(last_batch_id)), last_batch_id + 1)

    def _slot(self, batch_id: int) -> StoragePath:
        """Return the batch's state path. Two paths alternate so a retry can read prior state."""
        return self.folder / f"open-days-{batch_id % 2}"

    def _open_days(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._slot(batch_id).path)

    def _progress(self, batch_id: int) -> dict:
        return json.loads((self._slot(batch_id) / "_progress").read_bytes())


class TripStream(DailyWindowStream):
    """Emits each trajectory exactly once."""

    schema = """first_point_id bigint, plate bigint, status double, start_time timestamp_ntz,
        end_time timestamp_ntz, n_points bigint, total_distance double, average_speed double"""

    def reduce(self, points: DataFrame) -> DataFrame:
        return points

    def finish(self, state_df: DataFrame) -> DataFrame:
        trips = TrackLog(state_df).trips(first_point_id=RunAggregate.first("point_id"))
        return trips.drop("trajectory_id")


class HourlyActivityStream(DailyWindowStream):
    """Counts fixes, reporting plates and active plates per clock hour."""

    schema = "hour_start timestamp_ntz, n_points bigint, n_plates bigint, n_active_plates bigint"

    def reduce(self, points: DataFrame) -> DataFrame:
        return points.groupBy(
            "fix_date", truncate_to_hour("fix_time").alias("hour_start"), "plate"
        ).agg(
            count("*").alias("n_points"),
            expr(f"bool_or({IS_ACTIVE}) AS active"),
            F.max("file_day").alias("file_day"),
        )

    def finish(self, state_df: DataFrame) -> DataFrame:
        return (
            state_df.groupBy("hour_start", "plate")
            .agg(F.sum("n_points").alias("n_points"), bool_or("active").alias("active"))
            .groupBy("hour_start")
            .agg(
                F.sum("n_points").alias("n_points"),
                count("*").alias("n_plates"),
                count_if("active").alias("n_active_plates"),
            )
        )
