"""Tables that are updated incrementally from batches of raw GPS fixes.

Updates are idempotent, whether a batch is reapplied after success or after an interruption. Each
batch appends its own changes and never rewrites data stored for other plates or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, to_date, trunc

from fleetprint.operators.cleaning import usable_points, with_fix_date
from fleetprint.operators.trajectories import TrackLog
from fleetprint.sources.days import DAY, distinct_days, on_days
from fleetprint.sources.revised_table import VersionedTable
from fleetprint.storage import StoragePath, broadcast_if_small, fingerprint

PLATE_DAY = ["plate", DAY]


class CurrentFixes:
    """GPS fixes deduplicated by plate and second, keeping the highest ``point_id`` received."""

    SCHEMA = """plate bigint, fix_time timestamp_ntz, point_id bigint, longitude double,
        latitude double, status double, file_day date"""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, self.SCHEMA, _deduplicate_fixes)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch's valid fixes, keyed by ``plate`` and ``fix_time``."""
        self.table.append(_deduplicate_fixes(usable_points(batch_df)))


class CurrentTrips:
    """Trajectories built from all ingested fixes, numbered within each plate and day.

    A late fix can change any trajectory for its plate and day, so the fixes are stored as well.
    """

    SCHEMA = """plate bigint, fix_date date, run_number int, status double,
        start_time timestamp_ntz, end_time timestamp_ntz, n_points bigint, total_distance double,
        average_speed double"""
    POINT_SCHEMA = """point_id bigint, plate bigint, longitude double, latitude double,
        fix_time timestamp_ntz, status double, file_day date, fix_date date, delivery string,
        month date"""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/trips", self.SCHEMA, _get_latest_daily_trips
        )
        self._points = StoragePath(spark, f"{folder}/points")
        self._points.make_folder()

    def read(self) -> DataFrame:
        return self.table.read()

    def points(self) -> DataFrame:
        """Return all valid fixes ingested so far, without duplicates."""
        return self._points.spark.read.schema(self.POINT_SCHEMA).parquet(
            self._points.path
        )

    def refresh(self, batch_df: DataFrame) -> None:
        """Store a batch and recompute trips for the affected (plate, day) keys."""
        fixes = with_fix_date(usable_points(batch_df))
        self._store(batch_df, fixes)

        batch_keys = broadcast_if_small(fixes.select(*PLATE_DAY).distinct())
        days = distinct_days(batch_keys)
        # Prune partitions by month, then skip data by day using Parquet statistics.
        date_filter = on_days(
            sorted({day.replace(day=1) for day in days}), "month"
        ) & on_days(days)
        affected_fixes = (
            self.points().filter(date_filter).join(batch_keys, PLATE_DAY, "left_semi")
        )
        self.table.append(_number_within_day(TrackLog(affected_fixes).trips()))

    def _store(self, batch_df: DataFrame, fixes: DataFrame) -> None:
        """Write fixes to a partition keyed by the batch's content hash, so a retry overwrites it.

        Fixes already stored by another batch are skipped.
        """
        name = f"rows-{fingerprint(batch_df)}"
        file_days = distinct_days(batch_df, "file_day")
        existing = self.points().filter(
            on_days(file_days, "file_day") & (col("delivery") != name)
        )
        if not existing.isEmpty():
            fixes = fixes.join(existing, "point_id", "left_anti")
        fixes_with_month = fixes.withColumn("month", trunc(DAY, "month"))
        fixes_with_month.sortWithinPartitions("month", DAY).write.parquet(
            (self._points / f"delivery={name}").path,
            mode="overwrite",
            partitionBy="month",
        )


def _deduplicate_fixes(fixes: DataFrame) -> DataFrame:
    columns = ["point_id", "longitude", "latitude", "status", "file_day"]
    agg_exprs = [max_by(name, "point_id").alias(name) for name in columns]
    return fixes.groupBy("plate", "fix_time").agg(*agg_exprs)


def _get_latest_daily_trips(trips: DataFrame) -> DataFrame:
    """Return the trips from the latest revision for each plate and day."""
    latest_revisions = trips.groupBy(*PLATE_DAY).agg(
        F.max("revision").alias("revision")
    )
    return trips.join(latest_revisions, [*PLATE_DAY, "revision"], "left_semi")


def _number_within_day(trips: DataFrame) -> DataFrame:
    """Replace ``trajectory_id`` with ``run_number``, which is stable when other days change."""
    trips = trips.withColumn(DAY, to_date("start_time"))
    first_ids = trips.groupBy(*PLATE_DAY).agg(F.min("trajectory_id").alias("first_id"))
    return (
        trips.join(broadcast_if_small(first_ids), PLATE_DAY)
        .withColumn("run_number", expr("int(trajectory_id - first_id + 1)"))
        .drop("trajectory_id", "first_id")
    )
