"""Backfills that replay stored tables through the streaming jobs, one batch at a time.

Each batch is consumed by a new run that resumes from the job's checkpoint, as a daily scheduled
run would. A replay always starts in a new directory, because an existing checkpoint would treat
the replayed rows as new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from fleetprint.sources.archive import unpack
from fleetprint.sources.model_store import load_model
from fleetprint.sources.tables import read_points, read_requests, read_table
from fleetprint.storage import new_scratch_path
from fleetprint.streaming import deliveries
from fleetprint.streaming.closing_days import (
    DailyWindowStream,
    HourlyActivityStream,
    TripStream,
)
from fleetprint.streaming.feeds import (
    DailyFileStream,
    TracePredictionStream,
    VehicleStateStream,
)
from fleetprint.streaming.merges import CurrentFixes, CurrentTrips


def stream_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily CSV file exactly once as it arrives, then aggregate by plate and day."""
    job = DailyFileStream(spark, new_scratch_path(spark, "stream_daily_files"))
    landing_dir = new_scratch_path(spark, "inbox")
    for files_df in deliveries.split_round_robin(
        read_table(spark, data_dir, "day_files"), 2
    ):
        job.drain(unpack(files_df, landing_dir).stream_lines())
    by_plate_day = job.table().groupBy("plate", to_date("fix_time").alias("fix_date"))
    return by_plate_day.agg(
        count("*").alias("n_points"),
        count_distinct("file_name").alias("n_files"),
        F.min("fix_time").alias("first_time"),
        F.max("fix_time").alias("last_time"),
    )


def stream_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment a stream of out-of-order fixes into trajectories and write each exactly once."""
    return _close_all_days(
        TripStream(spark, new_scratch_path(spark, "stream_trajectories")), data_dir
    )


def stream_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting and active plates per hour from the stream of fixes."""
    job = HourlyActivityStream(spark, new_scratch_path(spark, "stream_fleet_activity"))
    return _close_all_days(job, data_dir)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each plate's latest position and status from the stream of fixes."""
    job = VehicleStateStream(spark, new_scratch_path(spark, "stream_vehicle_state"))
    deliveries.replay(
        deliveries.split_by_file_day(read_points(spark, data_dir)), job.drain
    )
    return job.table()


def stream_classify_traces(
    spark: SparkSession, data_dir: str, model_name: str = "gru_small"
) -> DataFrame:
    """Classify trace requests as they arrive, deduplicating retries."""
    model = load_model(spark, data_dir, model_name)
    job = TracePredictionStream(
        spark, new_scratch_path(spark, "stream_classify_traces"), model
    )
    deliveries.replay(
        deliveries.split_round_robin(read_requests(spark, data_dir)), job.drain
    )
    return job.table()


def upsert_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch into a table that holds the latest fix per plate and second."""
    fixes_table = CurrentFixes(
        spark, output_dir or new_scratch_path(spark, "upsert_fixes")
    )
    for batch_df in deliveries.split_by_file_day(read_points(spark, data_dir)):
        fixes_table.merge(batch_df)
    return fixes_table.read()


def refresh_trajectories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the trip table, recomputing only the plate-days each batch affects."""
    trips_table = CurrentTrips(
        spark, output_dir or new_scratch_path(spark, "refresh_trajectories")
    )
    for batch_df in deliveries.split_by_file_day(read_points(spark, data_dir)):
        trips_table.refresh(batch_df)
    return trips_table.read()


def _close_all_days(job: DailyWindowStream, data_dir: str) -> DataFrame:
    deliveries.replay(
        deliveries.split_by_file_day(read_points(job.spark, data_dir)), job.drain
    )
    job.flush()
    return job.table()
