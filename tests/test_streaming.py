"""Test that streaming output is unaffected by interruptions, restarts and duplicate deliveries."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from fleetprint.plans import ingest_sql, points_sql, streams_sql, traces_sql
from fleetprint.sources import revised_table
from fleetprint.sources.archive import unpack
from fleetprint.sources.model_store import load_model
from fleetprint.sources.tables import read_points, read_requests, read_table
from fleetprint.storage import StoragePath
from fleetprint.streaming import deliveries
from fleetprint.streaming.closing_days import HourlyActivityStream, TripStream
from fleetprint.streaming.feeds import (
    DailyFileStream,
    TracePredictionStream,
    VehicleStateStream,
)
from fleetprint.streaming.merges import CurrentFixes, CurrentTrips
from tests.support import (
    assert_same_table,
    create_input_df,
    collect_sorted_rows,
    run_sql,
)


def crash_then_restart(make_job):
    """Return a consumer that fails once between a batch's writes and its commit, then restarts."""

    def consume(stream_df):
        failing_job = make_job()
        original_process = failing_job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise OSError("made-up crash")

        failing_job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            failing_job.drain(stream_df)
        make_job().drain(stream_df)

    return consume


def make_fix(point_id, event_day, file_day, plate=1):
    return (
        point_id,
        plate,
        8.5,
        47.4,
        f"2024-05-{event_day:02} 12:00:00",
        1.0,
        date(2024, 5, file_day),
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (TripStream, streams_sql.STREAM_TRAJECTORIES),
        (HourlyActivityStream, streams_sql.STREAM_FLEET_ACTIVITY),
    ],
    ids=["trips", "hours"],
)
def test_day_finalization_tolerates_crashes_and_early_flushes(
    spark, odd_dir, tmp_path, kind, sql
):
    def consume(stream_df):
        crash_then_restart(lambda: kind(spark, str(tmp_path)))(stream_df)
        kind(spark, str(tmp_path)).flush()

    deliveries.replay(
        deliveries.split_by_file_day(read_points(spark, odd_dir), 4), consume
    )
    assert_same_table(kind(spark, str(tmp_path)).table(), run_sql(odd_dir, sql))


def test_day_is_emitted_as_soon_as_allowed_lateness_expires(spark, tmp_path):
    job = TripStream(spark, str(tmp_path))
    snapshots = []

    def consume(stream_df):
        job.drain(stream_df)
        snapshots.append(collect_sorted_rows(job.table(), "first_point_id", "n_points"))

    future_fix = make_fix(2, 30, 3)
    late_fix = make_fix(5, 1, 4)
    out_of_order_fix = make_fix(6, 1, 2)
    batches = [
        [make_fix(1, 1, 1), future_fix],
        [make_fix(3, 1, 3), make_fix(4, 4, 4), late_fix],
        [out_of_order_fix],
    ]
    with pytest.raises(
        StreamingQueryException, match="out of turn has fixes for 2024-05-01"
    ):
        deliveries.replay(
            [create_input_df(spark, "gps_points", rows) for rows in batches], consume
        )
    assert snapshots == [[], [(1, 2)]]
    assert collect_sorted_rows(job.table(), "first_point_id", "n_points") == [(1, 2)]


def test_vehicle_state_tolerates_crashes_and_out_of_order_deliveries(
    spark, odd_dir, tmp_path
):
    def make_job():
        return VehicleStateStream(spark, str(tmp_path))

    reversed_deliveries = deliveries.split_by_file_day(read_points(spark, odd_dir), 2)[
        ::-1
    ]
    deliveries.replay(reversed_deliveries, crash_then_restart(make_job))
    assert_same_table(
        make_job().table(), run_sql(odd_dir, streams_sql.STREAM_VEHICLE_STATE)
    )


def test_predictions_are_stored_exactly_once_despite_crashes_and_retries(
    spark, odd_dir, tmp_path
):
    model = load_model(spark, odd_dir, "gru_small")
    requests_df = read_requests(spark, odd_dir)

    def make_job():
        return TracePredictionStream(spark, str(tmp_path), model)

    deliveries.replay(
        [requests_df.filter("request_id < 8"), requests_df],
        crash_then_restart(make_job),
    )
    assert_same_table(
        make_job().table(), run_sql(odd_dir, traces_sql.CLASSIFY_TRACES_SMALL_GRU)
    )


def test_files_are_ingested_exactly_once_despite_crashes_and_redelivery(
    spark, odd_dir, tmp_path
):
    def make_job():
        return DailyFileStream(spark, str(tmp_path / "job"))

    files_df = read_table(spark, odd_dir, "day_files")
    for delivery in (files_df.filter("file_name < 'n'"), files_df):
        crash_then_restart(make_job)(
            unpack(delivery, str(tmp_path / "inbox")).stream_lines()
        )
    assert_same_table(make_job().table(), run_sql(odd_dir, ingest_sql.LOAD_DAILY_FILES))


MERGE_CASES = pytest.mark.parametrize(
    ("kind", "apply", "sql"),
    [
        (CurrentFixes, CurrentFixes.merge, streams_sql.UPSERT_FIXES),
        (CurrentTrips, CurrentTrips.refresh, streams_sql.REFRESH_TRAJECTORIES),
    ],
    ids=["fixes", "trips"],
)


@MERGE_CASES
def test_merge_handles_duplicate_overlapping_and_out_of_order_deliveries(
    spark, odd_dir, tmp_path, kind, apply, sql
):
    first_df, second_df, third_df = deliveries.split_by_file_day(
        read_points(spark, odd_dir)
    )
    table = kind(spark, str(tmp_path))
    for delivery in (
        third_df,
        first_df,
        first_df,
        second_df.unionByName(third_df.filter("plate > 4")),
    ):
        apply(table, delivery)
    assert_same_table(table.read(), run_sql(odd_dir, sql))
    if kind is CurrentTrips:
        assert table.points().count() == len(run_sql(odd_dir, points_sql.CLEAN_POINTS))


@MERGE_CASES
def test_merge_is_atomic_when_commit_fails(
    spark, odd_dir, tmp_path, monkeypatch, kind, apply, sql
):
    def write_partial_then_fail(path, content, original_write=StoragePath.write_bytes):
        original_write(path, content[: len(content) // 2])
        raise OSError("made-up crash")

    first_df, second_df = deliveries.split_by_file_day(read_points(spark, odd_dir), 2)
    apply(kind(spark, str(tmp_path)), first_df)
    snapshot = kind(spark, str(tmp_path)).read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(StoragePath, "write_bytes", write_partial_then_fail)
        apply(kind(spark, str(tmp_path)), second_df)
    assert_same_table(kind(spark, str(tmp_path)).read(), snapshot)
    apply(kind(spark, str(tmp_path)), second_df)
    assert_same_table(kind(spark, str(tmp_path)).read(), run_sql(odd_dir, sql))


def feed(job, delivery):
    landing_dir = (job.folder / "_inbox").path
    delivery.write.parquet(landing_dir, mode="append")
    job.drain(job.spark.readStream.schema(delivery.schema).parquet(landing_dir))


@pytest.mark.parametrize(
    ("kind", "apply"),
    [
        (CurrentFixes, CurrentFixes.merge),
        (CurrentTrips, CurrentTrips.refresh),
        (VehicleStateStream, feed),
    ],
)
def test_upsert_does_not_rewrite_unaffected_plates(spark, tmp_path, kind, apply):
    def list_data_files():
        return set(map(str, tmp_path.glob("**/revision=*/*/part-*")))

    table = kind(spark, str(tmp_path))
    apply(
        table,
        create_input_df(
            spark, "gps_points", [make_fix(k, 2, 2, plate=k) for k in range(5)]
        ),
    )
    initial_files = list_data_files()
    apply(table, create_input_df(spark, "gps_points", [make_fix(9, 2, 9, plate=2)]))
    assert initial_files < list_data_files()
    assert collect_sorted_rows(
        spark.read.parquet(*list_data_files() - initial_files), "plate"
    ) == [(2,)]


def test_auto_compaction_rewrites_only_small_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revised_table, "MAX_REVISIONS", 3)
    fixes = CurrentFixes(spark, str(tmp_path))
    fixes.merge(
        create_input_df(
            spark, "gps_points", [make_fix(k, 1, 1, plate=k) for k in range(50)]
        )
    )
    large_revision_files = set(fixes.read().inputFiles())
    for k in range(5):
        fixes.merge(
            create_input_df(spark, "gps_points", [make_fix(100 + k, 1, 2, plate=k % 2)])
        )
    expected = [(0, 104), (1, 103), *((k, k) for k in range(2, 50))]
    assert large_revision_files < set(fixes.read().inputFiles())
    assert len({file.rsplit("/", 1)[0] for file in fixes.read().inputFiles()}) <= 3
    assert collect_sorted_rows(fixes.read(), "plate", "point_id") == expected
    fixes.table.compact()
    assert large_revision_files.isdisjoint(fixes.read().inputFiles())
    assert collect_sorted_rows(fixes.read(), "plate", "point_id") == expected
