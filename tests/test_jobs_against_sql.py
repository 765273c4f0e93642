"""Check that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from fleetprint.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    points,
    points_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    traces,
    traces_sql,
    trajectories,
    trajectories_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_QUERIES = {
    ingest.load_daily_files: ingest_sql.LOAD_DAILY_FILES,
    ingest.preprocess_daily_files: ingest_sql.PREPROCESS_DAILY_FILES,
    ingest.ingest_counts: ingest_sql.INGEST_COUNTS,
    ingest.coerce_numeric: ingest_sql.COERCE_NUMERIC,
    points.clean_points: points_sql.CLEAN_POINTS,
    points.validate_points: points_sql.VALIDATE_POINTS,
    points.order_points: points_sql.ORDER_POINTS,
    points.cyclic_time: points_sql.CYCLIC_TIME,
    points.late_arrivals: points_sql.LATE_ARRIVALS,
    points.repeated_fixes: points_sql.REPEATED_FIXES,
    points.implausible_steps: points_sql.IMPLAUSIBLE_STEPS,
    points.reporting_gaps: points_sql.REPORTING_GAPS,
    trajectories.segment_by_status: trajectories_sql.SEGMENT_BY_STATUS,
    trajectories.segment_status_only: trajectories_sql.SEGMENT_STATUS_ONLY,
    trajectories.step_motion: trajectories_sql.STEP_MOTION,
    trajectories.step_motion_status_only: trajectories_sql.STEP_MOTION_STATUS_ONLY,
    trajectories.trajectory_summary: trajectories_sql.TRAJECTORY_SUMMARY,
    trajectories.boundary_merge_audit: trajectories_sql.BOUNDARY_MERGE_AUDIT,
    trajectories.length_profile: trajectories_sql.LENGTH_PROFILE,
    trajectories.length_distribution: trajectories_sql.LENGTH_DISTRIBUTION,
    trajectories.length_cap: trajectories_sql.LENGTH_CAP,
    trajectories.driver_length_profile: trajectories_sql.DRIVER_LENGTH_PROFILE,
    trajectories.validate_labels: trajectories_sql.VALIDATE_LABELS,
    features.point_features: features_sql.POINT_FEATURES,
    features.point_features_status_only: features_sql.POINT_FEATURES_STATUS_ONLY,
    features.attach_trajectory_stats: features_sql.ATTACH_TRAJECTORY_STATS,
    features.feature_ranges: features_sql.FEATURE_RANGES,
    features.scale_with_saved_ranges: features_sql.SCALE_WITH_SAVED_RANGES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.training_sequences: features_sql.TRAINING_SEQUENCES,
    features.training_sequences_status_only: features_sql.TRAINING_SEQUENCES_STATUS_ONLY,
    features.pad_sequences: features_sql.PAD_SEQUENCES,
    features.evaluation_batches: features_sql.EVALUATION_BATCHES,
    traces.trace_points: traces_sql.TRACE_POINTS,
    traces.trace_features: traces_sql.TRACE_FEATURES,
    traces.first_trajectory: traces_sql.FIRST_TRAJECTORY,
    traces.classify_traces: traces_sql.CLASSIFY_TRACES,
    traces.classify_traces_self_scaled: traces_sql.CLASSIFY_TRACES_SELF_SCALED,
    traces.classify_trace_trajectories: traces_sql.CLASSIFY_TRACE_TRAJECTORIES,
    models.validate_saved_models: models_sql.VALIDATE_SAVED_MODELS,
    models.model_round_trip: models_sql.MODEL_ROUND_TRIP,
    scoring.evaluate_saved_model: scoring_sql.EVALUATE_SAVED_MODEL,
    scoring.gru_logits: scoring_sql.GRU_LOGITS,
    scoring.lstm_logits: scoring_sql.LSTM_LOGITS,
    scoring.compare_saved_models: scoring_sql.COMPARE_SAVED_MODELS,
    scoring.batch_losses: scoring_sql.BATCH_LOSSES,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.accuracy_by_length: scoring_sql.ACCURACY_BY_LENGTH,
    scoring.classify_driver_days: scoring_sql.CLASSIFY_DRIVER_DAYS,
    scoring.classify_daily_files: scoring_sql.CLASSIFY_DAILY_FILES,
    scoring.evaluate_trace_classification: scoring_sql.EVALUATE_TRACE_CLASSIFICATION,
    reports.driver_status_summary: reports_sql.DRIVER_STATUS_SUMMARY,
    reports.driver_daily_activity: reports_sql.DRIVER_DAILY_ACTIVITY,
    reports.class_hour_profile: reports_sql.CLASS_HOUR_PROFILE,
    reports.vehicle_stops: reports_sql.VEHICLE_STOPS,
    reports.trip_flows: reports_sql.TRIP_FLOWS,
    streams.stream_daily_files: streams_sql.STREAM_DAILY_FILES,
    streams.stream_trajectories: streams_sql.STREAM_TRAJECTORIES,
    streams.stream_fleet_activity: streams_sql.STREAM_FLEET_ACTIVITY,
    streams.stream_vehicle_state: streams_sql.STREAM_VEHICLE_STATE,
    streams.stream_classify_traces: traces_sql.CLASSIFY_TRACES_SMALL_GRU,
    streams.upsert_fixes: streams_sql.UPSERT_FIXES,
    streams.refresh_trajectories: streams_sql.REFRESH_TRAJECTORIES,
}

# SQL is too slow for the fleet dataset's full-size models. The edge-case ("odd") dataset
# has small models with the same names.
FULL_SIZE_JOBS = {
    traces.classify_traces,
    traces.classify_traces_self_scaled,
    scoring.evaluate_saved_model,
    scoring.classify_daily_files,
    scoring.evaluate_trace_classification,
}

CASES = [
    pytest.param(tables, job, id=f"{tables}-{job.__name__}")
    for tables in ("odd", "fleet", "empty")
    for job in REFERENCE_QUERIES
    if tables != "fleet" or job not in FULL_SIZE_JOBS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is too small to saturate the machine."""

    def compare_with_reference(data_dir, job):
        expected = run_sql(data_dir, REFERENCE_QUERIES[job])
        assert_same_table(job(spark, data_dir), expected)
        return expected.num_rows

    module_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    selected_params = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, job): pool.submit(
            compare_with_reference, request.getfixturevalue(f"{tables}_dir"), job
        )
        for tables, job in map(itemgetter("tables", "job"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_query(comparisons, tables, job):
    n_rows = comparisons[tables, job].result()
    assert n_rows > 0 or tables == "empty"
