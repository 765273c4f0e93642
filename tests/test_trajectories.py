from datetime import datetime

import pytest
from pyspark.sql.functions import col

from fleetprint.functions.clock import parse_time
from fleetprint.operators import lengths
from fleetprint.operators.cleaning import clean
from fleetprint.operators.scaling import FeatureRanges
from fleetprint.operators.trajectories import Boundary, TrackLog
from fleetprint.sources.tables import create_local_df
from tests import made_up
from tests.support import assert_same_table, create_input_df, collect_sorted_rows

# (point_id, trajectory_id, time_diff in seconds, distance in metres) per valid EDGE_POINTS row.
EXPECTED_STEPS = {
    Boundary.PLATE_DAY: [
        (1, 1, 0, 0),
        (2, 1, 500, 15_113.858),
        (3, 1, 0, 15_113.858),
        (4, 2, 0, 0),
        (5, 3, 21_600, 0),
        (8, 3, 1_000, 2_489_167.311),
        (9, 4, 0, 0),
        (10, 4, 21_600, 11_312_318.410),
    ],
    Boundary.STATUS_ONLY: [
        (1, 1, 0, 0),
        (2, 1, 500, 15_113.858),
        (3, 1, 0, 15_113.858),
        (4, 1, 100, 15_113.858),
        (5, 2, 21_600, 0),
        (8, 2, 1_000, 2_489_167.311),
        (9, 2, -65_800, 2_489_167.311),
        (10, 2, 21_600, 11_312_318.410),
    ],
}


@pytest.mark.parametrize("boundary", Boundary)
def test_step_features_match_hand_computed_values(spark, boundary):
    track_log = TrackLog(
        create_input_df(spark, "gps_points", made_up.EDGE_POINTS), boundary
    )
    columns = ["point_id", "trajectory_id", "time_diff", "distance", "speed"]
    actual = collect_sorted_rows(track_log.features("point_id", "time_diff"), *columns)
    for row, (*ids, seconds, metres) in zip(
        actual, EXPECTED_STEPS[boundary], strict=True
    ):
        speed = metres / seconds if seconds > 0 else 0
        assert row == pytest.approx((*ids, seconds, metres, speed), abs=1e-3)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    raw_timestamps = [
        *made_up.INVALID_TIMESTAMPS,
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
    ]
    parsed_df = create_local_df(spark, zip(raw_timestamps), "text string").select(
        parse_time(col("text"))
    )
    valid_timestamps = [timestamp for (timestamp,) in parsed_df.collect() if timestamp]
    assert valid_timestamps == [datetime(2024, 2, 29), datetime(2024, 3, 10, 2, 30)]


def test_features_are_independent_of_row_order_and_partitioning(spark):
    rows = made_up.make_edge_case_points()
    expected_df = TrackLog(
        create_input_df(spark, "gps_points", rows).coalesce(1)
    ).features("point_id")
    shuffled_df = create_input_df(spark, "gps_points", rows[::-1]).repartition(
        7, "longitude"
    )
    assert_same_table(TrackLog(shuffled_df).features("point_id"), expected_df.toArrow())


def test_cleaned_and_raw_points_produce_same_trips(spark):
    raw_df = create_input_df(spark, "gps_points", made_up.EDGE_POINTS)
    assert_same_table(
        TrackLog(clean(raw_df)).trips(), TrackLog(raw_df).trips().toArrow()
    )


def test_time_diff_handles_extreme_dates_and_fractional_seconds(spark):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(9999, 12, 30, 1, 0, 0, 250_000),
    ]
    rows = [(k, 0, 1.0, 1.0, timestamp, 1.0) for k, timestamp in enumerate(timestamps)]
    schema = "point_id int, plate int, longitude double, latitude double, fix_time timestamp_ntz"
    track_log = TrackLog(
        create_local_df(spark, rows, f"{schema}, status double"), Boundary.STATUS_ONLY
    )
    time_diffs = [
        (later - earlier).total_seconds()
        for earlier, later in zip(timestamps, timestamps[1:])
    ]
    assert collect_sorted_rows(track_log.motion, "point_id", "time_diff") == list(
        enumerate([0.0, *time_diffs])
    )


def test_constant_feature_scales_to_zero(spark):
    features_df = TrackLog(
        create_input_df(spark, "gps_points", made_up.EDGE_POINTS[:2])
    ).features()
    scaled_df = FeatureRanges.fit(features_df).scale(features_df)
    assert collect_sorted_rows(
        scaled_df, "distance", "total_distance", "average_speed"
    ) == [(0, 0, 0), (1, 0, 0)]


@pytest.mark.parametrize(
    ("values", "cap"),
    [([7], 7), ([1, 21], 20), ([1, 2], 1), ([1, 1, 1, 21], 18), ([1] * 6 + [11], 8)],
)
def test_fit_cap_floors_percentile_without_off_by_one_error(spark, values, cap):
    assert lengths.fit_cap(create_local_df(spark, zip(values), "length bigint")) == cap
