"""Compare approximate job results with exact values computed in SQL."""

import numpy as np
import pytest

from fleetprint.operators.activity import coverage
from fleetprint.plans import reports, trajectories
from fleetprint.plans.shared_sql import MOTION, PLATE_DAYS, build_query
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["fleet_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_reference_table(data_dir, table):
    return run_sql(
        data_dir, build_query(PLATE_DAYS, MOTION, f"FROM {table}")
    ).to_pandas()


def assert_within_rank(estimate, values, quantile, rank_error):
    tolerance = 1e-8 * (1 + estimate)
    assert np.abs(values - estimate).min() <= tolerance
    assert (values < estimate - tolerance).sum() <= (quantile + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_length_quantiles(spark, data_dir):
    lengths = query_reference_table(data_dir, "lengths").length
    actual = collect_sorted_rows(trajectories.approx_length_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == (
        [25, 50, 75, 90, 95, 99] if len(lengths) else []
    )
    for percentile, length, n_trajectories in actual:
        assert n_trajectories == len(lengths)
        assert_within_rank(length, lengths, percentile / 100, 0.001)


def test_speed_quantiles(spark, data_dir):
    groups = (
        query_reference_table(data_dir, "motion").groupby(["plate", "status"]).speed
    )
    actual = collect_sorted_rows(reports.approx_speed_quantiles(spark, data_dir))
    for (*key, n_points, median, p95), (group, speeds) in zip(
        actual, groups, strict=True
    ):
        assert (*key, n_points) == (*group, len(speeds))
        assert_within_rank(median, speeds, 0.5, 0.005)
        assert_within_rank(p95, speeds, 0.95, 0.005)


def test_plates_per_cell(spark, data_dir):
    fixes = query_reference_table(data_dir, "clean")
    cells = fixes.plate.groupby(
        [np.floor(100 * fixes.longitude), np.floor(100 * fixes.latitude)]
    )
    actual = collect_sorted_rows(reports.approx_cell_vehicles(spark, data_dir))
    for (*key, n_points, n_plates), (cell, plates) in zip(actual, cells, strict=True):
        assert (*key, n_points) == (*cell, len(plates))
        assert n_plates == pytest.approx(plates.nunique(), rel=0.05)


def test_plates_per_cell_at_high_cardinality(spark):
    cardinalities = [3_000, 20_000, 150_000]
    fixes_df = (
        spark.range(max(cardinalities))
        .selectExpr(f"posexplode(array{tuple(cardinalities)})", "id")
        .selectExpr(
            "id % col * 7 AS plate",
            "double(pos) AS longitude",
            "47.405d AS latitude",
            "'2024-05-01 12:00:00' AS fix_time",
            "1d AS status",
        )
    )
    assert [
        row[-1] for row in collect_sorted_rows(coverage(fixes_df))
    ] == pytest.approx(cardinalities, rel=0.05)


def test_trajectory_distances(spark, data_dir):
    trips = (
        query_reference_table(data_dir, "trips")
        .sort_values("first_point_id")
        .itertuples()
    )
    actual = collect_sorted_rows(
        trajectories.approx_trajectory_distance(spark, data_dir)
    )
    for (*exact_fields, distance_m), trip in zip(actual, trips, strict=True):
        assert exact_fields == [trip.first_point_id, trip.plate, trip.n_points]
        assert distance_m == pytest.approx(trip.total_distance, rel=0.006, abs=0)
