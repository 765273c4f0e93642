import numpy as np
import pytest

from fleetprint.functions import geodesy
from fleetprint.plans import trajectories, trajectories_sql
from fleetprint.sources.tables import create_local_df
from tests import made_up
from tests.support import run_sql, write_tables

START, END = ("lon1", "lat1"), ("lon2", "lat2")

# Each case is (lon1, lat1, lon2, lat2, WGS-84 distance in metres).
KNOWN_DISTANCES = {
    "along the equator": (0, 0, 1, 0, 111_319.491),
    "along a meridian": (0, 0, 0, 1, 110_574.389),
    "to the pole": (0, 0, 0, 90, 10_001_965.729),
    "across longitude 180": (179.5, 0, -179.5, 0, 111_319.491),
    "across a city": (114, 22.5, 114.1, 22.6, 15_113.858),
    "nearly antipodal": (0, -30, 179.8, 29.9, 19_989_832.828),
    "antipodal on the equator": (0, 0, 180, 0, 20_003_931.459),
    "shorter than the equator": (0, 0, 179.5, 0, 19_980_861.909),
    "pole to pole": (10, 90, 70, -90, 20_003_931.459),
    "grazing the equator": (0, 1e-9, 90, -1e-9, 10_018_754.171),
}


def create_legs_df(spark, coordinates):
    rows = [(index, *endpoints) for index, endpoints in enumerate(coordinates)]
    return create_local_df(
        spark, rows, "id int, lon1 double, lat1 double, lon2 double, lat2 double"
    )


def metres(legs_df, start=START, end=END):
    distances_df = geodesy.with_geodesic_distance(legs_df, "metres", start, end)
    return [row.metres for row in sorted(distances_df.collect())]


def create_random_legs_df(spark, spread):
    rng = np.random.default_rng(3)
    start = rng.uniform([-180, -90], [180, 90], (400, 2))
    end = start + rng.uniform(-spread, spread, start.shape) * rng.random((400, 1)) ** 2
    end = np.column_stack([(end[:, 0] + 180) % 360 - 180, end[:, 1].clip(-90, 90)])
    return create_legs_df(spark, np.hstack([start, end]))


def test_known_distances_match_within_1mm_in_both_directions(spark):
    legs_df = create_legs_df(spark, [case[:4] for case in KNOWN_DISTANCES.values()])
    expected = pytest.approx(
        {name: case[4] for name, case in KNOWN_DISTANCES.items()}, abs=1e-3
    )
    assert dict(zip(KNOWN_DISTANCES, metres(legs_df))) == expected
    assert dict(zip(KNOWN_DISTANCES, metres(legs_df, END, START))) == expected


def test_near_antipodal_distances_match_numerical_integration(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    for plate in range(300):
        latitude = rng.uniform(-88, 88) * rng.choice([1, 1, 0.01, 0.0001])
        lon_offset = rng.uniform(0, 1.2)
        lat_offset = rng.uniform(-1, 1) * rng.choice([1, 0.01, 0])
        for position in [(0.0, latitude), (180 - lon_offset, lat_offset - latitude)]:
            rows.append(
                (len(rows), plate, *position, "2024-03-10 12:00:00", 1.0, made_up.DAY)
            )
    data_dir = write_tables(tmp_path, gps_points=rows)
    expected = run_sql(data_dir, trajectories_sql.STEP_MOTION).sort_by("point_id")
    actual = trajectories.step_motion(spark, data_dir).toArrow().sort_by("point_id")
    np.testing.assert_allclose(
        actual["distance"], expected["distance"], rtol=0, atol=5e-4
    )


def test_distance_is_zero_for_equal_positions_and_null_for_null_input(spark):
    zero_length_legs = [(10.1, 10.1, 10.1, 10.1), (180, 5, -180, 5), (10, -90, 70, -90)]
    assert metres(create_legs_df(spark, [*zero_length_legs, (1, None, 2, 2)])) == [
        0.0,
        0.0,
        0.0,
        None,
    ]


@pytest.mark.parametrize(
    ("other_method", "spread", "tolerance"),
    [
        (geodesy.solved_geodesic, 1.5, {"abs": 1e-4}),
        (geodesy.great_circle_distance, 180, {"rel": 0.0057}),
    ],
)
def test_alternative_methods_match_within_tolerance(
    spark, other_method, spread, tolerance
):
    legs_df = create_random_legs_df(spark, spread)
    actual_rows = sorted(
        legs_df.withColumn("metres", other_method(START, END)).collect()
    )
    assert [row.metres for row in actual_rows] == pytest.approx(
        metres(legs_df), **tolerance
    )
