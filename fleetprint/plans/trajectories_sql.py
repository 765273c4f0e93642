"""DuckDB queries for the trajectory segmentation and metrics jobs."""

from fleetprint.plans.shared_sql import (
    MOTION,
    PLATE_DAYS,
    STATUS_ONLY,
    length_cap_ctes,
    build_query,
)

_SEGMENTS = "SELECT point_id, trajectory_id, step FROM segmented"
SEGMENT_BY_STATUS = build_query(PLATE_DAYS, _SEGMENTS)
SEGMENT_STATUS_ONLY = build_query(STATUS_ONLY, _SEGMENTS)

_STEPS = "SELECT point_id, distance, time_diff, speed FROM motion"
STEP_MOTION = build_query(PLATE_DAYS, MOTION, _STEPS)
STEP_MOTION_STATUS_ONLY = build_query(STATUS_ONLY, MOTION, _STEPS)

TRAJECTORY_SUMMARY = build_query(
    PLATE_DAYS, MOTION, "SELECT * EXCLUDE (first_point_id) FROM trips"
)

BOUNDARY_MERGE_AUDIT = build_query(
    STATUS_ONLY,
    """SELECT trajectory_id, t.plate AS first_plate, count(DISTINCT p.plate) AS n_plates,
           count(DISTINCT (p.plate, p.fix_date)) AS n_plate_days, count(*) AS n_points,
           count(*) FILTER (p.plate <> t.plate) AS n_mislabelled
    FROM segmented p JOIN lengths t USING (trajectory_id) GROUP BY ALL HAVING n_plate_days > 1""",
)

LENGTH_PROFILE = build_query(
    PLATE_DAYS,
    """SELECT count(*) AS n_trajectories, avg(length) AS mean_length,
           stddev_samp(length) AS std_length, min(length) AS min_length,
           quantile_cont(length, 0.25) AS p25, quantile_cont(length, 0.5) AS p50,
           quantile_cont(length, 0.75) AS p75, max(length) AS max_length
    FROM lengths""",
)

LENGTH_DISTRIBUTION = build_query(
    PLATE_DAYS,
    """SELECT DISTINCT length, count(*) OVER (PARTITION BY length) AS n_trajectories,
           cume_dist() OVER (ORDER BY length) AS cumulative_share
    FROM lengths""",
)

_CAP = "(SELECT cap FROM caps)"

LENGTH_CAP = build_query(
    PLATE_DAYS,
    length_cap_ctes(),
    f"""SELECT (SELECT p95 FROM caps) AS p95, {_CAP} AS cap, count(*) AS n_trajectories,
           count(*) FILTER (length > {_CAP}) AS n_truncated,
           coalesce(sum(length), 0)::BIGINT AS n_points,
           coalesce(sum(least(length, {_CAP})), 0)::BIGINT AS n_points_kept
    FROM lengths""",
)

DRIVER_LENGTH_PROFILE = build_query(
    PLATE_DAYS,
    length_cap_ctes(),
    f"""SELECT plate, count(*) AS n_trajectories, avg(length) AS mean_length,
           median(length) AS median_length, max(length) AS max_length,
           count(*) FILTER (length > {_CAP}) AS n_truncated,
           sum(greatest(length - {_CAP}, 0))::BIGINT AS n_points_lost
    FROM lengths GROUP BY plate""",
)

VALIDATE_LABELS = build_query(
    PLATE_DAYS,
    """SELECT CASE WHEN label IS NULL THEN 'unlabelled'
                   WHEN label BETWEEN 0 AND 4 THEN label::VARCHAR
                   ELSE 'out_of_range' END AS label_group,
           (label BETWEEN 0 AND 4) IS TRUE AS accepted, count(DISTINCT plate) AS n_plates,
           count(*) AS n_trajectories, sum(length)::BIGINT AS n_points,
           count(*) / (SELECT count(*) FROM lengths) AS share
    FROM lengths LEFT JOIN plate_labels USING (plate) GROUP BY 1, 2""",
)
