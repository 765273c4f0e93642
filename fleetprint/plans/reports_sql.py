"""DuckDB reference queries for the exact (non-approximate) fleet reports."""

from fleetprint.plans.shared_sql import CLASSES, MOTION, PLATE_DAYS, build_query

DRIVER_STATUS_SUMMARY = build_query(
    PLATE_DAYS,
    MOTION,
    """SELECT plate, status, count(*) AS n_trajectories, sum(n_points)::BIGINT AS n_points,
           sum(total_distance) AS total_distance, avg(average_speed) AS average_speed
    FROM trips GROUP BY ALL""",
)

DRIVER_DAILY_ACTIVITY = build_query(
    PLATE_DAYS,
    MOTION,
    """SELECT plate, start_time::DATE AS fix_date, min(start_time) AS first_time,
           max(end_time) AS last_time, count(*) AS n_trajectories,
           count(*) FILTER (status = 1) AS n_active,
           coalesce(sum(total_distance) FILTER (status = 1), 0) AS active_distance,
           coalesce(sum(duration) FILTER (status = 1), 0)::BIGINT AS active_seconds,
           coalesce(sum(total_distance) FILTER (status <> 1), 0) AS idle_distance,
           coalesce(sum(duration) FILTER (status <> 1), 0)::BIGINT AS idle_seconds
    FROM (SELECT *, date_diff('second', start_time, end_time) AS duration FROM trips)
    GROUP BY ALL""",
)

CLASS_HOUR_PROFILE = build_query(
    PLATE_DAYS,
    MOTION,
    CLASSES,
    """SELECT label, hour(fix_time)::INT AS hour_of_day, count(*) AS n_points,
           count(DISTINCT plate) AS n_plates, avg((status = 1)::INT) AS active_share,
           median(speed) AS median_speed
    FROM motion JOIN classes USING (plate) GROUP BY ALL""",
)

VEHICLE_STOPS = build_query(
    PLATE_DAYS,
    """stays AS (
        SELECT p.*, trajectory_id, step, step - row_number() OVER (
            PARTITION BY trajectory_id, p.longitude, p.latitude ORDER BY step) AS stay
        FROM usable p JOIN segmented USING (point_id)
    )""",
    """SELECT arg_min(point_id, step) AS first_point_id, plate, status, longitude, latitude,
           min(fix_time) AS start_time,
           date_diff('second', min(fix_time), max(fix_time)) AS duration_seconds,
           count(*) AS n_points
    FROM stays GROUP BY trajectory_id, stay, plate, status, longitude, latitude
    HAVING duration_seconds >= 180""",
)

TRIP_FLOWS = build_query(
    PLATE_DAYS,
    """rides AS (
        SELECT plate, floor(100 * arg_min(longitude, step))::INT AS origin_x,
               floor(100 * arg_min(latitude, step))::INT AS origin_y,
               floor(100 * arg_max(longitude, step))::INT AS destination_x,
               floor(100 * arg_max(latitude, step))::INT AS destination_y,
               date_diff('second', min(fix_time), max(fix_time)) AS duration
        FROM segmented WHERE status = 1 GROUP BY trajectory_id, plate HAVING count(*) > 1
    )""",
    """SELECT origin_x, origin_y, destination_x, destination_y, count(*) AS n_trips,
           count(DISTINCT plate) AS n_plates, avg(duration) AS mean_seconds
    FROM rides GROUP BY ALL""",
)
