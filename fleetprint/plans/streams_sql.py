"""DuckDB queries for the final output tables of the streaming jobs."""

from fleetprint.plans.ingest_sql import FILE_ROWS
from fleetprint.plans.shared_sql import (
    MOTION,
    PLATE_DAYS,
    POINTS,
    cleaning_ctes,
    parse_time_sql,
    segmentation_ctes,
    build_query,
)

_ON_TIME = cleaning_ctes(
    f"(FROM gps_points WHERE file_day - ({parse_time_sql('fix_time')})::DATE <= 2)"
)

STREAM_DAILY_FILES = build_query(
    FILE_ROWS,
    """SELECT plate, fix_time::DATE AS fix_date, count(*) AS n_points,
           count(DISTINCT file_name) AS n_files, min(fix_time) AS first_time,
           max(fix_time) AS last_time
    FROM loaded GROUP BY ALL""",
)

STREAM_TRAJECTORIES = build_query(
    _ON_TIME,
    segmentation_ctes("plate, fix_date"),
    MOTION,
    "SELECT first_point_id, * EXCLUDE (first_point_id, trajectory_id) FROM trips",
)

STREAM_FLEET_ACTIVITY = build_query(
    _ON_TIME,
    """SELECT date_trunc('hour', fix_time) AS hour_start, count(*) AS n_points,
           count(DISTINCT plate) AS n_plates,
           count(DISTINCT plate) FILTER (status = 1) AS n_active_plates
    FROM usable GROUP BY ALL""",
)

STREAM_VEHICLE_STATE = build_query(
    POINTS,
    """SELECT plate, point_id, fix_time, longitude, latitude, status,
           count(*) OVER (PARTITION BY plate) AS n_points
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY fix_time DESC, point_id DESC) = 1""",
)

UPSERT_FIXES = build_query(
    POINTS,
    """SELECT plate, fix_time, point_id, longitude, latitude, status, file_day
    FROM usable QUALIFY point_id = max(point_id) OVER (PARTITION BY plate, fix_time)""",
)

REFRESH_TRAJECTORIES = build_query(
    PLATE_DAYS,
    MOTION,
    """SELECT plate, start_time::DATE AS fix_date,
           (row_number() OVER (PARTITION BY plate, fix_date ORDER BY trajectory_id))::INT
               AS run_number,
           * EXCLUDE (plate, trajectory_id, first_point_id)
    FROM trips""",
)
