"""DuckDB reference queries for the cleaning, sorting and data quality jobs."""

from fleetprint.plans.shared_sql import (
    MOTION,
    PLATE_DAYS,
    POINTS,
    parse_time_sql,
    build_query,
)

CLEAN_POINTS = build_query(
    POINTS,
    "SELECT point_id, plate, longitude, latitude, fix_time, fix_date, status, zeroed FROM clean",
)

VALIDATE_POINTS = f"""
SELECT point_id, file_day,
       CASE WHEN plate IS NULL OR fix_time IS NULL
                 OR (isnan(longitude) OR isnan(latitude) OR isnan(status)) IS NOT FALSE
                THEN 'missing_value'
            WHEN {parse_time_sql("fix_time")} IS NULL THEN 'bad_time'
            WHEN latitude = 0 THEN 'zero_latitude'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS reason,
       reason <> 'out_of_range' AS dropped
FROM gps_points WHERE reason IS NOT NULL"""

ORDER_POINTS = build_query(
    POINTS,
    """SELECT point_id, row_number() OVER (ORDER BY plate, fix_time, point_id) - 1 AS row_index,
           plate, fix_date, fix_time
    FROM usable""",
)

CYCLIC_TIME = f"""
SELECT point_id, epoch(({parse_time_sql("fix_time")})::TIME)::INT AS seconds_since_midnight,
       seconds_since_midnight / 86400 AS day_fraction,
       sin(2 * pi() * day_fraction) AS sin_time, cos(2 * pi() * day_fraction) AS cos_time
FROM gps_points WHERE seconds_since_midnight IS NOT NULL"""

LATE_ARRIVALS = build_query(
    POINTS,
    """arrivals AS (
        SELECT file_day, greatest(file_day - fix_date, 0) AS days_late,
               fix_time < max(fix_time) OVER (PARTITION BY plate ORDER BY point_id) AS behind
        FROM usable
    )""",
    """SELECT file_day, count(*) AS n_points, count(*) FILTER (days_late > 0) AS n_late,
           max(days_late)::INT AS max_days_late, count(*) FILTER (behind) AS n_out_of_order
    FROM arrivals GROUP BY ALL""",
)

REPEATED_FIXES = build_query(
    POINTS,
    """SELECT plate, fix_time, count(*) AS n_points,
           count(DISTINCT (longitude, latitude, status)) AS n_variants,
           count(DISTINCT status) > 1 AS status_conflict,
           min(point_id) AS first_point_id, max(point_id) AS last_point_id
    FROM usable GROUP BY ALL HAVING count(*) > 1""",
)

IMPLAUSIBLE_STEPS = build_query(
    PLATE_DAYS,
    MOTION,
    """SELECT point_id, point0 AS previous_point_id, plate, distance, time_diff,
           zeroed OR zeroed0 AS zeroed
    FROM motion WHERE distance > 50 * greatest(time_diff, 1)""",
)

REPORTING_GAPS = build_query(
    PLATE_DAYS,
    """SELECT point_id, plate, time0 AS gap_start, fix_time AS gap_end,
           date_diff('second', time0, fix_time) AS gap_seconds, NOT starts AS inside_trajectory
    FROM lagged WHERE gap_seconds > 300""",
)
