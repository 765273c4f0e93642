"""DuckDB queries for the trace request jobs.

``request_id`` is aliased to ``plate`` so that the shared CTEs can be reused.
"""

from fleetprint.plans.shared_sql import (
    FEATURES,
    MOTION,
    length_cap_ctes,
    cleaning_ctes,
    model_scaling_ctes,
    parse_time_sql,
    scoring_ctes,
    segmentation_ctes,
    self_scaled,
    build_query,
)

_FIXES = """
requests AS (SELECT DISTINCT ON (request_id) * FROM trace_requests),
fixes AS (
    SELECT plate, point_id, p.longitude, p.latitude, p.fix_time, p.status
    FROM (SELECT request_id AS plate, (generate_subscripts(points, 1) - 1)::INT AS point_id,
                 unnest(points) AS p
          FROM requests)
)"""

_TRAJECTORIES = f"""{_FIXES}, {cleaning_ctes("fixes")}, {segmentation_ctes("plate")},
numbers AS (
    SELECT trajectory_id, plate AS request_id,
           (row_number() OVER (PARTITION BY plate ORDER BY trajectory_id))::INT AS trajectory_number
    FROM lengths
)"""

TRACE_POINTS = build_query(
    _FIXES,
    f"""SELECT plate AS request_id, point_id AS point_index, longitude, latitude,
           {parse_time_sql("fix_time")} AS fix_time, status
    FROM fixes""",
)

TRACE_FEATURES = build_query(
    _TRAJECTORIES,
    MOTION,
    self_scaled("plate"),
    f"""SELECT request_id, point_id AS point_index, trajectory_number, step, {FEATURES}
    FROM scaled JOIN numbers USING (trajectory_id)""",
)

FIRST_TRAJECTORY = build_query(
    _TRAJECTORIES,
    MOTION,
    """SELECT request_id, status, start_time, end_time, n_points::INT AS n_points,
           (sum(n_points) OVER w - n_points)::INT AS n_ignored_points,
           (count(*) OVER w - 1)::INT AS n_ignored_trajectories
    FROM trips JOIN numbers USING (trajectory_id)
    WINDOW w AS (PARTITION BY request_id) QUALIFY trajectory_number = 1""",
)

_PREDICTION_ROWS = """SELECT request_id, coalesce(n_steps, 0) AS n_steps, prediction
FROM requests LEFT JOIN (FROM scored JOIN numbers USING (trajectory_id) WHERE trajectory_number = 1)
USING (request_id)"""

CLASSIFY_TRACES = build_query(
    _TRAJECTORIES,
    MOTION,
    model_scaling_ctes("gru_full"),
    scoring_ctes(),
    _PREDICTION_ROWS,
)

CLASSIFY_TRACES_SMALL_GRU = build_query(
    _TRAJECTORIES,
    MOTION,
    model_scaling_ctes("gru_small"),
    scoring_ctes(),
    _PREDICTION_ROWS,
)

CLASSIFY_TRACES_SELF_SCALED = build_query(
    _TRAJECTORIES,
    MOTION,
    self_scaled("plate"),
    length_cap_ctes("plate"),
    "model AS (FROM saved_models WHERE model_name = 'gru_full')",
    scoring_ctes("(SELECT cap FROM caps WHERE caps.plate = scaled.plate)"),
    _PREDICTION_ROWS,
)

CLASSIFY_TRACE_TRAJECTORIES = build_query(
    _TRAJECTORIES,
    MOTION,
    model_scaling_ctes("lstm_small"),
    scoring_ctes(),
    """SELECT request_id, trajectory_number, status, n_steps, prediction
    FROM scored JOIN numbers USING (trajectory_id)""",
)
