"""DuckDB reference queries for the feature, sequence and batching jobs."""

from fleetprint.plans.shared_sql import (
    CLASSES,
    FEATURES,
    MOTION,
    PLATE_DAYS,
    SCALED_FEATURES,
    STATUS_ONLY,
    length_cap_ctes,
    model_scaling_ctes,
    self_scaled,
    build_query,
)

_FEATURE_ROWS = f"SELECT point_id, trajectory_id, step, plate, {FEATURES} FROM scaled"
POINT_FEATURES = build_query(PLATE_DAYS, MOTION, self_scaled(), _FEATURE_ROWS)
POINT_FEATURES_STATUS_ONLY = build_query(
    STATUS_ONLY, MOTION, self_scaled(), _FEATURE_ROWS
)

ATTACH_TRAJECTORY_STATS = build_query(
    PLATE_DAYS,
    MOTION,
    """SELECT point_id, trajectory_id, step, distance, speed, n_points, total_distance,
           average_speed
    FROM motion JOIN trips USING (trajectory_id)""",
)

FEATURE_RANGES = build_query(
    PLATE_DAYS,
    MOTION,
    " UNION ALL ".join(
        f"SELECT '{name}' AS feature, min({name}) AS min_value, max({name}) AS max_value FROM unscaled"
        for name in SCALED_FEATURES
    ),
)

SCALE_WITH_SAVED_RANGES = build_query(
    PLATE_DAYS,
    MOTION,
    model_scaling_ctes("gru_full"),
    f"SELECT point_id, trajectory_id, step, {FEATURES} FROM scaled",
)

FEATURE_DRIFT = build_query(
    PLATE_DAYS,
    MOTION,
    model_scaling_ctes("gru_full"),
    " UNION ALL ".join(
        f"""SELECT fix_date, '{name}' AS feature, count(*) AS n_points,
               count(*) FILTER ({name} < (SELECT range_min[{index}] FROM model)) AS n_below,
               count(*) FILTER ({name} > (SELECT range_max[{index}] FROM model)) AS n_above
        FROM unscaled GROUP BY fix_date"""
        for index, name in enumerate(SCALED_FEATURES, 1)
    ),
)

_ELEMENTS = f"""{MOTION}, {self_scaled()}, {length_cap_ctes()}, {CLASSES},
sequences AS (
    SELECT trajectory_id, plate, label, least(length, (SELECT cap FROM caps))::INT AS length
    FROM lengths LEFT JOIN classes USING (plate)
), elements AS (
    SELECT trajectory_id, step, sequences.plate, label, length,
           {", ".join(f"{name}::FLOAT AS {name}" for name in FEATURES.split(", "))}
    FROM scaled JOIN sequences USING (trajectory_id) WHERE step < length
)"""

TRAINING_SEQUENCES = build_query(PLATE_DAYS, _ELEMENTS, "SELECT * FROM elements")
TRAINING_SEQUENCES_STATUS_ONLY = build_query(
    STATUS_ONLY, _ELEMENTS, "SELECT * FROM elements"
)

PAD_SEQUENCES = build_query(
    PLATE_DAYS,
    _ELEMENTS,
    """slots AS (
        SELECT trajectory_id, length, unnest((SELECT range(cap) FROM caps))::INT AS step
        FROM sequences
    )""",
    f"""SELECT trajectory_id, step, length, step < length AS is_real,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES.split(", "))}
    FROM slots LEFT JOIN elements USING (trajectory_id, length, step)""",
)

EVALUATION_BATCHES = build_query(
    PLATE_DAYS,
    _ELEMENTS,
    """ranked AS (
        SELECT *, row_number() OVER (ORDER BY trajectory_id) - 1 AS place
        FROM sequences WHERE label IS NOT NULL
    )""",
    """SELECT trajectory_id, place // 32 AS batch_id, (place % 32)::INT AS slot, label, length,
           max(length) OVER (PARTITION BY place // 32) AS padded_length
    FROM ranked""",
)
