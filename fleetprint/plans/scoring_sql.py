"""DuckDB queries for the jobs that score GPS logs with a saved model."""

from fleetprint.plans.ingest_sql import FILE_TRAJECTORIES
from fleetprint.plans.shared_sql import (
    CLASSES,
    MOTION,
    PLATE_DAYS,
    POINTS,
    model_scaling_ctes,
    scoring_ctes,
    build_query,
)
from fleetprint.plans.traces_sql import CLASSIFY_TRACES, CLASSIFY_TRACES_SELF_SCALED

_OUTCOMES = """outcomes AS (
    SELECT *, prediction = label AS correct,
           list_max(logits) - logits[label + 1]
               + ln(list_sum([exp(z - list_max(logits)) FOR z IN logits])) AS loss
    FROM scored JOIN classes USING (plate)
)"""


def _build_scoring_query(model_name: str, *parts: str) -> str:
    ctes = (
        PLATE_DAYS,
        MOTION,
        model_scaling_ctes(model_name),
        scoring_ctes(),
        CLASSES,
        _OUTCOMES,
    )
    return build_query(*ctes, *parts)


_LOGIT_ROWS = """SELECT trajectory_id, (generate_subscripts(logits, 1) - 1)::INT AS class_index,
       unnest(logits) AS logit, generate_subscripts(logits, 1) - 1 = prediction AS predicted
FROM scored"""
GRU_LOGITS = _build_scoring_query("gru_small", _LOGIT_ROWS)
LSTM_LOGITS = _build_scoring_query("lstm_small", _LOGIT_ROWS)

EVALUATE_SAVED_MODEL = _build_scoring_query(
    "lstm_full", "SELECT trajectory_id, prediction, label AS target FROM outcomes"
)

COMPARE_SAVED_MODELS = build_query(
    f"gru_small AS MATERIALIZED ({_build_scoring_query('gru_small', 'FROM outcomes')})",
    f"lstm_small AS MATERIALIZED ({_build_scoring_query('lstm_small', 'FROM outcomes')})",
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model_name, count(*) AS n_trajectories,
               count(*) FILTER (own.correct) AS n_correct,
               count(*) FILTER (own.correct AND NOT other.correct) AS n_only_correct,
               100 * avg(own.correct::INT) AS accuracy_percent, avg(own.loss) AS cross_entropy
        FROM {model} own JOIN {other_model} other USING (trajectory_id)"""
        for model, other_model in [
            ("gru_small", "lstm_small"),
            ("lstm_small", "gru_small"),
        ]
    ),
)

BATCH_LOSSES = _build_scoring_query(
    "lstm_small",
    """SELECT batch_id, count(*)::INT AS n_sequences, avg(loss) AS batch_loss,
           avg(avg(loss)) OVER () AS epoch_loss
    FROM (SELECT (row_number() OVER (ORDER BY trajectory_id) - 1) // 32 AS batch_id, loss
          FROM outcomes)
    GROUP BY batch_id""",
)

CONFUSION_MATRIX = _build_scoring_query(
    "gru_small",
    """cells AS (
        SELECT label, prediction, count(trajectory_id) AS n
        FROM (SELECT range // 5 AS label, range % 5 AS prediction FROM range(25))
        LEFT JOIN outcomes USING (label, prediction) GROUP BY ALL
    )""",
    """SELECT label, prediction, n AS n_trajectories,
           n / nullif(sum(n) OVER (PARTITION BY label), 0) AS share_of_label,
           n / nullif(sum(n) OVER (PARTITION BY prediction), 0) AS share_of_prediction
    FROM cells""",
)

ACCURACY_BY_LENGTH = _build_scoring_query(
    "gru_small",
    """SELECT status, (2 ** floor(log2(length)))::BIGINT AS length_from, count(*) AS n_trajectories,
           count(*) FILTER (length > (SELECT length_cap FROM model)) AS n_truncated,
           count(*) FILTER (correct) AS n_correct, 100 * avg(correct::INT) AS accuracy_percent
    FROM outcomes GROUP BY 1, 2""",
)

CLASSIFY_DRIVER_DAYS = _build_scoring_query(
    "gru_small",
    "votes AS (SELECT plate, fix_date, prediction, count(*) AS n_votes FROM scored GROUP BY ALL)",
    """SELECT plate, fix_date, (sum(n_votes) OVER w)::BIGINT AS n_trajectories, prediction, n_votes,
           label, prediction <> label AS mismatch
    FROM votes LEFT JOIN classes USING (plate)
    WINDOW w AS (PARTITION BY plate, fix_date)
    QUALIFY row_number() OVER (w ORDER BY n_votes DESC, prediction) = 1""",
)

CLASSIFY_DAILY_FILES = build_query(
    FILE_TRAJECTORIES,
    MOTION,
    model_scaling_ctes("gru_full"),
    scoring_ctes(),
    """SELECT trajectory_id, trips.plate, start_time, n_points, n_steps, prediction,
           1 / list_sum([exp(z - list_max(logits)) FOR z IN logits]) AS probability
    FROM scored JOIN trips USING (trajectory_id)""",
)

EVALUATE_TRACE_CLASSIFICATION = build_query(
    POINTS,
    CLASSES,
    """trace_requests AS MATERIALIZED (
        SELECT row_number() OVER () AS request_id, label,
               list(struct_pack(longitude, latitude, fix_time := fix_time::VARCHAR, status)
                    ORDER BY fix_time, point_id) AS points
        FROM usable JOIN classes USING (plate) GROUP BY plate, fix_date, label
    )""",
    f"stored_answers AS MATERIALIZED ({CLASSIFY_TRACES})",
    f"self_answers AS MATERIALIZED ({CLASSIFY_TRACES_SELF_SCALED})",
    " UNION ALL ".join(
        f"""SELECT '{scaling}' AS scaling, label, count(request_id) AS n_traces,
               count(*) FILTER (own.prediction = label) AS n_correct,
               count(*) FILTER (own.prediction = label AND other.prediction <> label)
                   AS n_only_correct,
               100 * avg((own.prediction = label)::INT) AS accuracy_percent
        FROM (SELECT range AS label FROM range(5)) LEFT JOIN trace_requests USING (label)
        LEFT JOIN {scaling}_answers own USING (request_id)
        LEFT JOIN {other_scaling}_answers other USING (request_id)
        GROUP BY label"""
        for scaling, other_scaling in [("stored", "self"), ("self", "stored")]
    ),
)
