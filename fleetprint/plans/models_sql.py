"""DuckDB reference queries for the model catalogue jobs."""

from fleetprint.plans.shared_sql import build_query

_VALIDATION_CTES = """
layers AS (
    SELECT *, hidden_size * if(cell = 'gru', 3, 4) AS height, unnest(range(num_layers)) AS k
    FROM saved_models
), needed AS (
    SELECT model_name, format('{}.weight_ih_l{}', cell, k) AS tensor_name,
           [height, if(k = 0, input_size, hidden_size)] AS wanted FROM layers
    UNION ALL
    SELECT model_name, format('{}.weight_hh_l{}', cell, k), [height, hidden_size] FROM layers
    UNION ALL SELECT model_name, format('{}.bias_ih_l{}', cell, k), [height] FROM layers
    UNION ALL SELECT model_name, format('{}.bias_hh_l{}', cell, k), [height] FROM layers
    UNION ALL SELECT model_name, 'fc.weight', [output_size, hidden_size] FROM saved_models
    UNION ALL SELECT model_name, 'fc.bias', [output_size] FROM saved_models
), verdicts AS (
    SELECT model_name, tensor_name,
           CASE WHEN shape IS NULL THEN 'missing'
                WHEN wanted IS NULL THEN 'unexpected'
                WHEN shape IS DISTINCT FROM wanted THEN 'wrong_shape'
                WHEN len(weights) <> list_product(shape)
                     OR len([w FOR w IN weights IF isfinite(w)]) < len(weights) THEN 'bad_values'
                ELSE 'ok' END AS verdict,
           bool_and(verdict = 'ok') OVER (PARTITION BY model_name) AS model_loads
    FROM needed FULL JOIN model_weights USING (model_name, tensor_name)
)"""

VALIDATE_SAVED_MODELS = build_query(_VALIDATION_CTES, "SELECT * FROM verdicts")

MODEL_ROUND_TRIP = build_query(
    _VALIDATION_CTES,
    """SELECT model_name, tensor_name, cell, length_cap, array_to_string(shape, 'x') AS shape,
           len(weights) AS n_values, list_sum([w * place FOR w, place IN weights]) AS checksum
    FROM verdicts JOIN model_weights USING (model_name, tensor_name)
    JOIN saved_models USING (model_name) WHERE model_loads""",
)
