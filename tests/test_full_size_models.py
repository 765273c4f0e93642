"""Compare the saved 256-unit models with a reference implementation on SQL-computed features."""

import numpy as np
import pytest

from fleetprint.plans import scoring, scoring_sql, traces, traces_sql
from tests.support import collect_sorted_rows, run_sql

# Each case is (job, SQL query whose `inputs` CTE provides the features to score, model name).
CASES = {
    "log": (
        scoring.evaluate_saved_model,
        scoring_sql.EVALUATE_SAVED_MODEL,
        "lstm_full",
    ),
    "files": (
        scoring.classify_daily_files,
        scoring_sql.CLASSIFY_DAILY_FILES,
        "gru_full",
    ),
    "traces": (traces.classify_traces, traces_sql.CLASSIFY_TRACES, "gru_full"),
    "self_scaled": (
        traces.classify_traces_self_scaled,
        traces_sql.CLASSIFY_TRACES_SELF_SCALED,
        "gru_full",
    ),
}


def padded_logits(cell: str, tensors: dict, sequences: list) -> np.ndarray:
    """Compute batched logits one timestep at a time, freezing each sequence's state at its end."""

    def sigmoid(x):
        return np.exp(-np.logaddexp(0, -x))

    def project_gates(layer, projection, values):
        weight, bias = (
            tensors[f"{cell}.{param}_{projection}_l{layer}"]
            for param in ("weight", "bias")
        )
        return np.split(values @ weight.T + bias, len(bias) // hidden_size, axis=1)

    n_layers = len(tensors) // 4
    hidden_size = tensors["fc.weight"].shape[1]
    hidden_states, cell_states = np.zeros((2, n_layers, len(sequences), hidden_size))
    for step in range(max(map(len, sequences))):
        active_indices = [
            k for k, sequence in enumerate(sequences) if len(sequence) > step
        ]
        x = np.array([sequences[k][step] for k in active_indices])
        for layer in range(n_layers):
            h = hidden_states[layer, active_indices]
            u = project_gates(layer, "ih", x)
            v = project_gates(layer, "hh", h)
            gate_0 = sigmoid(u[0] + v[0])
            gate_1 = sigmoid(u[1] + v[1])
            if cell == "gru":
                x = (1 - gate_1) * np.tanh(u[2] + gate_0 * v[2]) + gate_1 * h
            else:
                c = gate_1 * cell_states[layer, active_indices] + gate_0 * np.tanh(
                    u[2] + v[2]
                )
                x, cell_states[layer, active_indices] = (
                    sigmoid(u[3] + v[3]) * np.tanh(c),
                    c,
                )
            hidden_states[layer, active_indices] = x
    return hidden_states[-1] @ tensors["fc.weight"].T + tensors["fc.bias"]


@pytest.mark.parametrize(("job", "sql", "model_name"), CASES.values(), ids=CASES)
def test_predictions_match_reference_implementation(
    spark, fleet_dir, job, sql, model_name
):
    result_df = job(spark, fleet_dir).dropna()
    key_col = result_df.columns[0]
    ctes = sql[: sql.rindex("\nSELECT")]
    first_trajectory_filter = (
        "JOIN numbers USING (trajectory_id) WHERE trajectory_number = 1"
    )
    filter_clause = first_trajectory_filter if key_col == "request_id" else ""
    select_sql = f"SELECT {key_col}, list(x ORDER BY step) FROM inputs {filter_clause} GROUP BY 1"
    inputs = dict(zip(*run_sql(fleet_dir, f"{ctes} {select_sql}").to_pydict().values()))
    weights_pdf = run_sql(
        fleet_dir, f"FROM model_weights WHERE model_name = '{model_name}'"
    ).to_pandas()
    tensors = {row[2]: np.reshape(row[4], row[3]) for row in weights_pdf.itertuples()}

    keys, predictions = zip(*collect_sorted_rows(result_df, key_col, "prediction"))
    logits = padded_logits(
        model_name.split("_")[0], tensors, [inputs[key] for key in keys]
    )
    assert len(keys) > 0.8 * len(inputs)
    assert list(predictions) == logits.argmax(axis=1).tolist()
