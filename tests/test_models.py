"""Tests for model persistence and inference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, expr
from fleetprint.functions.scores import argmax_class, cross_entropy
from fleetprint.learning.architecture import ModelError
from fleetprint.learning.class_tree import ClassTree
from fleetprint.learning.model import TrajectoryModel
from fleetprint.learning.requests import answer, answer_self_scaled
from fleetprint.learning.shards import MAX_BROADCAST_BYTES_CONF
from fleetprint.learning.stages import chain
from fleetprint.operators.scaling import FEATURES
from fleetprint.operators.trajectories import Boundary
from fleetprint.plans import models, scoring, traces
from fleetprint.sources.model_store import load_model, save_model
from fleetprint.sources.tables import (
    read_labels,
    read_points,
    read_requests,
    create_requests_df,
    create_local_df,
)
from tests import made_up
from tests.support import (
    assert_same_table,
    read_report,
    collect_sorted_rows,
    session_settings,
    reference_logits,
    write_tables,
)

INVALID_MODEL_NAMES = [model[0] for model in made_up.make_invalid_models()[0]]


@pytest.mark.parametrize("name", [*INVALID_MODEL_NAMES, "unlisted", "GRU_SMALL", None])
def test_load_model_rejects_invalid_missing_or_ambiguous_model(spark, odd_dir, name):
    with pytest.raises(ModelError):
        load_model(spark, odd_dir, name)


def test_scoring_rejects_model_incompatible_with_features(spark, odd_dir):
    model = load_model(spark, odd_dir, "gru_with 2 inputs/no cap")
    with pytest.raises(ValueError, match="length cap"):
        answer(read_requests(spark, odd_dir), model)
    with pytest.raises(ModelError, match="2 inputs"):
        answer_self_scaled(read_requests(spark, odd_dir), model)


def test_accepts_traces_and_weights_as_python_lists(spark, odd_dir):
    base_model = load_model(spark, odd_dir, "gru_small")
    tensors = {
        name: t.tolist()
        for name, t in base_model.architecture.tensors(base_model.weights).items()
    }
    model = base_model.with_weights(base_model.architecture.flatten(tensors))
    trace = [
        [8.5, 47.4, "2024-07-02 06:00:00", 1],
        [8.6, 47.3, "2024-07-02 12:00:00", 1],
    ]
    scaled_features = [[0, 1, 1, 0, 0, 0, 0, 1, 0], [1, 0, 1, 1, 1, 0, 0, 0, -1]]
    expected = np.argmax(reference_logits("gru", tensors, scaled_features))
    predictions_df = answer_self_scaled(create_requests_df(spark, [trace, []]), model)
    assert collect_sorted_rows(predictions_df) == [(0, 2, expected), (1, 0, None)]


def test_save_and_load_preserves_model(spark, odd_dir, tmp_path):
    base_model = load_model(spark, odd_dir, "lstm_full")
    architecture = replace(
        base_model.architecture, input_size=7, output_size=6, tree=ClassTree(3, 2)
    )
    weights = architecture.initial_weights(0)
    model = TrajectoryModel(architecture, weights, base_model.encoding, FEATURES[:1:-1])
    save_model(spark, base_model, str(tmp_path), "earlier")
    save_model(spark, model, str(tmp_path), "later")

    loaded = load_model(spark, str(tmp_path))
    assert (loaded.architecture, loaded.encoding) == (architecture, base_model.encoding)
    assert loaded.features == model.features
    assert np.array_equal(loaded.weights, weights)


def test_round_trip_supports_oversized_model_with_full_dropout(spark, tmp_path):
    row, tensors = made_up.make_saved_model("all dropped", "gru", 1, 5)
    row = *row[:6], 1.0, *row[7:]
    data_dir = write_tables(tmp_path, saved_models=[row], model_weights=tensors)
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: "100"}):
        assert models.model_round_trip(
            spark, data_dir, tmp_path / "out"
        ).count() == len(tensors)
        model = load_model(spark, str(tmp_path / "out"))
        with pytest.raises(ModelError, match=MAX_BROADCAST_BYTES_CONF):
            answer(create_requests_df(spark, [[]]), model)
    assert model.architecture.dropout == 1
    assert np.array_equal(model.weights, load_model(spark, data_dir).weights)


@pytest.fixture(scope="module")
def unusual_dir(spark, odd_dir, tmp_path_factory):
    """Return a directory with edge-case tables and one seven-class, status-only-boundary model."""
    base_model = load_model(spark, odd_dir, "gru_small")
    architecture = replace(base_model.architecture, output_size=7)
    weights = architecture.initial_weights(0)
    model = TrajectoryModel(
        architecture, weights, base_model.encoding, boundary=Boundary.STATUS_ONLY
    )
    tables = {
        name: made_up.make_edge_case_tables()[name]
        for name in ("gps_points", "plate_labels")
    }
    data_dir = write_tables(tmp_path_factory.mktemp("unusual"), **tables)
    save_model(spark, model, data_dir, "gru_small")
    return data_dir


def test_pipeline_round_trip_preserves_stage_params(spark, unusual_dir, tmp_path):
    model = load_model(spark, unusual_dir)
    points_df = read_points(spark, unusual_dir)
    full_precision = collect_sorted_rows(
        chain(model).transform(points_df), "trajectory_id", "logits"
    )
    model.set(model.precision, "float32")
    custom_stage = SQLTransformer(
        statement="SELECT trajectory_id, logits FROM __THIS__"
    )
    pipeline = PipelineModel([*chain(model).stages, custom_stage])
    pipeline.save(str(tmp_path / "chain"))

    actual = collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "chain")).transform(points_df)
    )
    assert (
        actual == collect_sorted_rows(pipeline.transform(points_df)) != full_precision
    )
    np.testing.assert_allclose(
        [row[1] for row in actual], [row[1] for row in full_precision], atol=1e-3
    )


def test_evaluation_writes_predictions_csv_and_report(spark, odd_dir, tmp_path):
    rows = collect_sorted_rows(scoring.evaluate_saved_model(spark, odd_dir, tmp_path))
    headers = {
        file.read_text().split()[0] for file in tmp_path.glob("predictions/*.csv")
    }
    assert headers == {"trajectory_id,Predictions,Targets"}
    n_correct = sum(prediction == target for _, prediction, target in rows)
    assert read_report(tmp_path) == {
        "n_trajectories": len(rows),
        "n_correct": n_correct,
        "accuracy_percent": 100 * n_correct / len(rows),
    }


def test_scoring_accepts_any_transformer_as_model(spark, odd_dir):
    def make_constant_model(keys):
        select = f"SELECT {keys}, int(count(*)) AS length, 1L AS prediction"
        return SQLTransformer(statement=f"{select} FROM __THIS__ GROUP BY {keys}")

    input_dfs = read_points(spark, odd_dir), read_labels(spark, odd_dir)
    evaluation_df = scoring.evaluate(
        *input_dfs, make_constant_model("trajectory_id, plate")
    )
    assert set(collect_sorted_rows(evaluation_df, "prediction")) == {(1,)}
    responses = collect_sorted_rows(
        answer(read_requests(spark, odd_dir), make_constant_model("request_id"))
    )
    assert {prediction for *_, prediction in responses} == {1, None}


def test_requests_are_scored_independently_at_full_scale(spark, fleet_dir):
    all_predictions = collect_sorted_rows(traces.classify_traces(spark, fleet_dir))
    sample = all_predictions[::10]
    subset_df = read_requests(spark, fleet_dir).filter(
        col("request_id").isin([r[0] for r in sample])
    )
    assert (
        collect_sorted_rows(answer(subset_df, load_model(spark, fleet_dir, "gru_full")))
        == sample
    )


def test_logits_are_independent_of_output_batch_size(spark, odd_dir, monkeypatch):
    expected = scoring.lstm_logits(spark, odd_dir).toArrow()
    monkeypatch.setattr("fleetprint.learning.model.MAX_LOGITS_PER_BATCH", 35)
    assert_same_table(scoring.lstm_logits(spark, odd_dir), expected)


def test_argmax_breaks_ties_by_lowest_class_and_cross_entropy_does_not_overflow(spark):
    rows = [(0, [1.0, 3.0, 3.0]), (1, [1e4, -1e4, 0.0]), (2, [0.0, 0.0, 0.0])]
    logits, label = col("logits"), col("label")
    scored_df = create_local_df(spark, rows, "label bigint, logits array<double>")
    actual = collect_sorted_rows(
        scored_df.select(label, argmax_class(logits), cross_entropy(logits, label))
    )
    expected = [(0, 1, np.log(1 + 2 * np.e**2)), (1, 0, 2e4), (2, 0, np.log(3))]
    np.testing.assert_allclose(actual, expected)


def test_scoring_limits_arrow_batch_bytes(spark, odd_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    sequence_col = expr("array_repeat(array_repeat(double(id), 9), 150) AS sequence")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    df = spark.range(2000, numPartitions=1).select(sequence_col)
    load_model(spark, odd_dir, "gru_small").score(df)
    assert max(df.mapInArrow(get_batch_sizes, "size bigint").collect()).size < 8 << 20
