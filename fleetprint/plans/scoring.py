"""Jobs that score trajectories with a saved model and evaluate its predictions.

Trajectories are always segmented with the boundary the model was trained on, and labels are
restricted to the model's classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, posexplode

from fleetprint.functions.scores import accuracy_aggregates, cross_entropy
from fleetprint.learning import metrics
from fleetprint.learning.architecture import ModelError
from fleetprint.learning.model import TrajectoryModel
from fleetprint.learning.requests import predict_labelled_days
from fleetprint.learning.stages import chain
from fleetprint.operators.labels import (
    N_CLASSES,
    features_with_trajectory_plate,
    filter_labelled,
    prefilter_labelled,
    with_labels,
)
from fleetprint.operators.sequences import repartition_by_trajectory
from fleetprint.operators.trajectories import Boundary
from fleetprint.sources.archive import restore_daily_files
from fleetprint.sources.daily_files import DailyFolder, parse_lines
from fleetprint.sources.model_store import load_model
from fleetprint.sources.output import JobOutput
from fleetprint.sources.tables import read_labels, read_points


def evaluate(
    points: DataFrame,
    labels: DataFrame,
    model: Transformer,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a model's prediction for every labelled trajectory, and report its accuracy.

    Accepts any transformer that maps point features to one ``prediction`` per trajectory and
    preserves ``trajectory_id`` and ``plate``. If it does not define ``boundary`` or ``n_classes``,
    they default to ``Boundary.PLATE_DAY`` and five classes.
    """
    output = JobOutput(points.sparkSession, "evaluate_saved_model", output_dir)
    predictions = output.predictions(
        _score_labelled_trajectories(model, _build_features(model, points), labels)
    )
    output.report(**predictions.agg(*accuracy_aggregates()).first().asDict())
    return predictions.withColumnRenamed("label", "target")


def classify_folder(
    pipeline_dir: str, folder: DailyFolder, output_dir: str | None = None
) -> DataFrame:
    """Write a saved pipeline's prediction for each trajectory in a directory of daily logs."""
    scored = PipelineModel.load(pipeline_dir).transform(
        parse_lines(folder.lines()).drop("file_name")
    )
    probability = exp(-cross_entropy(col("logits"), col("prediction")))
    predictions = scored.withColumn("probability", probability).selectExpr(
        "trajectory_id",
        "plate",
        "fix_time AS start_time",
        "n_points",
        "length AS n_steps",
        "prediction",
        "probability",
    )
    output = JobOutput(folder.spark, "classify_daily_files", output_dir)
    return output.table("predictions", predictions)


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "lstm_full",
) -> DataFrame:
    """Score all labelled trajectories with a saved model and export predictions and targets."""
    model = load_model(spark, data_dir, model_name)
    return evaluate(
        read_points(spark, data_dir), read_labels(spark, data_dir), model, output_dir
    )


def classify_daily_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "gru_full",
) -> DataFrame:
    """Save preprocessing and a model as one pipeline, reload it, and classify the archived logs."""
    output = JobOutput(spark, "classify_daily_files", output_dir)
    chain(load_model(spark, data_dir, model_name)).write().overwrite().save(
        output.path("chain")
    )
    return classify_folder(
        output.path("chain"), restore_daily_files(spark, data_dir), output.folder
    )


def evaluate_trace_classification(
    spark: SparkSession, data_dir: str, model_name: str = "gru_full"
) -> DataFrame:
    """Compare the two scaling methods for raw traces on labelled vehicle-days."""
    model = load_model(spark, data_dir, model_name)
    predictions = predict_labelled_days(
        read_points(spark, data_dir), read_labels(spark, data_dir), model
    )
    return metrics.compare_scaling_methods(predictions, model.n_classes)


def gru_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class logits for each trajectory with the saved ``gru_small`` model."""
    return _compute_logit_rows(spark, data_dir, "gru_small")


def lstm_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class logits for each trajectory with the saved ``lstm_small`` model."""
    return _compute_logit_rows(spark, data_dir, "lstm_small")


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = ("gru_small", "lstm_small"),
) -> DataFrame:
    """Compare saved models by accuracy and cross-entropy on the same labelled trajectories."""
    models = {name: load_model(spark, data_dir, name) for name in model_names}
    if len({model.boundary for model in models.values()}) != 1:
        raise ModelError(
            f"The models {list(models)} do not cut a log into the same trajectories."
        )
    features = _build_features(models[model_names[0]], read_points(spark, data_dir))
    labels = read_labels(spark, data_dir)
    scored_by_model = {
        name: _score_labelled_trajectories(model, features, labels)
        for name, model in models.items()
    }
    return metrics.compare_models(scored_by_model)


def batch_losses(
    spark: SparkSession, data_dir: str, model_name: str = "lstm_small"
) -> DataFrame:
    """Compute a saved model's loss per batch of 32 and the epoch loss training would report."""
    model = load_model(spark, data_dir, model_name)
    features = _build_features(model, read_points(spark, data_dir))
    return metrics.losses_by_batch(
        _score_labelled_trajectories(model, features, read_labels(spark, data_dir))
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_name: str = "gru_small"
) -> DataFrame:
    """Compute a saved model's confusion matrix, with recall and precision."""
    model = load_model(spark, data_dir, model_name)
    features = _build_features(model, read_points(spark, data_dir))
    scored = _score_labelled_trajectories(model, features, read_labels(spark, data_dir))
    return metrics.confusion(scored, model.n_classes)


def accuracy_by_length(
    spark: SparkSession, data_dir: str, model_name: str = "gru_small"
) -> DataFrame:
    """Compute a saved model's accuracy by trajectory length and status."""
    model = load_model(spark, data_dir, model_name)
    features = _build_features(model, read_points(spark, data_dir))
    features = features.withColumn("own_status", col("status"))
    scored = _score_labelled_trajectories(model, features, read_labels(spark, data_dir))
    return metrics.accuracy_by_length(scored.withColumnRenamed("own_status", "status"))


def classify_driver_days(
    spark: SparkSession, data_dir: str, model_name: str = "gru_small"
) -> DataFrame:
    """Predict each vehicle-day's driver by trajectory majority vote and flag label mismatches."""
    model = load_model(spark, data_dir, model_name)
    features = _build_features(model, read_points(spark, data_dir), "fix_time")
    votes = metrics.daily_majority_vote(model.transform(features))
    daily_predictions = with_labels(
        votes, read_labels(spark, data_dir), model.n_classes
    )
    return daily_predictions.withColumn("mismatch", col("prediction") != col("label"))


def _build_features(model: Transformer, points: DataFrame, *columns: str) -> DataFrame:
    return features_with_trajectory_plate(
        points, getattr(model, "boundary", Boundary.PLATE_DAY), *columns
    )


def _score_labelled_trajectories(
    model: Transformer, features: DataFrame, labels: DataFrame
) -> DataFrame:
    """Score labelled trajectories, joining labels last to shuffle one narrow row per trajectory.

    A ``TrajectoryModel`` scores trajectories independently, so unlabelled ones can be prefiltered.
    """
    n_classes = getattr(model, "n_classes", N_CLASSES)
    if isinstance(model, TrajectoryModel):
        prefiltered = prefilter_labelled(features, labels, n_classes)
        features = repartition_by_trajectory(prefiltered, features.count())
    return filter_labelled(model.transform(features), labels, n_classes)


def _compute_logit_rows(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    model = load_model(spark, data_dir, model_name)
    scored = model.transform(_build_features(model, read_points(spark, data_dir)))
    class_logits = scored.select(
        "*", posexplode("logits").alias("class_index", "logit")
    )
    return class_logits.selectExpr(
        "trajectory_id", "class_index", "logit", "class_index = prediction AS predicted"
    )
