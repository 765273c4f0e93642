"""Jobs that process ``trace_requests``, unlabelled traces submitted for driver identification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetprint.functions.clock import parse_time
from fleetprint.learning import requests
from fleetprint.operators import traces
from fleetprint.operators.scaling import FEATURES, scale_per_group
from fleetprint.sources.model_store import load_model
from fleetprint.sources.tables import read_requests


def trace_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated requests into a typed table of fixes, without cleaning them."""
    fixes_df = traces.flatten(read_requests(spark, data_dir))
    return fixes_df.withColumn("fix_time", parse_time(col("fix_time")))


def trace_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features for each valid fix, with min-max scaling per trace."""
    features_df = traces.features(read_requests(spark, data_dir), "point_index")
    scaled_df = scale_per_group(features_df, "request_id")
    return scaled_df.select(
        "request_id", "point_index", "trajectory_number", "step", *FEATURES
    )


def first_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace's first trajectory and count the data that classification ignores."""
    return traces.get_first_trajectories(read_requests(spark, data_dir))


def classify_traces(
    spark: SparkSession, data_dir: str, model_name: str = "gru_full"
) -> DataFrame:
    """Predict the class of each trace with a saved model and its stored scaling ranges."""
    return requests.answer(
        read_requests(spark, data_dir), load_model(spark, data_dir, model_name)
    )


def classify_traces_self_scaled(
    spark: SparkSession, data_dir: str, model_name: str = "gru_full"
) -> DataFrame:
    """Predict the class of each trace using only the saved weights and per-trace scaling."""
    model = load_model(spark, data_dir, model_name)
    return requests.answer_self_scaled(read_requests(spark, data_dir), model)


def classify_trace_trajectories(
    spark: SparkSession, data_dir: str, model_name: str = "lstm_small"
) -> DataFrame:
    """Predict the class of every trajectory in each trace, not only the first."""
    model = load_model(spark, data_dir, model_name)
    features_df = traces.features(
        read_requests(spark, data_dir), "status AS trip_status"
    )
    columns = ["trip_status AS status", "length AS n_steps", "prediction"]
    return model.transform(features_df).selectExpr(*traces.TRAJECTORY_KEYS, *columns)
