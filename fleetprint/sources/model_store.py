"""Load, save and validate classifiers in a directory containing one or more models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col

from fleetprint.learning.architecture import GATES_PER_CELL
from fleetprint.learning.model import TrajectoryModel
from fleetprint.learning.model_files import (
    read_model_metadata,
    read_model_artifacts,
    write_model_artifacts,
)
from fleetprint.operators.scaling import FeatureRanges


def load_model(
    spark: SparkSession, model_dir: str, name: str | None = None
) -> TrajectoryModel:
    """Load the model called ``name``, or the only model in ``model_dir`` if no name is given.

    Raises:
        ModelError: If the model does not exist or its tensors do not match its architecture.
    """
    return TrajectoryModel(*read_model_artifacts(spark, model_dir, name))


def load_ranges(
    spark: SparkSession, model_dir: str, name: str | None = None
) -> FeatureRanges:
    """Load a model's feature scaling ranges without reading its weights."""
    return FeatureRanges.from_row(read_model_metadata(spark, model_dir, name))


def save_model(
    spark: SparkSession, model: TrajectoryModel, model_dir: str, name: str
) -> None:
    """Save ``model`` to ``model_dir``, overwriting all models already stored there."""
    write_model_artifacts(spark, model.parts, model_dir, name)


def validate_tensors(models: DataFrame, weights: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each expected or stored tensor, with a ``model_loads`` flag."""
    gate_entries = ", ".join(
        f"'{cell}', {count}L" for cell, count in GATES_PER_CELL.items()
    )
    layers = models.filter("num_layers > 0").selectExpr(
        "*",
        f"try_element_at(map({gate_entries}), cell) * hidden_size AS n_rows",
        "explode(sequence(0, num_layers - 1)) AS layer",
    )
    recurrent_shapes = layers.selectExpr(
        "model_name",
        """explode(map(
            cell || '.weight_ih_l' || layer, array(n_rows, if(layer = 0, input_size, hidden_size)),
            cell || '.weight_hh_l' || layer, array(n_rows, hidden_size),
            cell || '.bias_ih_l' || layer, array(n_rows),
            cell || '.bias_hh_l' || layer, array(n_rows))) AS (tensor_name, needed)""",
    )
    head_shapes = models.selectExpr(
        "model_name",
        """explode(map('fc.weight', array(output_size, hidden_size),
                       'fc.bias', array(output_size))) AS (tensor_name, needed)""",
    )
    stored_tensors = weights.selectExpr(
        "model_name",
        "tensor_name",
        "cast(shape AS array<bigint>) AS shape",
        """size(weights) = aggregate(shape, 1d, (product, size) -> product * size)
           AND forall(weights, value -> nvl(abs(value) < double('inf'), false)) AS sound""",
    )
    verdict = """CASE WHEN shape IS NULL THEN 'missing'
                      WHEN needed IS NULL THEN 'unexpected'
                      WHEN shape != needed THEN 'wrong_shape'
                      WHEN sound THEN 'ok'
                      ELSE 'bad_values' END AS verdict"""
    all_valid = bool_and(col("verdict") == "ok").over(Window.partitionBy("model_name"))
    return (
        recurrent_shapes.unionByName(head_shapes)
        .join(stored_tensors, ["model_name", "tensor_name"], "full")
        .selectExpr("model_name", "tensor_name", verdict)
        .withColumn("model_loads", all_valid)
    )
