"""Model persistence using the ``saved_models`` and ``model_weights`` tables.

``saved_models`` has one row per model with its architecture, scaling ranges and length cap.
``model_weights`` has one row per tensor. A folder may contain one or more models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, fields
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetprint.learning.architecture import Architecture, ModelError
from fleetprint.learning.class_tree import ClassTree
from fleetprint.operators.encoding import Encoding
from fleetprint.operators.trajectories import Boundary
from fleetprint.sources.tables import SCHEMAS, read_table, create_local_df, table_path


class ModelArtifacts(NamedTuple):
    """The persisted state of a classifier."""

    architecture: Architecture
    weights: np.ndarray
    encoding: Encoding
    features: Sequence[str] | None
    boundary: Boundary


def read_model_artifacts(
    spark: SparkSession, folder: str, name: str | None
) -> ModelArtifacts:
    metadata = read_model_metadata(spark, folder, name)
    hyperparams = {field.name: metadata[field.name] for field in fields(Architecture)}
    architecture = Architecture(
        **hyperparams | {"tree": metadata.tree and ClassTree(*metadata.tree)}
    )

    table = read_table(spark, folder, "model_weights")
    table = table.filter(col("model_name") == metadata.model_name).toArrow()
    rows = zip(
        table["tensor_name"].to_pylist(), table["shape"].to_pylist(), table["weights"]
    )
    tensors = {}
    for tensor_name, shape, values in rows:
        if (
            None in shape
            or min(shape, default=0) < 0
            or math.prod(shape) != len(values)
        ):
            raise ModelError(
                f"{tensor_name} has {len(values)} values for shape {shape}."
            )
        tensors[tensor_name] = values.values.to_numpy(zero_copy_only=False).reshape(
            shape
        )

    input_config = (
        Encoding.from_row(metadata),
        metadata.features,
        metadata.boundary or Boundary.PLATE_DAY,
    )
    return ModelArtifacts(architecture, architecture.flatten(tensors), *input_config)


def write_model_artifacts(
    spark: SparkSession, artifacts: ModelArtifacts, folder: str, name: str
) -> None:
    metadata = asdict(artifacts.architecture) | {
        "model_name": name,
        "length_cap": artifacts.encoding.length_cap,
        "range_min": artifacts.encoding.ranges.low,
        "range_max": artifacts.encoding.ranges.high,
        "features": artifacts.features,
        "boundary": str(artifacts.boundary),
    }
    metadata_row = [
        metadata[column] for column in StructType.fromDDL(SCHEMAS["saved_models"]).names
    ]
    tensors = artifacts.architecture.tensors(artifacts.weights).items()
    weight_rows = [
        (name, tensor_name, values.shape, values.ravel())
        for tensor_name, values in tensors
    ]
    for table, rows in (
        ("model_weights", weight_rows),
        ("saved_models", [metadata_row]),
    ):
        writer = create_local_df(spark, rows, SCHEMAS[table]).write
        writer.parquet(table_path(folder, table), mode="overwrite")


def read_model_metadata(spark: SparkSession, folder: str, name: str | None) -> Row:
    """Return the metadata row for ``name``, or for the only model in ``folder`` if it is None."""
    models = read_table(spark, folder, "saved_models")
    matches = (
        models if name is None else models.filter(col("model_name") == name)
    ).take(2)
    if not matches:
        raise ModelError(
            f"{folder} holds no model" + (f" called {name!r}." if name else ".")
        )
    if len(matches) > 1:
        raise ModelError(f"{folder} holds several models; say which one to load.")
    return matches[0]
