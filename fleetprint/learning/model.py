"""A fitted classifier, as a Spark ML model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetprint.functions.scores import argmax_class
from fleetprint.learning.architecture import Architecture, ModelError
from fleetprint.learning.model_files import (
    ModelArtifacts,
    read_model_artifacts,
    write_model_artifacts,
)
from fleetprint.learning.network import Sequences, compute_logits, compute_final_states
from fleetprint.learning.shards import broadcast_weights
from fleetprint.operators.encoding import Encoding
from fleetprint.operators.scaling import FEATURES, STEP_FEATURES
from fleetprint.operators.trajectories import Boundary
from fleetprint.session import configure_arrow_batch_size

# Keeps each task's output batches small, even with thousands of classes.
MAX_LOGITS_PER_BATCH = 2_000_000


class TrajectoryModel(Model, MLReadable, MLWritable):
    """A recurrent network bundled with its input preprocessing parameters.

    ``transform`` takes unscaled point features and returns one row per trajectory, with the input
    sequence ``length``, the ``logits`` and the ``prediction``. A model with a class tree has too
    many classes to output ``logits``, so it returns the ``loss`` for the row's label instead.

    Scoring uses double precision by default. Setting the ``precision`` param to ``float32`` roughly
    halves the cost and is accurate to about five decimal places.

    Args:
        weights: All tensors flattened into one vector; see :meth:`Architecture.flatten`.
        features: Input feature names. Defaults to all nine, or the seven per-step features.
        boundary: The rule used to segment the training data into trajectories.
    """

    precision = Param(
        Params._dummy(), "precision", "float64 or float32", TypeConverters.toString
    )

    def __init__(
        self,
        architecture: Architecture,
        weights: np.ndarray,
        encoding: Encoding,
        features: Sequence[str] | None = None,
        boundary: Boundary = Boundary.PLATE_DAY,
    ):
        super().__init__()
        self._setDefault(precision="float64")
        default_features = (
            STEP_FEATURES if architecture.input_size == len(STEP_FEATURES) else FEATURES
        )
        self.architecture = architecture
        self.weights = weights
        self.encoding = encoding
        self.features = tuple(features or default_features)
        self.boundary = Boundary(boundary)

    @property
    def n_classes(self) -> int:
        return self.architecture.classes.n_classes

    @property
    def parts(self) -> ModelArtifacts:
        return ModelArtifacts(*attrgetter(*ModelArtifacts._fields)(self))

    def with_weights(self, weights: np.ndarray) -> TrajectoryModel:
        return TrajectoryModel(*self.parts._replace(weights=weights))

    def score(self, sequences: DataFrame) -> DataFrame:
        """Replace the scaled ``sequence`` column with the model's output columns."""
        architecture = self.architecture
        feature_indices = get_feature_indices(self.features)
        if len(feature_indices) != architecture.input_size:
            raise ModelError(
                f"{architecture.input_size} inputs cannot read {self.features}."
            )
        precision = {"float64": np.float64, "float32": np.float32}[
            self.getOrDefault("precision")
        ]
        weights = broadcast_weights(
            sequences.sparkSession, self.weights.astype(precision)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_size = max(MAX_LOGITS_PER_BATCH // architecture.classes.width, 1)
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    yield _score_batch(
                        batch.slice(start, batch_size),
                        architecture,
                        weights.value,
                        feature_indices,
                    )

        passthrough_fields = [
            field for field in sequences.schema if field.name != "sequence"
        ]
        output_ddl = (
            "prediction bigint, loss double"
            if architecture.tree
            else "logits array<double>"
        )
        schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
        configure_arrow_batch_size(sequences.sparkSession)
        scored = sequences.mapInArrow(score_batches, schema)
        if architecture.tree:
            return scored
        return scored.withColumn("prediction", argmax_class(col("logits")))

    def write(self) -> MLWriter:
        return _TrajectoryModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TrajectoryModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(self.encoding.sequences(dataset))


class _TrajectoryModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_model_artifacts(
            self.sparkSession, self.instance.parts, path, self.instance.uid
        )


class _TrajectoryModelReader(MLReader):
    def load(self, path: str) -> TrajectoryModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TrajectoryModel(*read_model_artifacts(self.sparkSession, path, None))
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


def get_feature_indices(features: Sequence[str]) -> list[int]:
    """Return the index of each named feature within a time step's feature vector."""
    return [FEATURES.index(name) for name in features]


def _score_batch(
    batch: pa.RecordBatch,
    architecture: Architecture,
    weights: np.ndarray,
    feature_indices: list[int],
) -> pa.RecordBatch:
    sequences = Sequences(batch["sequence"], feature_indices, weights.dtype)
    batch = batch.drop_columns("sequence")
    if not (tree := architecture.tree):
        logits = compute_logits(architecture, weights, sequences).astype(np.float64)
        offsets = np.arange(0, logits.size + 1, architecture.output_size)
        return batch.append_column(
            "logits", pa.ListArray.from_arrays(offsets, logits.ravel())
        )

    inputs = *architecture.head(weights), compute_final_states(
        architecture, weights, sequences
    )
    nullable_labels = (
        batch["label"]
        if "label" in batch.column_names
        else pa.nulls(len(batch), pa.int64())
    )
    labels = nullable_labels.fill_null(-1).to_numpy()
    valid_mask = (labels >= 0) & (labels < tree.n_classes)
    losses = pa.array(tree.losses(*inputs, labels * valid_mask)[0], mask=~valid_mask)
    return batch.append_column("prediction", tree.predict(*inputs)).append_column(
        "loss", losses
    )
