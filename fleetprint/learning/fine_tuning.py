"""Fine-tune a fitted model with exact full-batch gradient updates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetprint.learning.adam import Adam
from fleetprint.learning.architecture import Architecture
from fleetprint.learning.model import TrajectoryModel, get_feature_indices
from fleetprint.learning.network import Sequences, loss_and_gradient
from fleetprint.learning.shards import (
    PartialAggregate,
    aggregate_shards,
    partition_into_shards,
)
from fleetprint.operators.labels import LabelStats
from fleetprint.storage import materialize


class Iteration(NamedTuple):
    """The mean cross-entropy after ``iteration`` updates."""

    iteration: int
    n_trajectories: int
    loss: float


def fine_tune(
    model: TrajectoryModel,
    sequences_df: DataFrame,
    updates: int = 5,
    learning_rate: float = 0.0005,
) -> tuple[TrajectoryModel, list[Iteration]]:
    """Return a copy of ``model`` after ``updates`` Adam steps, along with the loss history.

    ``sequences_df`` must use the model's own encoding and have a ``label`` column. There is no
    dropout or random shuffling, and shard gradients are additive, so the result does not depend on
    how the data is partitioned.
    """
    n_shards = sequences_df.sparkSession.sparkContext.defaultParallelism
    train_df = sequences_df.select("trajectory_id", "label", "sequence")
    sharded_df = materialize(
        partition_into_shards(train_df, n_shards, F.hash("trajectory_id"))
    )
    label_stats = LabelStats(*sharded_df.agg(LabelStats.measure()).first()[0])
    label_stats.require_classes(model.n_classes)
    if not label_stats.n_trajectories:
        return model, []
    gradient_fn = partial(
        _compute_shard_gradient, model.architecture, get_feature_indices(model.features)
    )

    optimizer, history = Adam.start(model.weights), []
    for iteration in range(updates + 1):
        (count, total_loss), gradient = aggregate_shards(
            sharded_df, n_shards, gradient_fn, optimizer.weights
        )
        history.append(Iteration(iteration, int(count), float(total_loss / count)))
        if iteration < updates:
            optimizer.update(gradient, learning_rate)
    return model.with_weights(optimizer.weights), history


def _compute_shard_gradient(
    architecture: Architecture,
    columns: list[int],
    shard: int,
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
) -> PartialAggregate:
    """Compute a shard's sequence count, total loss and the gradient of its mean loss."""
    totals = np.zeros(2)
    gradient = np.zeros_like(weights)
    for record_batch in batches:
        sequences = Sequences(record_batch["sequence"], columns, np.float64)
        labels = record_batch["label"].to_numpy()
        for batch in sequences.by_length(architecture.hidden_size):
            loss, batch_gradient = loss_and_gradient(
                architecture, weights, batch, labels
            )
            totals += len(batch.members), loss
            gradient += batch_gradient
    return PartialAggregate(totals, gradient / totals[0])
