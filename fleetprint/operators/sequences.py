"""Build, pad and batch sequences, which hold the ordered feature rows of a trajectory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from fleetprint.operators.blocks import RangeBlocks
from fleetprint.operators.scaling import FEATURES
from fleetprint.operators.splits import SEED, seeded_hash

BATCH_SIZE = 32

# Steps batched per task: about 30 MB, small enough to sort without spilling.
STEPS_PER_TASK = 500_000


def build_sequences(
    features: DataFrame,
    length_cap: int | Column,
    keys: Sequence[str] = ("trajectory_id",),
    passthrough_cols: Sequence[str] = (),
    element_type: str = "float",
) -> DataFrame:
    """Return one row per trajectory with ``keys``, ``length`` and a length x 9 ``sequence``.

    Only the first ``length_cap`` steps are collected, which bounds the row size for any trajectory.
    The columns in ``passthrough_cols``, such as a label, take their values from the first step.
    """
    values_sql = (
        f"cast(array({', '.join(FEATURES)}) AS array<{element_type}>) AS values"
    )
    return (
        features.filter(col("step") < length_cap)
        .selectExpr(
            *keys, *passthrough_cols, "step", f"struct(step, {values_sql}) AS element"
        )
        .groupBy(*keys)
        .agg(
            *(expr(f"min_by({name}, step) AS {name}") for name in passthrough_cols),
            expr("int(count(*)) AS length"),
            expr("sort_array(collect_list(element)).values AS sequence"),
        )
    )


def repartition_by_trajectory(features: DataFrame, n_steps: int) -> DataFrame:
    """Repartition about ``n_steps`` fixes by trajectory, with an equal number of tasks per core.

    This replaces the shuffle in :func:`build_sequences`. Spark would size that shuffle by bytes,
    which can leave most cores idle while a few straggler tasks run the neural network.
    """
    n_cores = features.sparkSession.sparkContext.defaultParallelism
    n_waves = max(math.ceil(n_steps / (n_cores * STEPS_PER_TASK)), 1)
    return features.repartition(n_waves * n_cores, "trajectory_id")


def pad_sequence(sequence: Column, length: int | Column) -> Column:
    """Right-pad a sequence of float32 features with zeros to ``length`` steps."""
    zeros = array_repeat(lit(0).cast("float"), len(FEATURES))
    return concat(sequence, array_repeat(zeros, length - size(sequence)))


def explode_steps(sequences: DataFrame) -> DataFrame:
    """Explode ``sequence`` into one row per ``step``, with a column for each feature."""
    passthrough_cols = [name for name in sequences.columns if name != "sequence"]
    steps = sequences.select(
        *passthrough_cols, posexplode("sequence").alias("step", "values")
    )
    feature_exprs = [
        f"values[{index}] AS {name}" for index, name in enumerate(FEATURES)
    ]
    return steps.selectExpr(*passthrough_cols, "step", *feature_exprs)


def number_batches(rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_id`` and ``slot`` in ``trajectory_id`` order. Only the last batch may be partial."""
    return _assign_batch_slots(
        RangeBlocks(rows, ["trajectory_id"]).with_row_index("rank"), batch_size
    )


def shuffle_batches(
    rows: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Repeat the rows for each 1-based ``epoch``, reshuffling ``batch_id`` and ``slot`` each time."""
    epoch_rows = rows.withColumn("epoch", explode(F.sequence(lit(1), lit(epochs))))
    hashed_rows = epoch_rows.withColumn(
        "draw", seeded_hash(seed, "epoch", "trajectory_id")
    )
    blocks = RangeBlocks(hashed_rows, ["epoch", "draw"])
    epoch_rank = expr(f"rank - (epoch - 1) * {blocks.source_rows // epochs}L")
    return _assign_batch_slots(
        blocks.with_row_index("rank").withColumn("rank", epoch_rank).drop("draw"),
        batch_size,
    )


def collate(
    sequences: DataFrame,
    keys: Sequence[str] = ("batch_id",),
    n_steps: int | None = None,
) -> DataFrame:
    """Collate labelled sequences into one row per batch, padded to the batch's longest sequence.

    ``trajectory_ids``, ``targets``, ``lengths`` and ``sequences`` are arrays in slot order. If
    ``n_steps``, the total length of the sequences, is given, the partition count scales with it.
    """
    if n_steps:
        n_cores = sequences.sparkSession.sparkContext.defaultParallelism
        sequences = sequences.repartition(
            max(math.ceil(n_steps / STEPS_PER_TASK), n_cores), *keys
        )
    sample = struct("slot", "trajectory_id", "label", "length", "sequence")
    batches = sequences.groupBy(*keys).agg(
        sort_array(collect_list(sample)).alias("members"),
        F.max("length").alias("padded_length"),
    )
    padded = transform(
        "members.sequence", lambda steps: pad_sequence(steps, col("padded_length"))
    )
    return batches.select(
        *keys,
        "padded_length",
        col("members.trajectory_id").alias("trajectory_ids"),
        col("members.label").alias("targets"),
        col("members.length").alias("lengths"),
        padded.alias("sequences"),
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode :func:`collate` output to one row per sequence: batch, ``slot``, label and lengths."""
    array_cols = ["trajectory_ids", "targets", "lengths", "sequences"]
    samples = batches.select(
        "*", posexplode("trajectory_ids").alias("slot", "trajectory_id")
    )
    sample_exprs = ["targets[slot] AS label", "lengths[slot] AS length"]
    return samples.selectExpr("*", *sample_exprs).drop(*array_cols)


def _assign_batch_slots(ranked: DataFrame, batch_size: int) -> DataFrame:
    batch_exprs = [
        f"rank DIV {batch_size} AS batch_id",
        f"int(rank % {batch_size}) AS slot",
    ]
    return ranked.selectExpr("*", *batch_exprs).drop("rank")
