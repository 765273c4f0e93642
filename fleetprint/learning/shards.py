"""Run a training step on all shards of a table in parallel and average the results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit, pmod

from fleetprint.learning.architecture import ModelError

# The full model is broadcast to every executor, so its size is checked against this limit first.
MAX_BROADCAST_BYTES_CONF = "spark.fleetprint.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20

# Maximum size of the partial aggregates that a task or the driver receives at once.
MAX_MERGE_BYTES = 128 * 2**20

# Approximate total shard count for groups that share a shuffle; bounds shuffle disk usage.
SHARDS_PER_SHUFFLE = 256

_ROWS_PER_BATCH = 256
_PARTIAL_SCHEMA = "part int, totals array<double>, mean binary"


class PartialAggregate(NamedTuple):
    """Additive ``totals`` (row count first) and a ``mean``, computed over a subset of rows."""

    totals: np.ndarray
    mean: np.ndarray


class ShardGroup(NamedTuple):
    """A group of shards stored in consecutive ``partitions`` of a shuffled RDD."""

    spark: SparkSession
    rows: RDD
    partitions: range


ShardTask = Callable[[int, Iterator[pa.RecordBatch], np.ndarray], PartialAggregate]
"""Computes a partial aggregate from a shard id, its record batches and the current model state."""


def broadcast_weights(spark: SparkSession, weights: np.ndarray) -> Broadcast:
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    if weights.nbytes > max_bytes:
        raise ModelError(
            f"The model takes {weights.nbytes} bytes; {MAX_BROADCAST_BYTES_CONF} is {max_bytes}."
        )
    return spark.sparkContext.broadcast(weights)


def partition_into_shards(
    sequences: DataFrame, n_shards: int, shuffle_key: Column
) -> DataFrame:
    """Create one partition per shard, assigning and sorting rows by ``shuffle_key``."""
    partitioned = sequences.repartitionById(
        n_shards, pmod(shuffle_key, lit(n_shards)).cast("int")
    )
    return partitioned.sortWithinPartitions(shuffle_key, "trajectory_id")


def iter_shard_groups(
    sequences: DataFrame,
    key: str,
    group_ids: Sequence[int],
    n_shards: int,
    shuffle_key: Column,
    state_bytes: int,
) -> Iterator[DataFrame | ShardGroup]:
    """Yield shards for each ``key`` value in ``group_ids``, as in :func:`partition_into_shards`.

    Multiple groups share one query and one shuffle, so each group runs as a single stage with no
    query planning. A group gets its own query only when its states are too large to collect at
    once and must be merged on the executors.
    """
    if n_shards > _merge_fan_in(state_bytes):
        yield from (
            partition_into_shards(
                sequences.filter(col(key) == group_id), n_shards, shuffle_key
            )
            for group_id in group_ids
        )
        return
    pending_ids = iter(group_ids)
    while chunk := list(islice(pending_ids, max(SHARDS_PER_SHUFFLE // n_shards, 1))):
        group_index = array_position(lit(chunk), col(key)) - 1
        partition_id = (group_index * n_shards + pmod(shuffle_key, lit(n_shards))).cast(
            "int"
        )
        partitioned = sequences.filter(col(key).isin(chunk)).repartitionById(
            len(chunk) * n_shards, partition_id
        )
        sharded_rdd = partitioned.sortWithinPartitions(shuffle_key, "trajectory_id").rdd
        for start in range(0, len(chunk) * n_shards, n_shards):
            # An empty shuffle has no partitions.
            partitions = range(sharded_rdd.getNumPartitions())[start : start + n_shards]
            yield ShardGroup(sequences.sparkSession, sharded_rdd, partitions)
        sharded_rdd.cleanShuffleDependencies()


def aggregate_shards(
    shards: DataFrame | ShardGroup, n_shards: int, task: ShardTask, state: np.ndarray
) -> PartialAggregate | None:
    """Run ``task`` on every non-empty shard and merge the results; return None if all are empty.

    Means are serialized in the dtype of ``state``. They are tree-aggregated on the executors until
    few enough remain to collect. The merge order is fixed, so reruns are bitwise identical.
    """
    if isinstance(shards, ShardGroup):
        return _aggregate_shard_group(shards, task, state)
    broadcast_state = broadcast_weights(shards.sparkSession, state)
    dtype = state.dtype

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            shard_id = TaskContext.get().partitionId()
            yield _partial_to_record_batch(
                task(shard_id, chain([first_batch], batches), broadcast_state.value),
                dtype,
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if merged := _merge_partial_batches(batches, dtype):
            yield _partial_to_record_batch(merged, dtype)

    partials = shards.mapInArrow(process_partition, _PARTIAL_SCHEMA)
    n_partials = n_shards
    fan_in = _merge_fan_in(state.nbytes)
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        repartitioned = partials.repartitionById(
            n_partials, "part"
        ).sortWithinPartitions("part")
        partials = repartitioned.mapInArrow(merge_partition, _PARTIAL_SCHEMA)
    try:
        return _merge_partial_batches(
            partials.toArrow().sort_by("part").to_batches(), dtype
        )
    finally:
        broadcast_state.destroy()


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of exactly ``size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _aggregate_shard_group(
    group: ShardGroup, task: ShardTask, state: np.ndarray
) -> PartialAggregate | None:
    broadcast_state = broadcast_weights(group.spark, state)
    dtype = state.dtype
    first_partition = group.partitions.start

    def process_partition(rows: Iterable[Row]) -> Iterator[PartialAggregate]:
        batches = _rows_to_record_batches(iter(rows))
        if first_batch := next(batches, None):
            shard_id = TaskContext.get().partitionId() - first_partition
            totals, mean = task(
                shard_id, chain([first_batch], batches), broadcast_state.value
            )
            yield PartialAggregate(
                np.asarray(totals, np.float64), mean.astype(dtype, copy=False)
            )

    try:
        return _merge_partials(
            group.spark.sparkContext.runJob(
                group.rows, process_partition, list(group.partitions)
            ),
            dtype,
        )
    finally:
        broadcast_state.destroy()


def _rows_to_record_batches(rows: Iterator[Row]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(dict(zip(chunk[0].asDict(), map(list, zip(*chunk)))))


def _merge_fan_in(state_bytes: int) -> int:
    return max(MAX_MERGE_BYTES // state_bytes, 2)


def _merge_partial_batches(
    batches: Iterable[pa.RecordBatch], kind: np.dtype
) -> PartialAggregate | None:
    partials = (
        PartialAggregate(np.array(totals), np.frombuffer(mean.as_buffer(), kind))
        for batch in batches
        for totals, mean in zip(batch["totals"].to_pylist(), batch["mean"])
    )
    return _merge_partials(partials, kind)


def _merge_partials(
    partials: Iterable[PartialAggregate], kind: np.dtype
) -> PartialAggregate | None:
    totals = weighted_sum = 0
    for partial_totals, mean in partials:
        totals += partial_totals
        weighted_sum += partial_totals[0] * mean.astype(np.float64)
    return (
        PartialAggregate(totals, (weighted_sum / totals[0]).astype(kind))
        if np.any(totals)
        else None
    )


def _partial_to_record_batch(
    partial: PartialAggregate, kind: np.dtype
) -> pa.RecordBatch:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    totals = np.asarray(partial.totals, np.float64)
    mean = partial.mean.astype(kind).tobytes()
    return pa.record_batch({"part": partition_id, "totals": [totals], "mean": [mean]})
