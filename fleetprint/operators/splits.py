"""Seeded random splits of an exact size, independent of row order and partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, shiftright, when, xxhash64

from fleetprint.storage import broadcast_if_small

SEED = 42
HELD_OUT_SHARE = Fraction(1, 5)

_BITS_PER_PASS = 12
_MAX_CANDIDATES = 100_000
_JOIN_BUCKET_SIZE = 100_000


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a seeded pseudo-random bigint. Collision-free for a single bigint key."""
    return xxhash64(lit(seed), *keys)


@dataclass(frozen=True)
class HoldOut:
    """A random subset of bigint keys: those whose seeded hash is at most ``threshold``.

    Membership depends only on the key, so any table with that key can be split without a join,
    and all rows with the same key end up in the same split.
    """

    key: str
    seed: int
    threshold: int | None
    n_keys: int
    n_held_out: int

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        key: str,
        fraction: Fraction = HELD_OUT_SHARE,
        seed: int = SEED,
    ) -> HoldOut:
        """Hold out exactly ``ceil(fraction * n)`` of the n keys in ``df``, which must be unique.

        The threshold is found by radix selection, avoiding a global sort. Each pass buckets the
        hashes by their next few bits and keeps the bucket containing the threshold, until that
        bucket is small enough to collect.
        """
        hashes = df.select(seeded_hash(seed, key).alias("hash"))
        shift = 64 - _BITS_PER_PASS
        bucket_counts = _count_buckets(hashes, shift)
        n_keys = sum(size for _, size in bucket_counts)
        n_held_out = rank = math.ceil(fraction * n_keys)
        if not n_held_out:
            return cls(key, seed, None, n_keys, 0)

        while True:
            for bucket, size in bucket_counts:
                if rank <= size:
                    break
                rank -= size
            hashes = hashes.filter(shiftright("hash", shift) == bucket)
            if shift == 0:
                return cls(key, seed, bucket, n_keys, n_held_out)
            if size <= _MAX_CANDIDATES:
                return cls(
                    key, seed, sorted(hashes.collect())[rank - 1][0], n_keys, n_held_out
                )
            shift = max(shift - _BITS_PER_PASS, 0)
            bucket_counts = _count_buckets(hashes, shift)

    def contains(self) -> Column:
        """Return a predicate that matches rows whose key is held out."""
        if self.threshold is None:
            return lit(False)
        return seeded_hash(self.seed, self.key) <= self.threshold

    def split(self, held_out_name: str = "test") -> Column:
        """Return each row's split name: ``held_out_name`` or ``train``."""
        return when(self.contains(), held_out_name).otherwise("train")


def select_trajectories(points: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Keep the points that belong to ``trajectories``, to apply a precomputed split."""
    return points.join(trajectories, "trajectory_id", "left_semi").select(
        *points.columns
    )


def select_first_points(points: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Return the first ``n_points`` points for each row of ``trajectories``, with its other columns.

    The join key includes a step bucket, so very long trajectories do not cause skew.
    """
    step_buckets = explode(
        expr(f"sequence(0, (n_points - 1) DIV {_JOIN_BUCKET_SIZE})")
    ).alias("_stretch")
    trajectories = broadcast_if_small(
        trajectories.select("*", step_buckets).withColumnRenamed("n_points", "_end")
    )
    return (
        points.withColumn("_stretch", expr(f"step DIV {_JOIN_BUCKET_SIZE}"))
        .join(trajectories, ["trajectory_id", "_stretch"])
        .filter("step < _end")
        .drop("_stretch", "_end")
    )


def _count_buckets(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashes.groupBy(shiftright("hash", shift)).count().collect())
