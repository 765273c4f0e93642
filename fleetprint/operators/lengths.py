"""Trajectory length statistics and the sequence length cap derived from them.

Exact percentiles use little memory here at any scale: Spark keeps one counter per distinct length,
and N points cannot form more than sqrt(2N) distinct lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
)

from fleetprint.operators.blocks import RangeBlocks
from fleetprint.storage import materialize

CAP_PERCENTILE = 95


def length_percentile(length: Column | str, percent: int = CAP_PERCENTILE) -> Column:
    """Return an aggregate for an exact, linearly interpolated percentile of ``length``."""
    return F.percentile(length, percent / 100)


def cap_from_percentile(percentile: Column) -> Column:
    """Floor a :func:`length_percentile` result to get the length cap.

    The exact value is a multiple of 0.01. Rounding to two decimals first prevents a floating-point
    result such as 131.99999999999997 from producing a cap of 131.
    """
    return floor(F.round(percentile, 2))


def fit_cap(trajectories: DataFrame, length_col: str = "length") -> int:
    """Compute the length cap from a table with one row per trajectory, or 0 if it is empty."""
    return (
        trajectories.agg(cap_from_percentile(length_percentile(length_col))).first()[0]
        or 0
    )


def summarize_lengths(trajectories: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, quartiles and max of ``length``."""
    return trajectories.agg(
        count("*").alias("n_trajectories"),
        avg("length").alias("mean_length"),
        stddev_samp("length").alias("std_length"),
        F.min("length").alias("min_length"),
        *(
            length_percentile("length", percent).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ),
        F.max("length").alias("max_length"),
    )


def get_length_distribution(trajectories: DataFrame) -> DataFrame:
    """Return the trajectory count and cumulative share for each length."""
    counts = materialize(
        trajectories.groupBy("length").agg(count("*").alias("n_trajectories"))
    )
    blocks = RangeBlocks(counts, ["length"])
    cumulative_share = (
        blocks.running_sum("n_trajectories")
        / counts.agg(F.sum("n_trajectories")).scalar()
    )
    return blocks.rows.select(
        "length", "n_trajectories", cumulative_share.alias("cumulative_share")
    )


def summarize_truncation(trajectories: DataFrame) -> DataFrame:
    """Return one row with the fitted cap and counts of truncated trajectories and retained points."""
    cap = fit_cap(trajectories)
    return trajectories.agg(
        F.round(length_percentile("length"), 2).alias(f"p{CAP_PERCENTILE}"),
        cap_from_percentile(length_percentile("length")).alias("cap"),
        count("*").alias("n_trajectories"),
        expr(f"count_if(length > {cap}) AS n_truncated"),
        expr("nvl(sum(length), 0) AS n_points"),
        expr(f"nvl(sum(least(length, {cap})), 0) AS n_points_kept"),
    )


def summarize_lengths_by_plate(trajectories: DataFrame) -> DataFrame:
    """Return per-plate length statistics and truncation counts under the globally fitted cap."""
    cap = fit_cap(trajectories)
    return trajectories.groupBy("plate").agg(
        count("*").alias("n_trajectories"),
        avg("length").alias("mean_length"),
        length_percentile("length", 50).alias("median_length"),
        F.max("length").alias("max_length"),
        expr(f"count_if(length > {cap}) AS n_truncated"),
        expr(f"sum(greatest(length - {cap}, 0)) AS n_points_lost"),
    )


def approximate_quantiles(
    trajectories: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Return one row per percentile, with an observed length within a rank error of 0.0001."""
    quantiles = percentile_approx(
        "length", [percent / 100 for percent in percents], 10_000
    )
    length_by_percent = map_from_arrays(lit(list(percents)), "lengths")
    return trajectories.agg(
        quantiles.alias("lengths"), count("*").alias("n_trajectories")
    ).select(explode(length_by_percent).alias("percent", "length"), "n_trajectories")
