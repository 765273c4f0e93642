"""Build, validate and join the per-plate class labels used to train a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, broadcast, col, count, expr

from fleetprint.functions.clock import encode_cyclic_time, seconds_since_midnight
from fleetprint.operators.blocks import BLOCK_COL, RangeBlocks
from fleetprint.operators.trajectories import Boundary, TrackLog
from fleetprint.storage import broadcast_if_small, fits_broadcast, materialize

N_CLASSES = 5


class LabelStats(NamedTuple):
    """Trajectory count and label range."""

    n_trajectories: int
    lowest_label: int
    highest_label: int

    @staticmethod
    def measure(count_condition: str = "true") -> Column:
        """Return a struct aggregate of these fields, treating a null label as -1.

        ``count_condition`` is a SQL predicate that must match exactly one row per trajectory.
        """
        label_range_sql = "nvl(min(nvl(label, -1)), 0), nvl(max(label), 0)"
        return expr(f"struct(count_if({count_condition}), {label_range_sql})")

    def require_classes(self, n_classes: int) -> None:
        if self.lowest_label < 0 or self.highest_label >= n_classes:
            raise ValueError(
                f"Every trajectory needs a label from 0 to {n_classes - 1}."
            )


def filter_valid_labels(labels: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return the ``plate``, ``label`` rows whose label is in ``[0, n_classes)``."""
    return labels.filter(f"label BETWEEN 0 AND {n_classes - 1}").select(
        "plate", "label"
    )


def with_labels(
    df: DataFrame, labels: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Add each plate's ``label``, or null if it has no valid label.

    ``df`` should be at trajectory or day grain. The label table grows with the fleet, and once it
    is too large to broadcast, joining it to individual fixes would shuffle them all by plate.
    """
    return df.join(filter_valid_labels(labels, n_classes), "plate", "left")


def filter_labelled(
    df: DataFrame, labels: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Keep the rows whose plate has a valid label, and add the ``label`` column."""
    return df.join(filter_valid_labels(labels, n_classes), "plate")


def prefilter_labelled(
    fixes: DataFrame, labels: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Drop fixes that :func:`filter_labelled` would drop later, if no shuffle is required."""
    labelled_plates = filter_valid_labels(labels, n_classes).select("plate")
    if not fits_broadcast(labelled_plates):
        return fixes
    return fixes.join(broadcast(labelled_plates), "plate", "left_semi")


def filter_labelled_fixes(
    log: TrackLog, fixes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Apply :func:`filter_labelled` to ``log`` rows, joining on block and plate to avoid skew."""
    join_keys = [BLOCK_COL, "plate"]
    block_plates = log.blocks.numbered.select(*join_keys).distinct()
    return fixes.join(
        broadcast_if_small(filter_labelled(block_plates, labels)), join_keys
    )


def features_with_trajectory_plate(
    points: DataFrame,
    boundary: Boundary,
    *columns: str,
    tie_break: Sequence[str] = ("point_id",),
) -> DataFrame:
    """Return each fix's unscaled features and ``columns``, with its trajectory's ``plate``.

    A trajectory is attributed to the plate of its first fix.
    """
    log = TrackLog(points, boundary, tie_break)
    if boundary == Boundary.PLATE_DAY:
        return log.features("plate", *columns)
    # Each trajectory has exactly one start row, so summing this expression gives its first plate.
    features = log.features(*columns, first_plate="if(starts_trajectory, plate, 0L)")
    return features.withColumnRenamed("first_plate", "plate")


def plates_as_labels(points: DataFrame) -> DataFrame:
    """Build a label table for a log whose plates are already class indices."""
    return points.select("plate").distinct().withColumn("label", col("plate"))


def build_plate_labels(trajectories: DataFrame) -> DataFrame:
    """Build a label table that assigns each plate a unique 0-based class index.

    Plates are ordered by the circular mean time of day of their ``fix_time``, so that easily
    confused plates share a branch in a class tree.
    """
    cyclic_time = encode_cyclic_time(seconds_since_midnight("fix_time"))
    circular_mean = F.round(
        atan2(F.sum(cyclic_time["sin_time"]), F.sum(cyclic_time["cos_time"])), 3
    )
    plates = materialize(
        trajectories.groupBy("plate").agg(circular_mean.alias("usual_time"))
    )
    return (
        RangeBlocks(plates, ["usual_time", "plate"])
        .with_row_index("label")
        .drop("usual_time")
    )


def get_label_distribution(
    lengths: DataFrame, labels: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Count plates, trajectories and points per class, and for missing and out-of-range labels."""
    label_group_sql = f"""CASE WHEN label IS NULL THEN 'unlabelled'
                     WHEN label BETWEEN 0 AND {n_classes - 1} THEN string(label)
                     ELSE 'out_of_range' END AS label_group"""
    return (
        lengths.groupBy("plate")
        .agg(count("*").alias("n_trajectories"), F.sum("length").alias("n_points"))
        .join(labels, "plate", "left")
        .groupBy(expr(label_group_sql))
        .agg(
            count("*").alias("n_plates"),
            F.sum("n_trajectories").alias("n_trajectories"),
            F.sum("n_points").alias("n_points"),
        )
        .selectExpr(
            "label_group",
            "label_group NOT IN ('unlabelled', 'out_of_range') AS accepted",
            "n_plates",
            "n_trajectories",
            "n_points",
        )
        .withColumn("share", col("n_trajectories") / lengths.agg(count("*")).scalar())
    )
