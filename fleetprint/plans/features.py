"""Jobs that prepare ``gps_points`` for a classifier: features, sequences, splits and batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from fleetprint.operators import drift, sequences
from fleetprint.operators.encoding import Encoding
from fleetprint.operators.labels import filter_labelled, with_labels
from fleetprint.operators.scaling import FEATURES, TRIP_FEATURES, FeatureRanges
from fleetprint.operators.splits import HoldOut
from fleetprint.operators.trajectories import Boundary, TrackLog
from fleetprint.sources.model_store import load_ranges
from fleetprint.sources.output import JobOutput
from fleetprint.sources.tables import read_labels, read_points
from fleetprint.storage import materialize

_BATCH_COLUMNS = (
    "trajectory_id",
    "batch_id",
    "slot",
    "label",
    "length",
    "padded_length",
)


def point_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundary: Boundary = Boundary.PLATE_DAY,
) -> DataFrame:
    """Write the nine features for each usable fix, min-max scaled with the input's own ranges."""
    output = JobOutput(spark, "point_features", output_dir)
    log = TrackLog(read_points(spark, data_dir), boundary)
    written = output.table("features", _build_self_scaled_features(log))
    output.report(rows_read=log.blocks.source_rows, rows_kept=written.count())
    return written


def point_features_status_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled feature table, segmenting trajectories on status changes only."""
    return _build_self_scaled_features(
        TrackLog(read_points(spark, data_dir), Boundary.STATUS_ONLY)
    )


def attach_trajectory_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix's motion features and trajectory aggregates, in metres and seconds."""
    columns = [
        "point_id",
        "trajectory_id",
        "step",
        "distance",
        "speed",
        "n_points",
        *TRIP_FEATURES,
    ]
    return TrackLog(read_points(spark, data_dir)).features("point_id").select(*columns)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of the six features that require scaling."""
    return drift.compute_feature_ranges(TrackLog(read_points(spark, data_dir)))


def scale_with_saved_ranges(
    spark: SparkSession, data_dir: str, model_name: str = "gru_full"
) -> DataFrame:
    """Build the feature table, scaled with a saved model's fitted ranges."""
    ranges = load_ranges(spark, data_dir, model_name)
    features = TrackLog(read_points(spark, data_dir)).features("point_id")
    return ranges.scale(features).select("point_id", "trajectory_id", "step", *FEATURES)


def feature_drift(
    spark: SparkSession, data_dir: str, model_name: str = "gru_full"
) -> DataFrame:
    """Count feature values outside a model's ranges per day, to detect when it needs refitting."""
    ranges = load_ranges(spark, data_dir, model_name)
    return drift.daily_drift(TrackLog(read_points(spark, data_dir)), ranges)


def split_trajectories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fixes to ``train`` and ``test`` tables, holding out 20% of the trajectories."""
    columns = [
        "point_id",
        "plate",
        "longitude",
        "latitude",
        "fix_time",
        "status",
        "zeroed",
    ]
    points = TrackLog(read_points(spark, data_dir)).segments(*columns)
    hold_out = HoldOut.draw(points.filter("step = 0"), "trajectory_id")
    points = points.withColumn("split", hold_out.split())
    output = JobOutput(spark, "split_trajectories", output_dir)
    train = output.table("train", points.filter(~hold_out.contains()))
    test = output.table("test", points.filter(hold_out.contains()))
    return train.unionByName(test).select("point_id", "trajectory_id", "split")


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundary: Boundary = Boundary.PLATE_DAY,
) -> DataFrame:
    """Write each trajectory as a length-capped, labelled sequence and return one row per step.

    The label is looked up by the plate of the trajectory's first fix.
    """
    _, unlabelled = _load_sequences(spark, data_dir, boundary)
    labelled = with_labels(unlabelled, read_labels(spark, data_dir))
    written = JobOutput(spark, "training_sequences", output_dir).table(
        "sequences", labelled
    )
    columns = ["trajectory_id", "step", "plate", "label", "length", *FEATURES]
    return sequences.explode_steps(written).select(*columns)


def training_sequences_status_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write length-capped, labelled sequences, segmenting trajectories on status changes only."""
    return training_sequences(spark, data_dir, output_dir, Boundary.STATUS_ONLY)


def pad_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sequences zero-padded to the length cap and return one row per step with a mask."""
    encoding, sequences_df = _load_sequences(spark, data_dir)
    padded = sequences.pad_sequence(col("sequence"), encoding.length_cap).alias(
        "sequence"
    )
    output = JobOutput(spark, "pad_sequences", output_dir)
    written = output.table(
        "sequences", sequences_df.select("trajectory_id", "length", padded)
    )
    columns = ["trajectory_id", "step", "length", "step < length AS is_real", *FEATURES]
    return sequences.explode_steps(written).selectExpr(*columns)


def evaluation_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled sequences in order as padded batches of 32 and return batch assignments."""
    batches = _build_batches(spark, data_dir, sequences.number_batches, ["batch_id"])
    written = JobOutput(spark, "evaluation_batches", output_dir).table(
        "batches", batches
    )
    return sequences.explode_batches(written).select(*_BATCH_COLUMNS)


def training_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 3
) -> DataFrame:
    """Write labelled sequences as padded batches of 32, reshuffled for each epoch."""
    shuffle = partial(sequences.shuffle_batches, epochs=epochs)
    batches = _build_batches(spark, data_dir, shuffle, ["epoch", "batch_id"])
    written = JobOutput(spark, "training_batches", output_dir).table("batches", batches)
    return sequences.explode_batches(written).select("epoch", *_BATCH_COLUMNS)


def _build_self_scaled_features(log: TrackLog) -> DataFrame:
    features = log.features("point_id", "plate")
    columns = ["point_id", "trajectory_id", "step", "plate", *FEATURES]
    return FeatureRanges.fit(features).scale(features).select(*columns)


def _load_sequences(
    spark: SparkSession, data_dir: str, boundary: Boundary = Boundary.PLATE_DAY
) -> tuple[Encoding, DataFrame]:
    features = TrackLog(read_points(spark, data_dir), boundary).features("plate")
    encoding = Encoding.fit(features)
    sequences_df = encoding.sequences(features, "float")
    return encoding, sequences_df.select("trajectory_id", "plate", "length", "sequence")


def _build_batches(
    spark: SparkSession,
    data_dir: str,
    place: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Collate labelled sequences into the batches assigned by ``place``.

    Labels and batch assignments are computed on one narrow row per trajectory. They are joined in
    the partition where each sequence is built, so sequences are shuffled only for collation.
    """
    features = TrackLog(read_points(spark, data_dir)).features("plate")
    encoding = Encoding.fit(features)
    labelled = filter_labelled(
        features.filter("step = 0"), read_labels(spark, data_dir)
    )
    assignments = materialize(
        place(materialize(labelled.select("trajectory_id", "label", "n_points")))
    )
    n_steps = assignments.agg(
        F.sum(least("n_points", lit(encoding.length_cap)))
    ).first()[0]
    sequences_df = encoding.sequences(
        features.select("trajectory_id", "step", *FEATURES), "float"
    )
    return sequences.collate(
        sequences_df.join(assignments.hint("shuffle_hash"), "trajectory_id"),
        keys,
        n_steps,
    )
