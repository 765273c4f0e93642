"""Classifier evaluation metrics, computed from a table with one scored trajectory per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_date,
)

from fleetprint.functions.scores import accuracy_aggregates, cross_entropy
from fleetprint.operators.labels import N_CLASSES
from fleetprint.operators.sequences import BATCH_SIZE, number_batches
from fleetprint.storage import materialize


def with_loss(scored_df: DataFrame) -> DataFrame:
    """Replace the ``logits`` column, if present, with each trajectory's cross-entropy ``loss``."""
    if "logits" not in scored_df.columns:
        return scored_df
    return scored_df.withColumn(
        "loss", cross_entropy(col("logits"), col("label"))
    ).drop("logits")


def confusion(scored_df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Compute the confusion matrix, with each count's share of its label and prediction totals.

    On the diagonal the two shares are recall and precision.
    """
    zero_counts_df = scored_df.sparkSession.range(n_classes**2).selectExpr(
        f"id DIV {n_classes} AS label", f"id % {n_classes} AS prediction", "0 AS n"
    )
    return (
        scored_df.selectExpr("label", "prediction", "1 AS n")
        .unionByName(zero_counts_df)
        .groupBy("label", "prediction")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "label",
            "prediction",
            "n AS n_trajectories",
            "try_divide(n, sum(n) OVER (PARTITION BY label)) AS share_of_label",
            "try_divide(n, sum(n) OVER (PARTITION BY prediction)) AS share_of_prediction",
        )
    )


def accuracy_by_length(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy by status and trajectory length bucket; buckets start at powers of two."""
    length_bucket = expr("shiftleft(1L, length(bin(n_points)) - 1) AS length_from")
    n_trajectories, *accuracy_cols = accuracy_aggregates()
    return scored_df.groupBy("status", length_bucket).agg(
        n_trajectories,
        expr("count_if(n_points > length) AS n_truncated"),
        *accuracy_cols,
    )


def losses_by_batch(scored_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute the mean loss per batch in trajectory order, and the unweighted mean over batches."""
    losses_df = materialize(with_loss(scored_df).select("trajectory_id", "loss"))
    batch_losses_df = materialize(
        number_batches(losses_df, batch_size)
        .groupBy("batch_id")
        .agg(
            count("*").cast("int").alias("n_sequences"), avg("loss").alias("batch_loss")
        )
    )
    return batch_losses_df.withColumn(
        "epoch_loss", batch_losses_df.agg(avg("batch_loss")).scalar()
    )


def compare_models(scored_by_model: dict[str, DataFrame]) -> DataFrame:
    """Compare models on the same trajectories by accuracy, loss and uniquely correct predictions."""
    joined_df = None
    for index, scored_df in enumerate(scored_by_model.values()):
        model_results_df = with_loss(scored_df).selectExpr(
            "trajectory_id",
            f"int(prediction = label) AS right_{index}",
            f"loss AS loss_{index}",
        )
        joined_df = (
            model_results_df
            if joined_df is None
            else joined_df.join(model_results_df, "trajectory_id")
        )

    n_correct_models_sql = " + ".join(
        f"right_{index}" for index in range(len(scored_by_model))
    )
    summaries = [
        struct(
            lit(name).alias("model_name"),
            count("*").alias("n_trajectories"),
            expr(f"count_if(right_{index} = 1) AS n_correct"),
            expr(
                f"count_if(right_{index} = 1 AND {n_correct_models_sql} = 1) AS n_only_correct"
            ),
            expr(f"100d * sum(right_{index}) / count(*) AS accuracy_percent"),
            avg(f"loss_{index}").alias("cross_entropy"),
        )
        for index, name in enumerate(scored_by_model)
    ]
    return joined_df.agg(array(*summaries).alias("models")).select(inline("models"))


def daily_majority_vote(scored_df: DataFrame) -> DataFrame:
    """Return the most frequent prediction per plate and day, breaking ties by lowest class index."""
    votes_df = scored_df.groupBy(
        "plate", to_date("fix_time").alias("fix_date"), "prediction"
    ).count()
    return votes_df.groupBy("plate", "fix_date").agg(
        F.sum("count").alias("n_trajectories"),
        expr("max_by(prediction, struct(count, -prediction)) AS prediction"),
        F.max("count").alias("n_votes"),
    )


def compare_scaling_methods(
    predictions_df: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compare ``stored`` and ``self`` predictions per label by accuracy and uniquely correct count."""
    scaling_methods = "stored", "self"
    counts_df = predictions_df.groupBy("label").agg(
        count("*").alias("n_traces"),
        expr("count_if(stored = label AND self = label) AS n_both"),
        *(
            expr(f"count_if({method} = label) AS {method}")
            for method in scaling_methods
        ),
    )
    classes_df = predictions_df.sparkSession.range(n_classes).toDF("label")
    return (
        classes_df.join(counts_df, "label", "left")
        .fillna(0)
        .unpivot(
            ["label", "n_traces", "n_both"],
            list(scaling_methods),
            "scaling",
            "n_correct",
        )
        .selectExpr(
            "scaling",
            "label",
            "n_traces",
            "n_correct",
            "n_correct - n_both AS n_only_correct",
            "try_divide(100d * n_correct, n_traces) AS accuracy_percent",
        )
    )
