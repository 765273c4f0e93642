"""Expressions over an array of logits, one unnormalised score per class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    try_divide,
)


def argmax_class(logits: Column) -> Column:
    """Return the 0-based index of the largest logit, breaking ties by lowest index."""
    return array_position(logits, array_max(logits)) - 1


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the softmax cross-entropy loss in nats, using log-sum-exp to avoid overflow."""
    max_logit = array_max(logits)
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return max_logit - get(logits, label.cast("int")) + log(sum_exp)


def accuracy_aggregates() -> list[Column]:
    """Return aggregates for total count, correct count and accuracy (null for empty input)."""
    n_correct = count_if(col("prediction") == col("label"))
    return [
        count("*").alias("n_trajectories"),
        n_correct.alias("n_correct"),
        try_divide(100.0 * n_correct, count("*")).alias("accuracy_percent"),
    ]
