"""Tests for how evaluation filters and partitions sequences before scoring."""

import pytest

from fleetprint import storage
from fleetprint.learning.model import TrajectoryModel
from fleetprint.operators import sequences
from fleetprint.plans import scoring
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture
def scored(monkeypatch):
    """Capture the sequence DataFrames passed to `TrajectoryModel.score` during a test."""
    captured_dfs = []
    original_score = TrajectoryModel.score

    def capture_and_score(model, df):
        captured_dfs.append(df)
        return original_score(model, df)

    monkeypatch.setattr(TrajectoryModel, "score", capture_and_score)
    return captured_dfs


def test_scoring_skips_unlabelled_trajectories_when_labels_are_broadcast(
    spark, odd_dir, scored, monkeypatch
):
    predictions = collect_sorted_rows(scoring.evaluate_saved_model(spark, odd_dir))
    assert scored[0].count() == len(predictions)

    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(scoring.evaluate_saved_model(spark, odd_dir)) == predictions
    )
    assert scored[1].count() > len(predictions)


def test_single_shuffle_balances_tasks_across_cores(
    spark, odd_dir, scored, monkeypatch
):
    monkeypatch.setattr(sequences, "STEPS_PER_TASK", 20)
    scoring.evaluate_saved_model(spark, odd_dir)
    assert get_query_plan(scored[0]).count("Exchange hashpartitioning") == 1
    tasks_per_core, remainder = divmod(
        scored[0].rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    assert tasks_per_core > 1
    assert remainder == 0
