import inspect
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetprint.learning import shards
from fleetprint.learning.shards import PartialAggregate
from fleetprint.operators.labels import features_with_trajectory_plate, filter_labelled
from fleetprint.operators.trajectories import Boundary
from fleetprint.plans import features_sql
from fleetprint.sources.tables import read_labels, read_points
from tests.support import (
    run_sql,
)


def load_labelled_features(spark, data_dir):
    features_df = features_with_trajectory_plate(
        read_points(spark, data_dir), Boundary.PLATE_DAY
    )
    return filter_labelled(features_df, read_labels(spark, data_dir))


def margin_over_majority(y_true, y_pred):
    return (y_true == y_pred).mean() - y_true.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return load_labelled_features(spark, odd_dir)


@pytest.fixture(scope="module")
def fleet_labels(fleet_dir):
    return run_sql(fleet_dir, features_sql.EVALUATION_BATCHES).select(
        ["trajectory_id", "label"]
    )


def test_tree_aggregation_preserves_mean(spark, monkeypatch):
    def compute_mean_id(shard, batches, state):
        ids = np.concatenate([batch["trajectory_id"] for batch in batches])
        return PartialAggregate([len(ids), 1], state * ids.mean())

    monkeypatch.setattr(shards, "MAX_MERGE_BYTES", 0)
    df = spark.range(1, 10).toDF("trajectory_id")
    sharded_df = shards.partition_into_shards(df, 13, col("trajectory_id") % 7)
    totals, mean = shards.aggregate_shards(
        sharded_df, 13, compute_mean_id, np.array([1.0, 2])
    )
    np.testing.assert_allclose([*totals, *mean], [9, 7, 5, 10])
