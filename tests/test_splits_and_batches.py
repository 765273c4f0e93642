import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetprint.operators import sequences, splits
from fleetprint.operators.scaling import FEATURES
from fleetprint.operators.splits import HoldOut, select_trajectories
from fleetprint.plans import (
    features,
    features_sql,
    points,
    points_sql,
    trajectories_sql,
)
from tests.support import (
    assert_same_table,
    executed_plans,
    collect_sorted_rows,
    run_sql,
)


def held_out(df, **options):
    return {
        key
        for (key,) in df.where(HoldOut.draw(df, "id", **options).contains()).collect()
    }


@pytest.mark.parametrize("n", [0, 1, 5, 6, 1234])
def test_holdout_size_is_one_fifth_rounded_up(spark, n):
    assert len(held_out(spark.range(n))) == math.ceil(n / 5)


def test_split_is_uniform_and_depends_only_on_seed(spark):
    holdout_ids = held_out(spark.range(5000))
    assert holdout_ids == held_out(spark.range(4999, -1, -1, numPartitions=3))
    assert holdout_ids != held_out(spark.range(5000), seed=1)
    for get_bucket in (lambda key: key // 1000, lambda key: key % 5):
        assert all(
            160 < size < 240 for size in Counter(map(get_bucket, holdout_ids)).values()
        )


@pytest.mark.parametrize("max_candidates", [0, 2])
def test_multi_pass_search_finds_same_holdout_threshold(
    spark, monkeypatch, max_candidates
):
    expected = HoldOut.draw(spark.range(50_000), "id")
    monkeypatch.setattr(splits, "_MAX_CANDIDATES", max_candidates)
    assert HoldOut.draw(spark.range(50_000), "id") == expected


def test_split_points_includes_all_valid_fixes(spark, odd_dir):
    result_df = points.split_points(spark, odd_dir)
    valid_points = run_sql(odd_dir, points_sql.CLEAN_POINTS).select(
        ["point_id", "plate"]
    )
    assert_same_table(result_df.drop("split"), valid_points)
    n_held_out = math.ceil(len(valid_points) / 5)
    split_sizes = collect_sorted_rows(result_df.groupBy("split").count())
    assert split_sizes == [
        ("train", len(valid_points) - n_held_out),
        ("validation", n_held_out),
    ]


def test_split_trajectories_assigns_each_trajectory_to_one_split(
    spark, odd_dir, tmp_path
):
    result_df = features.split_trajectories(spark, odd_dir, tmp_path)
    segments = run_sql(odd_dir, trajectories_sql.SEGMENT_BY_STATUS)
    assert_same_table(result_df.drop("split"), segments.drop_columns("step"))
    train_ids, test_ids = (
        set(pq.read_table(tmp_path / split)["trajectory_id"].to_pylist())
        for split in ("train", "test")
    )
    assert not train_ids & test_ids
    assert len(test_ids) == math.ceil(len(train_ids | test_ids) / 5)

    test_points_df = result_df.where("split = 'test'")
    test_ids_df = test_points_df.select("trajectory_id")
    assert_same_table(
        select_trajectories(result_df, test_ids_df), test_points_df.toArrow()
    )


@pytest.fixture(scope="module")
def matrices(odd_dir):
    """Map each labelled trajectory ID to its label and feature matrix from the reference SQL."""
    steps_pdf = run_sql(odd_dir, features_sql.TRAINING_SEQUENCES).to_pandas().dropna()
    groups = steps_pdf.sort_values("step").groupby("trajectory_id")
    return {
        key: (group.label.iloc[0], group[list(FEATURES)].to_numpy())
        for key, group in groups
    }


@pytest.mark.parametrize(
    "job", [features.evaluation_batches, features.training_batches]
)
def test_saved_batches_contain_padded_sequences(
    spark, odd_dir, tmp_path, matrices, job
):
    job(spark, odd_dir, tmp_path)
    batches = pq.read_table(tmp_path / "batches").to_pylist()
    assert {key for batch in batches for key in batch["trajectory_ids"]} == set(
        matrices
    )
    for batch in batches:
        padded = np.array(batch["sequences"])
        assert padded.shape[1:] == (max(batch["lengths"]), len(FEATURES))
        for slot, key in enumerate(batch["trajectory_ids"]):
            label, matrix = matrices[key]
            assert (batch["targets"][slot], batch["lengths"][slot]) == (
                label,
                len(matrix),
            )
            np.testing.assert_allclose(padded[slot, : len(matrix)], matrix, atol=1e-6)
            assert not padded[slot, len(matrix) :].any()


def test_each_epoch_reshuffles_all_sequences(spark, odd_dir, matrices):
    result_pdf = features.training_batches(spark, odd_dir).toPandas()
    epoch_orders = set()
    for _, epoch_pdf in result_pdf.sort_values(["batch_id", "slot"]).groupby("epoch"):
        assert list(epoch_pdf.batch_id * 32 + epoch_pdf.slot) == list(
            range(len(matrices))
        )
        assert set(epoch_pdf.trajectory_id) == set(matrices)
        assert epoch_pdf.padded_length.equals(
            epoch_pdf.groupby("batch_id").length.transform("max")
        )
        epoch_orders.add(tuple(epoch_pdf.trajectory_id))
    assert set(result_pdf.epoch) == {1, 2, 3}
    assert len(epoch_orders - {tuple(sorted(matrices))}) == 3


def test_shuffled_batches_are_independent_of_row_order_and_partitioning(spark):
    def collect_batches(ids_df):
        return collect_sorted_rows(
            sequences.shuffle_batches(ids_df.toDF("trajectory_id"), epochs=2)
        )

    assert collect_batches(spark.range(100)) == collect_batches(
        spark.range(99, -1, -1, numPartitions=3)
    )


@pytest.mark.parametrize(
    "job", [points.split_points, features.split_trajectories, features.training_batches]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job", [features.evaluation_batches, features.training_batches]
)
def test_sequences_are_repartitioned_only_by_batch(spark, odd_dir, job):
    with executed_plans(spark) as plans:
        job(spark, odd_dir)
    exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)"
    shuffles = re.findall(exchange_pattern, "\n".join(plans))
    partitionings = [
        partitioning for columns, partitioning in shuffles if "sequence#" in columns
    ]
    assert partitionings
    assert all("batch_id#" in partitioning for partitioning in partitionings)
