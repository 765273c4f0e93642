"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql.functions import expr, xxhash64

from fleetprint import storage
from fleetprint.operators import blocks
from fleetprint.operators.labels import with_labels
from fleetprint.plans import points, reports, scoring, traces, trajectories
from tests.support import executed_plans, get_query_plan, session_settings


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "job",
    [
        trajectories.step_motion,
        trajectories.step_motion_status_only,
        points.implausible_steps,
        traces.trace_features,
        traces.first_trajectory,
    ],
)
def test_plan_has_one_shuffle_and_no_joins_or_python_udfs(spark, odd_dir, job):
    plan = get_query_plan(job(spark, odd_dir))
    assert len(find_shuffles(plan)) == 1
    assert not re.search("SinglePartition|Join|Cartesian|Python|Arrow|Pandas", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        cyclic_time_plan = get_query_plan(points.cyclic_time(spark, odd_dir))
        gaps_plan = get_query_plan(points.reporting_gaps(spark, odd_dir))
    assert "ReadSchema: struct<point_id:bigint,fix_time:string>" in cyclic_time_plan
    assert not find_shuffles(cyclic_time_plan)
    assert "Not(EqualTo(latitude,0.0))" in gaps_plan
    assert "file_day" not in gaps_plan


def test_label_join_splits_skewed_partitions_without_broadcast(spark):
    plate = expr("if(id % 2 = 0, 0, id % 1000) AS plate")
    skewed_df = spark.range(400_000).select(xxhash64("id"), plate)
    labels_df = spark.range(1000).selectExpr("id AS plate", "id % 5 AS label")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        labelled_df = with_labels(skewed_df, labels_df)
        assert labelled_df.toArrow().num_rows == 400_000
        assert "skew=true" in get_query_plan(labelled_df)


@pytest.mark.parametrize(
    "job",
    [
        scoring.evaluate_saved_model,
        scoring.evaluate_trace_classification,
        reports.class_hour_profile,
    ],
)
def test_fixes_are_not_hash_partitioned_by_plate_alone(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, executed_plans(spark) as plans:
        job(spark, odd_dir).collect()
    plate_shuffle_pattern = (
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(plate#\w+, \d+\)"
    )
    shuffled_columns = re.findall(plate_shuffle_pattern, "\n".join(plans))
    assert shuffled_columns
    assert not re.search(r"\b(step|speed|latitude)#", " ".join(shuffled_columns))


def test_plan_size_is_bounded_as_block_count_grows(spark, monkeypatch):
    def get_plan_size(n_blocks):
        monkeypatch.setattr(blocks, "block_count", lambda n_rows, n_cores: n_blocks)
        range_blocks = blocks.RangeBlocks(spark.range(100_000), ["id"])
        assert range_blocks.count == n_blocks
        return len(
            get_query_plan(
                range_blocks.rows.select(
                    range_blocks.previous("id"), range_blocks.running_sum("1")
                )
            )
        )

    assert get_plan_size(30_000) < 4 * get_plan_size(30)


def test_running_max_plan_size_is_bounded_as_block_count_grows(spark, monkeypatch):
    def get_max_plan_line_length(n_blocks):
        monkeypatch.setattr(blocks, "block_count", lambda n_rows, n_cores: n_blocks)
        df = spark.range(1000).selectExpr("id DIV 100 AS key", "id")
        range_blocks = blocks.RangeBlocks(df, ["key", "id"])
        with executed_plans(spark) as plans:
            range_blocks.running_max("id")
        return max(len(line) for plan in plans for line in plan.splitlines())

    assert get_max_plan_line_length(64) < 2 * get_max_plan_line_length(4)
