"""Compare the block, run and quantile operators with in-memory reference implementations."""

from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from fleetprint.operators import blocks as blocks_module
from fleetprint.operators.blocks import BLOCK_COL, RangeBlocks
from fleetprint.operators.quantiles import exact_quantiles
from fleetprint.operators.runs import RunAggregate, Runs
from fleetprint.sources.tables import create_local_df
from tests.support import collect_sorted_rows

pairs = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-9, 9)), min_size=2, max_size=40
)


def table(spark, values):
    rows = [(index, *pair) for index, pair in enumerate(values)]
    return create_local_df(spark, rows[::-1], "id bigint, key bigint, value bigint")


@given(pairs)
@example([])
@example([(1, 1)])
def test_window_functions_span_block_boundaries(spark, values):
    blocks = RangeBlocks(table(spark, values), ["key", "id"], ["value"])
    actual_df = blocks.rows.select(
        "key", "id", blocks.previous("value"), blocks.running_max("value")
    )

    sorted_rows = sorted(
        (key, index, value) for index, (key, value) in enumerate(values)
    )
    lagged = [None] + [value for *_, value in sorted_rows]
    groups = groupby(sorted_rows, lambda row: row[0])
    running_maxima = [
        x for _, rows in groups for x in accumulate((row[2] for row in rows), max)
    ]
    assert collect_sorted_rows(actual_df) == [
        (*row[:2], *rest) for row, *rest in zip(sorted_rows, lagged, running_maxima)
    ]
    indexed_rows = collect_sorted_rows(blocks.with_row_index("place"), "place", "id")
    assert indexed_rows == [
        (row_index, row[1]) for row_index, row in enumerate(sorted_rows)
    ]


@given(pairs)
@example([])
@example([(1, 1)] * 30)
@example([(0, 1), (1, 2)] * 15)
def test_runs_span_block_boundaries(spark, values):
    blocks = RangeBlocks(table(spark, values), ["id"], ["key"])
    df = blocks.rows.withColumn("before", blocks.previous("key"))
    runs = Runs(blocks, df, "NOT key <=> before", "run")
    aggregates = {
        "size": RunAggregate.size(),
        "total": RunAggregate.sum("value"),
        "head": RunAggregate.first("value"),
        "tail": RunAggregate.last("value"),
    }

    groups = [
        [value for _, value in run] for _, run in groupby(values, lambda pair: pair[0])
    ]
    summaries = [
        (k, len(run), sum(run), run[0], run[-1]) for k, run in enumerate(groups, 1)
    ]
    assert collect_sorted_rows(runs.summarize(aggregates)) == summaries
    long_runs_df = runs.summarize(aggregates, having=col("size") > 2)
    assert collect_sorted_rows(long_runs_df) == [run for run in summaries if run[1] > 2]
    steps = [
        (k, step, size, total)
        for k, size, total, *_ in summaries
        for step in range(size)
    ]
    annotated_df = runs.annotate(["id"], total="value")
    assert collect_sorted_rows(annotated_df) == [
        (index, *step) for index, step in enumerate(steps)
    ]


@given(pairs)
@example([(0, 4)] * 30 + [(0, 5)] * 30)
def test_quantiles_are_exact(spark, values):
    actual = collect_sorted_rows(
        exact_quantiles(table(spark, values), ["key"], "value", [0.25, 0.5, 1.0])
    )
    assert actual == [
        (
            key,
            fraction,
            np.quantile([value for k, value in values if k == key], fraction),
        )
        for key in sorted({key for key, _ in values})
        for fraction in (0.25, 0.5, 1.0)
    ]


def test_blocks_are_balanced_under_key_skew(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "block_count", lambda n_rows, n_cores: 35)
    skewed_df = spark.range(100_000).withColumn(
        "key", expr("if(id % 3 > 0, 50, id % 100)")
    )
    blocks = RangeBlocks(skewed_df, ["key", "id"])
    block_sizes = collect_sorted_rows(
        blocks.rows.groupBy(spark_partition_id(), BLOCK_COL).count()
    )
    assert [row[:2] for row in block_sizes] == [(block, block) for block in range(35)]
    assert max(row[2] for row in block_sizes) < 4_000


@pytest.mark.parametrize(
    ("n_rows", "n_cores", "count"),
    [
        (0, 8, 8),
        (10**7, 8, 16),
        (10**11, 4000, 20_000),
        (10**14, 4000, blocks_module.MAX_BLOCKS),
    ],
)
def test_block_count_scales_with_row_count_up_to_limit(n_rows, n_cores, count):
    assert blocks_module.block_count(n_rows, n_cores) == count


def test_string_keys_support_special_characters(spark):
    keys = sorted(
        ["it's", "back\\slash", '"quoted"', "${spark.app.name}", "ü", "", "new\nline"]
    )
    df = create_local_df(
        spark, [(key, k) for key in keys for k in range(2)], "key string, k int"
    )
    for index in range(len(keys)):
        blocks = RangeBlocks(df.filter(col("key") >= keys[index]), ["key", "k"])
        actual = collect_sorted_rows(
            blocks.rows.select("key", "k", blocks.previous("key"))
        )
        assert [row[2] for row in actual] == [None] + [row[0] for row in actual[:-1]]
