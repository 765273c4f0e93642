"""Exact quantiles for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from fleetprint.operators.blocks import BLOCK_COL, RangeBlocks
from fleetprint.storage import broadcast_if_small


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return the linearly interpolated ``quantile`` of ``value_col`` per group and ``fraction``.

    Spark's built-in ``percentile`` collects all distinct values of a group in one task. This
    function counts rows per range block and sorts only the blocks that contain a target rank.
    ``df`` is scanned several times and must have no nulls in ``keys`` or ``value_col``.
    """
    block_rows = RangeBlocks(df, [*keys, value_col]).numbered
    contains_rank = "rows_before <= ceil(rank) AND rows_before + size > floor(rank)"

    group_window = Window.partitionBy(*keys)
    target_blocks = (
        block_rows.groupBy(*keys, BLOCK_COL)
        .agg(count("*").alias("size"))
        .withColumn("last_rank", F.sum("size").over(group_window) - 1)
        .withColumn(
            "rows_before",
            F.sum("size").over(group_window.orderBy(BLOCK_COL)) - col("size"),
        )
        .withColumn("fraction", explode(lit(list(fractions))))
        .withColumn("rank", col("fraction") * col("last_rank"))
        .filter(contains_rank)
        .selectExpr(*keys, BLOCK_COL, "fraction", "rank", "rows_before AS block_start")
    )

    block_window = Window.partitionBy(*keys, BLOCK_COL, "fraction").orderBy(value_col)
    interpolation_sql = f"min({value_col}) + (max({value_col}) - min({value_col})) * (rank - floor(rank))"
    return (
        block_rows.join(broadcast_if_small(target_blocks), [*keys, BLOCK_COL])
        .groupBy(*keys, BLOCK_COL, "fraction", "rank", "block_start", value_col)
        .agg(count("*").alias("size"))
        .withColumn(
            "rows_before", expr("block_start - size") + F.sum("size").over(block_window)
        )
        .filter(contains_rank)
        .groupBy(*keys, "fraction", "rank")
        .agg(expr(f"{interpolation_sql} AS quantile"))
        .drop("rank")
    )
