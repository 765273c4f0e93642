"""Skew-resistant numbering and aggregation of runs of consecutive rows in a total order.

A run that crosses a block boundary is split into several *segments*. Each segment is aggregated
within its block and the partial aggregates are then merged, so even a run that covers most of the
table is distributed across many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from fleetprint.operators.blocks import BLOCK_COL, RangeBlocks
from fleetprint.storage import materialize, materialize_parquet

# Segment index: 0 continues a run from the previous block; k is the k-th run to start in the block.
_PIECE = "_piece"
_POSITION = "_position"
_IS_BLOCK_END = "_ends_block"


class RunAggregate(NamedTuple):
    """A two-phase SQL aggregate over a run: a per-segment partial and a merge template."""

    partial: str
    merge: str

    @staticmethod
    def size() -> RunAggregate:
        return RunAggregate("count(*)", "sum({})")

    @staticmethod
    def sum(expr: str) -> RunAggregate:
        return RunAggregate(f"sum({expr})", "sum({})")

    @staticmethod
    def min(expr: str) -> RunAggregate:
        return RunAggregate(f"min({expr})", "min({})")

    @staticmethod
    def max(expr: str) -> RunAggregate:
        return RunAggregate(f"max({expr})", "max({})")

    @staticmethod
    def first(expr: str) -> RunAggregate:
        return RunAggregate(
            f"min_by({expr}, {_POSITION})", f"min_by({{}}, {BLOCK_COL})"
        )

    @staticmethod
    def last(expr: str) -> RunAggregate:
        return RunAggregate(
            f"max_by({expr}, {_POSITION})", f"max_by({{}}, {BLOCK_COL})"
        )


class Runs:
    """Runs of ordered rows, with consecutive IDs starting at 1.

    Args:
        blocks: The range blocks that define the sort order.
        df: ``blocks.rows``, optionally with extra columns but with the same rows.
        start_condition: A SQL predicate matching the first row of every run, including the first.
        id_column: The name of the run ID column.
    """

    def __init__(
        self, blocks: RangeBlocks, df: DataFrame, start_condition: str, id_column: str
    ):
        self._blocks = blocks
        self._id_column = id_column
        self._rows = df.selectExpr(
            "*",
            f"count_if({start_condition}) OVER {blocks.so_far} AS {_PIECE}",
            f"row_number() OVER {blocks.in_order} AS {_POSITION}",
            f"lead(false, 1, true) OVER {blocks.in_order} AS {_IS_BLOCK_END}",
        )

    def summarize(
        self,
        aggregates: Mapping[str, RunAggregate],
        by: Sequence[str] = (),
        having: Column | None = None,
    ) -> DataFrame:
        """Return the run ID and ``aggregates`` for each run, optionally also grouped by ``by``.

        ``having`` filters runs on their aggregates. Runs contained in a single block are filtered
        before anything is materialized or shuffled.
        """
        segments = self._rows.groupBy(BLOCK_COL, _PIECE, *by).agg(
            F.expr(f"max({_IS_BLOCK_END}) AS {_IS_BLOCK_END}"),
            *(
                F.expr(f"{partial} AS {name}")
                for name, (partial, _) in aggregates.items()
            ),
        )
        if having is not None:
            segments = segments.where(
                having | F.expr(f"{_PIECE} = 0 OR {_IS_BLOCK_END}")
            )
        segments = materialize(segments)

        last_segments = (
            segments.where(_IS_BLOCK_END).select(BLOCK_COL, _PIECE).collect()
        )
        segments_with_ids = segments.withColumn(
            self._id_column, self._run_id(last_segments)
        )
        runs = segments_with_ids.groupBy(self._id_column, *by).agg(
            *(
                F.expr(f"{merge.format(name)} AS {name}")
                for name, (_, merge) in aggregates.items()
            )
        )
        return runs if having is None else runs.where(having)

    def annotate(self, columns: Sequence[str], **sums: str) -> DataFrame:
        """Return ``columns`` for every row, with its run ID and 0-based ``step`` within the run.

        Each row also gets ``run_length`` and, for every name in ``sums``, the sum of the given
        column over the whole run. The rows are materialized as Parquet, so later reads skip the
        sort and benefit from column pruning.
        """
        segment_window = f"(PARTITION BY {BLOCK_COL}, {_PIECE})"
        total_cols = ["run_length", *sums]
        df = materialize_parquet(
            self._rows.selectExpr(
                *columns,
                BLOCK_COL,
                _PIECE,
                _IS_BLOCK_END,
                f"{_POSITION} - min({_POSITION}) OVER {segment_window} AS step",
                f"count(*) OVER {segment_window} AS run_length",
                *(
                    f"sum({column}) OVER {segment_window} AS {name}"
                    for name, column in sums.items()
                ),
            )
        )

        # Only the first and last segments of a block can belong to a run that spans blocks.
        boundary_segments = df.where(
            f"{_IS_BLOCK_END} OR ({_PIECE} = 0 AND step = run_length - 1)"
        )
        boundary_segments = sorted(
            boundary_segments.select(
                BLOCK_COL, _PIECE, _IS_BLOCK_END, *total_cols
            ).collect()
        )
        totals_type = pa.struct(to_arrow_schema(df.select(*total_cols).schema))
        annotated = df.withColumns(
            {
                "_across": self._across_blocks(boundary_segments, totals_type),
                self._id_column: self._run_id(
                    [row for row in boundary_segments if row[_IS_BLOCK_END]]
                ),
            }
        )
        run_totals_sql = f"CASE {_PIECE} WHEN 0L THEN _across.head WHEN _across.last THEN _across.tail END"
        return annotated.selectExpr(
            *columns,
            self._id_column,
            f"int(step + if({_PIECE} = 0, _across.steps_before, 0L)) AS step",
            *(
                f"coalesce(({run_totals_sql}).{name}, {name}) AS {name}"
                for name in total_cols
            ),
        )

    def _run_id(self, last_segments: list[Row]) -> Column:
        """Return a segment's run ID. A block's last segment index counts the runs starting in it."""
        run_offset = self._blocks.sum_before(
            {row[BLOCK_COL]: row[_PIECE] for row in last_segments}
        )
        return run_offset + col(_PIECE)

    def _across_blocks(
        self, boundary_segments: list[Row], totals_type: pa.StructType
    ) -> Column:
        """Build a per-block struct describing its boundary runs from sorted ``boundary_segments``.

        ``head`` and ``tail`` hold the totals of those runs, ``steps_before`` is the head run's row
        count in earlier blocks, and ``last`` is the index of the segment where the tail run starts.
        """
        steps_before = [0] * self._blocks.count
        tail_segment = [None] * self._blocks.count
        head_totals = [{}] * self._blocks.count
        tail_totals = [{}] * self._blocks.count
        # All segments of a run share one counter, which holds the run's totals after the loop.
        run_totals = Counter()
        for segment in boundary_segments:
            block = segment[BLOCK_COL]
            if segment[_PIECE] == 0:
                steps_before[block], head_totals[block] = (
                    run_totals["run_length"],
                    run_totals,
                )
            else:
                run_totals = Counter()
                tail_segment[block], tail_totals[block] = segment[_PIECE], run_totals
            run_totals.update({name: segment[name] for name in totals_type.names})

        fields = {
            "steps_before": pa.array(steps_before, pa.int64()),
            "last": pa.array(tail_segment, pa.int64()),
            "head": pa.array(head_totals, totals_type),
            "tail": pa.array(tail_totals, totals_type),
        }
        return self._blocks.per_block(pa.record_batch(fields).to_struct_array())
