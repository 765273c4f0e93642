"""Skew-resistant window functions over a global sort order.

A window partitioned by vehicle sends all of a high-volume vehicle's fixes to one task, and an
unpartitioned window does the same for the whole table. This module instead range-partitions the
rows into consecutive *blocks* using sampled boundaries, so blocks are about the same size
regardless of key skew: a boundary can fall within a single vehicle, day or second.

Each block needs very little state from earlier blocks, such as the preceding row or a running
count. There are at most ``MAX_BLOCKS`` such values. They are read from small tables through scalar
subqueries, so they do not inflate the query plan. Block assignment depends only on a row's sort
key, so it is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_COL = "_block"
_KEY_COL = "_key"

# The target block size is max(ROWS_PER_BLOCK, ROWS_PER_CONSTANT * number of blocks) rows.
ROWS_PER_BLOCK = 1_000_000
ROWS_PER_CONSTANT = 250
MAX_BLOCKS = 131_072

# Sampling only determines block boundaries. It affects block balance, never the results.
SAMPLES_PER_BLOCK = 200
MAX_SAMPLES = 8_000_000


class RangeBlocks:
    """A DataFrame range-partitioned into consecutive blocks by a sort key.

    Args:
        source: Input DataFrame. It is scanned more than once, so it must be deterministic.
        order: Non-null columns to sort by, ascending. Rows with equal sort keys share a block.
        carry: Additional non-null columns for :meth:`previous` and :meth:`running_max`.
        prepare: Row-wise transformation, such as cleaning, applied to ``source`` before sorting.
            Passing it here avoids running it on every row during the count and sampling scans.

    Attributes:
        source_rows: The number of rows in ``source``.
        count: The number of blocks.
        numbered: The prepared rows with their block ID in ``BLOCK_COL``, before the shuffle.
        rows: The same rows, repartitioned to one partition per block.
        in_order: SQL window spec partitioned by block and ordered by the sort key.
        so_far: The same window spec, framed from the start of the block to the current row.
    """

    def __init__(
        self,
        source: DataFrame,
        order: Sequence[str],
        carry: Sequence[str] = (),
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._order = list(order)
        self.source_rows = source.count()
        target_blocks = block_count(
            self.source_rows, source.sparkSession.sparkContext.defaultParallelism
        )
        n_samples = min(target_blocks * SAMPLES_PER_BLOCK, MAX_SAMPLES)
        sampled = prepare(
            source.sample(n_samples / max(self.source_rows, n_samples), seed=0)
        )
        sampled = sampled.selectExpr(*dict.fromkeys([*order, *carry]))
        self._spark = source.sparkSession
        self._last_rows = self._pick_cuts(sampled.toArrow(), target_blocks)
        self.count = len(self._last_rows) + 1

        self.numbered = self._with_block(prepare(source))
        self.rows = self.numbered.repartitionById(self.count, BLOCK_COL)
        window = f"PARTITION BY {BLOCK_COL} ORDER BY {', '.join(order)}"
        self.in_order = f"({window})"
        self.so_far = f"({window} ROWS UNBOUNDED PRECEDING)"

    def previous(self, column: str) -> Column:
        """Lag ``column`` by one row across block boundaries; null for the first row overall."""
        lagged = F.expr(f"lag({column}) OVER {self.in_order}")
        return coalesce(lagged, self._last_row(col(BLOCK_COL) - 1)[column])

    def running_max(self, column: str) -> Column:
        """Return the running maximum of ``column``, grouped by the first sort column."""
        group_col = self._order[0]
        boundary_groups = self._last_rows[group_col].to_pylist()
        # A filter would be pushed down below the binary search for the block ID, doubling the
        # size of the predicate at each search step.
        boundary_group_value = when(
            col(group_col) == self._last_row(col(BLOCK_COL))[group_col], col(column)
        )
        max_rows = (
            self.numbered.groupBy(BLOCK_COL).agg(F.max(boundary_group_value)).collect()
        )
        max_by_block = {
            block: max_value for block, max_value in max_rows if max_value is not None
        }
        for block in sorted(max_by_block):
            if block > 0 and boundary_groups[block] == boundary_groups[block - 1]:
                max_by_block[block] = max(max_by_block[block], max_by_block[block - 1])

        continues_group = (
            col(group_col) == self._last_row(col(BLOCK_COL) - 1)[group_col]
        )
        arrow_type = self._last_rows.schema.field(column).type
        previous_max = self.per_block(
            pa.array([max_by_block.get(k - 1) for k in range(self.count)], arrow_type)
        )
        window = f"PARTITION BY {BLOCK_COL}, {group_col} ORDER BY {', '.join(self._order[1:])}"
        local_max_sql = f"max({column}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        return greatest(F.expr(local_max_sql), when(continues_group, previous_max))

    def running_sum(self, expr: str) -> Column:
        """Return the global running sum of an integer SQL expression, including the current row."""
        totals = self.numbered.groupBy(BLOCK_COL).agg(F.expr(f"sum({expr})")).collect()
        return self.sum_before(dict(totals)) + F.expr(f"sum({expr}) OVER {self.so_far}")

    def with_row_index(self, name: str) -> DataFrame:
        """Add a contiguous, zero-based row index in global sort order."""
        return self.rows.withColumn(name, self.running_sum("1") - 1).drop(BLOCK_COL)

    def sum_before(self, counts: dict[int, int]) -> Column:
        """Sum ``counts``, keyed by block ID, over all blocks before the current row's block."""
        ordered_counts = (counts.get(block, 0) for block in range(self.count))
        return self.per_block(
            pa.array(accumulate(ordered_counts, initial=0), pa.int64())
        )

    def per_block(self, values: pa.Array) -> Column:
        """Index ``values`` by the row's block ID, returning null if it is out of bounds."""
        return get(self._shipped(values), BLOCK_COL)

    def _shipped(self, values: pa.Array) -> Column:
        """Wrap an array in a scalar subquery to avoid embedding it in the query plan."""
        table = pa.table(
            {"entries": pa.ListArray.from_arrays([0, len(values)], values)}
        )
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        return self._spark.createDataFrame(table, schema).scalar()

    @cached_property
    def _cuts(self) -> Column:
        fields = {name: self._last_rows[name] for name in self._last_rows.column_names}
        fields = {name: column.combine_chunks() for name, column in fields.items()}
        fields[_KEY_COL] = pa.StructArray.from_arrays(
            [fields[x] for x in self._order], self._order
        )
        return self._shipped(pa.record_batch(fields).to_struct_array())

    def _last_row(self, block: Column) -> Column:
        """Return a block's last row, or null for the final block or an out-of-range block ID."""
        return get(self._cuts, block)

    def _pick_cuts(self, sample: pa.Table, n_blocks: int) -> pa.Table:
        """Select evenly spaced boundary rows with distinct keys from the sorted sample.

        Each boundary is the last row of its block, so the row preceding the next block is known
        without another pass over the data.
        """
        if not len(sample):
            return sample
        indices = np.arange(1, n_blocks) * len(sample) // n_blocks
        boundaries = sample.sort_by([(name, "ascending") for name in self._order]).take(
            indices
        )
        keys = zip(*(boundaries[name].to_pylist() for name in self._order))
        return boundaries.take(
            np.fromiter({key: k for k, key in enumerate(keys)}.values(), np.int64)
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Assign each row a block ID by binary search, resolving one bit per projection."""
        df = df.withColumns({_KEY_COL: struct(*self._order), BLOCK_COL: lit(0)})
        for bit in reversed(range(len(self._last_rows).bit_length())):
            exceeds_boundary = (
                col(_KEY_COL) > self._last_row(col(BLOCK_COL) + (2**bit - 1))[_KEY_COL]
            )
            df = df.withColumn(
                BLOCK_COL, col(BLOCK_COL) + when(exceeds_boundary, 2**bit).otherwise(0)
            )
        return df.drop(_KEY_COL)


def block_count(n_rows: int, n_cores: int) -> int:
    """Return the target block count, rounded up to full task waves to avoid idle cores.

    Every task receives the constants of all blocks. For very large tables, block size therefore
    grows with the block count to keep that overhead a small fraction of each task.
    """
    target_blocks = min(n_rows / ROWS_PER_BLOCK, math.sqrt(n_rows / ROWS_PER_CONSTANT))
    return min(max(math.ceil(target_blocks / n_cores), 1) * n_cores, MAX_BLOCKS)
