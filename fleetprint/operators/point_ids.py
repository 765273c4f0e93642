"""Deterministic ordering for fixes without a ``point_id``, such as rows read from CSV files.

Fixes with the same plate and timestamp are ordered by their column values, so results do not depend
on how the rows are distributed across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fleetprint.operators.blocks import RangeBlocks
from fleetprint.operators.cleaning import clean
from fleetprint.storage import materialize

# Tie-break columns for a `TrackLog` built on the output of `with_line_ids`.
TIEBREAK_COLUMNS = ("status", "reported_longitude", "reported_latitude", "line_id")


def with_line_ids(fixes: DataFrame) -> DataFrame:
    """Add an arbitrary ``line_id`` to distinguish duplicates, materialized to keep it stable."""
    return materialize(fixes.withColumn("line_id", monotonically_increasing_id()))


def with_point_ids(fixes: DataFrame) -> DataFrame:
    """Clean the fixes and add a deterministic ``point_id``, for use in any job that takes a log."""
    raw_fixes = with_line_ids(
        fixes.select("plate", "longitude", "latitude", "fix_time", "status")
    )
    blocks = RangeBlocks(
        raw_fixes, ["plate", "fix_time", *TIEBREAK_COLUMNS], prepare=clean
    )
    return materialize(blocks.with_row_index("point_id").drop("line_id"))
