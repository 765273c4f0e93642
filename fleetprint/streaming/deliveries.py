"""Replay a stored table as a sequence of input batches to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fleetprint.sources.days import distinct_days
from fleetprint.storage import materialize, new_scratch_path

N_DELIVERIES = 3


def split_by_file_day(points: DataFrame, count: int = N_DELIVERIES) -> list[DataFrame]:
    """Split ``points`` into up to ``count`` batches covering consecutive ``file_day`` ranges."""
    days = distinct_days(points, "file_day")
    spans = [
        days[len(days) * i // count : len(days) * (i + 1) // count]
        for i in range(count)
    ]
    conditions = [col("file_day").between(span[0], span[-1]) for span in spans if span]
    return [points.filter(condition) for condition in conditions] or [points]


def split_round_robin(df: DataFrame, count: int = N_DELIVERIES) -> list[DataFrame]:
    """Split ``df`` round-robin into ``count`` batches, so duplicate rows can span batches."""
    assigned_df = materialize(
        df.withColumn("_delivery", monotonically_increasing_id() % count)
    )
    return [
        assigned_df.filter(col("_delivery") == i).drop("_delivery")
        for i in range(count)
    ]


def replay(batches: Iterable[DataFrame], consume: Callable[[DataFrame], None]) -> None:
    """Append each batch to a Parquet landing directory, then call ``consume`` on its stream."""
    landing_dir = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        landing_dir = landing_dir or new_scratch_path(spark, "inbox")
        batch_df.write.parquet(landing_dir, mode="append")
        consume(spark.readStream.schema(batch_df.schema).parquet(landing_dir))
