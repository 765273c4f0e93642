"""Streaming jobs that accept out-of-order and arbitrarily late input."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from fleetprint.learning.requests import answer
from fleetprint.operators.cleaning import clean, usable_points
from fleetprint.sources.daily_files import parse_lines
from fleetprint.sources.revised_table import VersionedTable
from fleetprint.storage import materialize
from fleetprint.streaming.job import StreamJob


class DailyFileStream(StreamJob):
    """Appends valid fixes from each new daily file. Consumes ``DailyFolder.stream_lines()``."""

    schema = """file_name string, plate bigint, longitude double, latitude double,
        fix_time timestamp_ntz, status double"""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._emit(usable_points(parse_lines(batch_df)), batch_id)


class VehicleStateStream(StreamJob):
    """Tracks the latest fix and fix count per plate from a stream of raw fixes.

    The state is one small row per plate, and each task partially aggregates its fixes before the
    shuffle. Each batch upserts only the plates that changed.
    """

    schema = """plate bigint, point_id bigint, fix_time timestamp_ntz, longitude double,
        latitude double, status double, n_points bigint"""
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = VersionedTable(
            spark, self._table.path, self.schema, _get_latest_states
        )

    def table(self) -> DataFrame:
        return self.states.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        fix = struct("fix_time", "point_id", "longitude", "latitude", "status")
        return (
            clean(stream_df)
            .groupBy("plate")
            .agg(F.max(fix).alias("latest"), count("*").alias("n_points"))
            .select("plate", "latest.*", "n_points")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.append(batch_df)


class TracePredictionStream(StreamJob):
    """Emits one prediction per trace request, deduplicated by ``request_id``.

    Seen IDs are stored as keyed state, so each batch looks up only its own IDs. Retries can arrive
    after any delay, so IDs never expire. Use the RocksDB state store for long-running streams.
    """

    schema = "request_id bigint, n_steps int, prediction bigint"

    def __init__(self, spark: SparkSession, folder: str, model: Transformer):
        super().__init__(spark, folder)
        self._model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["request_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._emit(answer(materialize(batch_df), self._model), batch_id)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("plate")
        .agg(max_by(struct("*"), "revision").alias("x"))
        .select("x.*")
    )
