"""Base class for restartable streaming jobs with exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetprint.storage import StoragePath


class StreamJob(ABC):
    """A streaming job that stores its ``checkpoint`` and output ``table`` under ``folder``.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Each batch
    overwrites the partition for its ID, so no rows are lost or duplicated.
    """

    schema: str
    """Output table schema as a DDL string."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self._table = self.folder / "table"
        self._table.make_folder()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def table(self) -> DataFrame:
        """Read the current output table."""
        return (
            self.spark.read.schema(self.schema).parquet(self._table.path).drop("batch")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def _emit(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet((self._table / f"batch={batch_id}").path, mode="overwrite")
