"""Write a job's output tables, CSV exports and metrics."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetprint.operators.scaling import FEATURES
from fleetprint.storage import StoragePath, new_scratch_path, materialize_parquet

logger = logging.getLogger(__name__)

# Schema of an exported feature table, in column order.
EXPORTED_FEATURES = {"trajectory_id": "bigint", "step": "int", "plate": "bigint"}
EXPORTED_FEATURES |= dict.fromkeys(FEATURES, "double")


class JobOutput:
    """A job's output directory. Each write overwrites any previous output with the same name.

    Write methods return a DataFrame read back from storage, so downstream steps reuse the stored
    result instead of recomputing it.

    Args:
        job: Job name, used in log messages.
        folder: Output directory. Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.is_named = bool(folder)
        self.folder = str(folder or new_scratch_path(spark, job))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by the ``partition_by`` column."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with a header. Doubles retain full precision."""
        df.write.csv(self.path(name), mode="overwrite", header=True)
        return read_csv(self.spark, self.path(name), df.schema)

    def predictions(self, scored_df: DataFrame) -> DataFrame:
        """Export each trajectory's ``prediction`` and ``label`` as CSV."""
        columns = [
            col("prediction").alias("Predictions"),
            col("label").alias("Targets"),
        ]
        exported_df = self.csv(
            "predictions", scored_df.select("trajectory_id", *columns)
        )
        return exported_df.toDF("trajectory_id", "prediction", "label")

    def report(self, **metrics) -> None:
        """Log the job's metrics and write them to ``report.json``."""
        logger.info("%s wrote %s: %s", self.job, self.folder, metrics)
        text = json.dumps(metrics, indent=2, default=str) + "\n"
        StoragePath(self.spark, self.path("report.json")).write_bytes(text.encode())


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on a header or value that does not match ``schema``."""
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feature table and materialize it so the CSV is parsed only once.

    Columns may appear in any order, and extra columns are ignored.

    Raises:
        ValueError: If any column in :data:`EXPORTED_FEATURES` is missing.
    """
    header = spark.read.csv(path, header=True).columns
    if missing_columns := [name for name in EXPORTED_FEATURES if name not in header]:
        raise ValueError(
            f"The feature table in {path} lacks the columns {missing_columns}."
        )
    schema = ", ".join(
        f"`{name}` {EXPORTED_FEATURES.get(name, 'string')}" for name in header
    )
    return materialize_parquet(read_csv(spark, path, schema).select(*EXPORTED_FEATURES))
