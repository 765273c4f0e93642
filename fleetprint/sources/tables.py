"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "gps_points": """point_id bigint, plate bigint, longitude double, latitude double,
        fix_time string, status double, file_day date""",
    "plate_labels": "plate bigint, label bigint",
    "day_files": "file_name string, file_text string",
    "trace_requests": """request_id bigint, points array<struct<
        longitude: double, latitude: double, fix_time: string, status: double>>""",
    "saved_models": """model_name string, cell string, input_size int, hidden_size int,
        num_layers int, output_size int, dropout double, length_cap int, range_min array<double>,
        range_max array<double>, features array<string>, boundary string,
        tree struct<n_classes: bigint, branching: int>""",
    "model_weights": """model_name string, tensor_name string, shape array<int>,
        weights array<double>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in :data:`SCHEMAS`. Columns missing from its files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_points")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plate_labels")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_requests")


def create_requests_df(
    spark: SparkSession, traces: Iterable[Iterable[Sequence]]
) -> DataFrame:
    """Requests numbered from 0, from a few local lists of [longitude, latitude, time, status]."""
    rows = enumerate([tuple(fix) for fix in trace] for trace in traces)
    return create_local_df(spark, rows, SCHEMAS["trace_requests"])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
