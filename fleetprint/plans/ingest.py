"""Jobs that ingest a directory of daily CSV logs.

``load_folder`` and ``preprocess_folder`` take the directory directly. The other jobs first
restore it from its archive in the ``day_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fleetprint.operators.cleaning import is_complete, usable_points
from fleetprint.operators.point_ids import TIEBREAK_COLUMNS, with_line_ids
from fleetprint.operators.scaling import FeatureRanges
from fleetprint.operators.trajectories import Boundary, TrackLog
from fleetprint.sources.archive import restore_daily_files
from fleetprint.sources.daily_files import DailyFolder, infer_column_types, parse_lines
from fleetprint.sources.output import EXPORTED_FEATURES, JobOutput
from fleetprint.storage import materialize


def load_folder(folder: DailyFolder, output_dir: str | None = None) -> DataFrame:
    """Write all usable fixes to ``points`` and per-file row counts to ``file_counts``."""
    output = JobOutput(folder.spark, "load_daily_files", output_dir)
    records = materialize(parse_lines(folder.lines()))
    _write_report(folder, records, output)
    return output.table("points", usable_points(records))


def preprocess_folder(
    folder: DailyFolder,
    output_dir: str | None = None,
    boundary: Boundary = Boundary.PLATE_DAY,
) -> DataFrame:
    """Build the scaled feature table from the files and export it as CSV under ``features``."""
    output = JobOutput(folder.spark, "preprocess_daily_files", output_dir)
    records = with_line_ids(parse_lines(folder.lines()))
    _write_report(folder, records, output)
    features = TrackLog(records, boundary, tie_break=TIEBREAK_COLUMNS).features("plate")
    scaled = FeatureRanges.fit(features).scale(features)
    return output.csv("features", scaled.select(*EXPORTED_FEATURES))


def load_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived daily files into one table of usable fixes."""
    return load_folder(restore_daily_files(spark, data_dir), output_dir)


def preprocess_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scaled feature table from the archived daily files and export it as CSV."""
    return preprocess_folder(restore_daily_files(spark, data_dir), output_dir)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, complete and retained rows in each daily file, including empty files."""
    folder = restore_daily_files(spark, data_dir)
    return _count_records_by_file(folder, parse_lines(folder.lines()))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns of each daily file are numeric."""
    return infer_column_types(restore_daily_files(spark, data_dir).lines())


def _write_report(folder: DailyFolder, records: DataFrame, output: JobOutput) -> None:
    counts = output.table("file_counts", _count_records_by_file(folder, records))
    totals = counts.selectExpr(
        "count(*) AS files",
        "nvl(sum(rows_read), 0) AS rows_read",
        "nvl(sum(rows_kept), 0) AS rows_kept",
    )
    output.report(**totals.first().asDict())


def _count_records_by_file(folder: DailyFolder, records: DataFrame) -> DataFrame:
    complete = is_complete(records)
    counts = records.groupBy("file_name").agg(
        (count("*") - 1).alias("rows_read"),
        count_if(complete).alias("rows_complete"),
        count_if(complete & (col("latitude") != 0)).alias("rows_kept"),
    )
    return folder.file_names().join(counts, "file_name", "left").fillna(0)
