"""Restore files to a directory from an archive table of ``file_name`` and ``file_text``."""

from __future__ import annotations

import posixpath
import textwrap
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, unhex

from fleetprint.session import configure_arrow_batch_size
from fleetprint.sources.daily_files import DailyFolder
from fleetprint.sources.tables import read_table
from fleetprint.storage import StoragePath, new_scratch_path

_SUBFOLDER = "unpacked"
_MAX_NAME_LENGTH = 200


@dataclass(frozen=True)
class UnpackedFolder(DailyFolder):
    """Daily files whose names are hex-encoded on disk and split into subdirectories if long.

    The encoding prevents names from exceeding file system limits, causing path traversal or being
    hidden from Spark. The original name can be decoded without a join.
    """

    files: DataFrame

    def file_names(self) -> DataFrame:
        return self.files.select("file_name")

    def _is_own(self, uri: Column) -> Column:
        return lit(True)

    def _name(self, uri: Column) -> Column:
        hex_name = substring_index(substring_index(uri, f"/{_SUBFOLDER}/", -1), ".", 1)
        return unhex(replace(hex_name, lit("/"))).cast("string")


def restore_daily_files(spark: SparkSession, data_dir: str) -> DailyFolder:
    """Unpack the ``day_files`` table into a new scratch directory."""
    return unpack(
        read_table(spark, data_dir, "day_files"), new_scratch_path(spark, "daily-files")
    )


def unpack(files_df: DataFrame, output_dir: str) -> DailyFolder:
    """Write archived daily logs to ``output_dir`` from the executors, alongside existing files.

    Each file is written atomically, so a stream can safely watch the directory and task retries
    are idempotent.
    """
    location = StoragePath(files_df.sparkSession, output_dir) / _SUBFOLDER
    location.make_folder()
    uri = location.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["file_text"]):
                parts = textwrap.wrap(name.as_py().encode().hex(), _MAX_NAME_LENGTH)
                target_path = posixpath.join(root, *parts) + ".csv"
                temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, target_path)
        return iter(())

    configure_arrow_batch_size(files_df.sparkSession)
    logs_df = files_df.filter(
        "endswith(file_name, '.csv') AND NOT contains(file_name, '/')"
    )
    write_df = logs_df.select("file_name", "file_text").mapInArrow(
        write_files, "file_name string"
    )
    write_df.write.format("noop").mode("append").save()
    return UnpackedFolder(files_df.sparkSession, location.path, logs_df)
