"""Shared storage and file system utilities.

Intermediate results that outlive a single Spark action are stored under ``spark.checkpoint.dir``,
so they survive executor loss.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, broadcast, count, xxhash64

MAX_BROADCAST_ROWS = 500_000

_SETUP_LOCK = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all cluster nodes.

    A local session without ``spark.checkpoint.dir`` uses a temporary directory that is deleted on
    process exit. On a cluster there is no safe default, so the setting is required.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="fleetprint-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so multiple actions can reuse the result."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in shared storage and read it back.

    Unlike a checkpoint, Parquet supports column pruning and predicate pushdown, which benefits
    wide rows. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    table = StoragePath(spark, new_scratch_path(spark, "table"))
    df.write.option("compression", "zstd").parquet(table.path, partitionBy=partition_by)
    fs, path = table.resolve()
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(table.path)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast row limit. Assumes narrow rows."""
    return lookup_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row limit.

    Spark cannot estimate an aggregate's size in advance, and would shuffle the other side of the
    join before the actual size is known.
    """
    materialized_df = materialize(lookup_df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short digest independent of row order and file layout. Rows must be distinct."""
    n_rows, digest = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{n_rows}_{digest}"


@dataclass(frozen=True)
class StoragePath:
    """A path on any Hadoop-compatible file system, accessed with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible :meth:`uri` for tasks that access the file system directly."""
        return re.sub("^s3[an]:", "s3:", self.uri())

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def read_bytes(self) -> bytes:
        """Read a small file, returning empty bytes if it is missing or fails its checksum."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return b""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return b""
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
