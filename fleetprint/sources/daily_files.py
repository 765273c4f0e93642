"""Read a directory of daily CSV logs whose column order and count vary between files.

Spark's CSV reader applies one schema to all files by position, and would silently swap the
coordinates in a file with a different layout. The files are therefore read as text, and each line
is parsed using its own file's header. Large files are still split across multiple tasks.

Fields are comma-separated and unquoted. Lines end in LF or CRLF; empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    find_in_set,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetprint.functions.clock import parse_time
from fleetprint.functions.numbers import is_number, parse_decimal, parse_integer
from fleetprint.storage import StoragePath, broadcast_if_small

FILE_SCHEMA = StructType(
    [
        StructField("plate", LongType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("time", TimestampNTZType()),
        StructField("status", DoubleType()),
    ]
)

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_decimal,
    TimestampNTZType(): parse_time,
}

# Recursive lookup disables partition discovery for subdirectories named like ``a=b``.
_READ_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class DailyFolder:
    """Reader for the ``*.csv`` files directly inside ``path``.

    As with every Spark file source, names that begin with a dot or an underscore are ignored.
    """

    spark: SparkSession
    path: str

    def lines(self) -> DataFrame:
        """Read non-empty lines as ``file_name``, ``line`` and the file split's start offset."""
        return self._lines(self.spark.read.text(self.path, **_READ_OPTIONS))

    def stream_lines(self) -> DataFrame:
        """Return :meth:`lines` as a stream. Each file is read once, in a single micro-batch."""
        return self._lines(self.spark.readStream.text(self.path, **_READ_OPTIONS))

    def file_names(self) -> DataFrame:
        """List every ``file_name`` from an executor task, since a scan omits empty files."""
        uri = StoragePath(self.spark, self.path).arrow_uri()

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            entries = filesystem.get_file_info(fs.FileSelector(root))
            names = pa.array(
                [entry.base_name for entry in entries if entry.is_file], pa.string()
            )
            yield pa.record_batch({"file_name": names})

        names_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_files, "file_name string"
        )
        return names_df.filter(col("file_name").rlike(r"(?s)^[^._].*\.csv\z"))

    def _lines(self, text_df: DataFrame) -> DataFrame:
        line_expr = "if(endswith(value, '\\r'), left(value, length(value) - 1), value)"
        return (
            text_df.filter(self._is_own(col("_metadata.file_path")))
            .filter("value NOT IN ('', '\\r')")
            .select(
                self._name(col("_metadata.file_path")).alias("file_name"),
                col("_metadata.file_block_start").alias("split_start"),
                F.expr(line_expr).alias("line"),
            )
        )

    def _is_own(self, uri: Column) -> Column:
        """Check whether ``uri`` is directly inside ``path`` rather than in a subdirectory."""
        depth = (
            urlsplit(StoragePath(self.spark, self.path).uri())
            .path.rstrip("/")
            .count("/")
        )
        return uri.rlike(rf"^[^:]+:(//[^/]*)?+(/[^/]+){{{depth + 1}}}$")

    def _name(self, uri: Column) -> Column:
        """Extract the decoded file name from ``uri``."""
        name = substring_index(uri, "/", -1)
        decoded = url_decode(replace(name, lit("+"), lit("%2B")))
        return when(name.contains("%"), decoded).otherwise(name)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into ``file_name`` and :data:`FILE_SCHEMA`, renaming ``time`` to ``fix_time``.

    Missing, empty and unparseable values become null. Every line produces a row; headers parse
    to all nulls and are dropped during cleaning.
    """
    # Every column name contains a "t" and no valid data line does, so only search lines with one.
    header = when(col("line").contains("t"), col("line")).otherwise("")
    positions = {
        f"{name}_at": find_in_set(lit(name), header) for name in FILE_SCHEMA.names
    }
    layouts_df = broadcast_if_small(_extract_header_values(lines_df, positions))

    # Include the split in the join key so that one large file does not cause skew.
    fields_df = lines_df.join(layouts_df, ["file_name", "split_start"]).withColumn(
        "fields", split("line", ",")
    )
    raw_df = fields_df.selectExpr(
        "file_name",
        *(f"get(fields, {name}_at - 1) AS {name}" for name in FILE_SCHEMA.names),
    )
    parsed_cols = {
        field.name: _PARSERS[field.dataType](col(field.name)) for field in FILE_SCHEMA
    }
    return raw_df.withColumns(parsed_cols).withColumnRenamed("time", "fix_time")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Profile each column of each file and infer the narrowest type that fits all its values."""
    value = col("value")
    counts_df = (
        lines_df.select(
            "file_name", posexplode(split("line", ",")).alias("column_index", "value")
        )
        .groupBy("file_name", "column_index")
        .agg(
            *(
                count_if(check).alias(metric)
                for metric, check in _build_type_checks(value).items()
            )
        )
    )
    columns_df = (
        _extract_header_values(lines_df, {"header": col("line")})
        .groupBy("file_name", "header")
        .agg((F.sum("n_lines") - 1).alias("n_rows"))
        .select(
            "*", posexplode(split("header", ",")).alias("column_index", "column_name")
        )
    )
    counts_without_header = {
        metric: col(metric) - check.cast("int")
        for metric, check in _build_type_checks(col("column_name")).items()
    }
    return (
        columns_df.join(counts_df, ["file_name", "column_index"])
        .withColumns(counts_without_header)
        .selectExpr(
            "file_name",
            "column_index",
            "column_name",
            "n_rows - n_present AS n_missing",
            "n_numeric",
            "n_present - n_numeric AS n_other",
            """CASE WHEN n_present > n_numeric OR n_rows = 0 THEN 'string'
                    WHEN n_integer = n_rows THEN 'bigint'
                    ELSE 'double' END AS column_type""",
        )
    )


def _build_type_checks(text: Column) -> dict[str, Column]:
    return {
        "n_present": ~text.isin("", "NaN"),
        "n_numeric": is_number(text),
        "n_integer": parse_integer(text).isNotNull(),
    }


def _extract_header_values(
    lines_df: DataFrame, header_exprs: dict[str, Column]
) -> DataFrame:
    """Return each split's ``n_lines`` and ``header_exprs`` evaluated on its file's first line."""
    splits_df = (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .groupBy("file_name", "split_start")
        .agg(
            count("*").alias("n_lines"),
            *(
                min_by(expr, "read_order").alias(name)
                for name, expr in header_exprs.items()
            ),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    return splits_df.withColumns(
        {name: first(name).over(file_window) for name in header_exprs}
    )
