"""Jobs that clean, sort and run data quality checks on the fixes in ``gps_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetprint.functions import clock
from fleetprint.operators import quality
from fleetprint.operators.blocks import RangeBlocks
from fleetprint.operators.cleaning import (
    clean,
    parse_times,
    usable_points,
    with_fix_date,
)
from fleetprint.operators.splits import HoldOut
from fleetprint.sources.output import JobOutput
from fleetprint.sources.tables import read_points


def clean_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned, typed fixes to a table partitioned by date."""
    # Balanced range partitions write a low-volume day to one file and split a large one across tasks.
    sort_keys = ["fix_date", "plate", "fix_time", "point_id"]
    points = read_points(spark, data_dir)
    blocks = RangeBlocks(points, sort_keys, prepare=lambda df: with_fix_date(clean(df)))
    sorted_points = blocks.rows.sortWithinPartitions(*sort_keys).select(
        "point_id",
        "plate",
        "longitude",
        "latitude",
        "fix_time",
        "fix_date",
        "status",
        "zeroed",
    )
    return JobOutput(spark, "clean_points", output_dir).table(
        "points", sorted_points, "fix_date"
    )


def validate_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the fixes that cleaning drops or repairs, and quarantine the dropped ones."""
    output = JobOutput(spark, "validate_points", output_dir)
    invalid_points = output.table(
        "faults", quality.find_invalid_points(read_points(spark, data_dir))
    )
    output.table("quarantine", invalid_points.filter("dropped").drop("dropped"))
    output.report(**dict(sorted(invalid_points.groupBy("reason").count().collect())))
    return invalid_points.select("point_id", "file_day", "reason", "dropped")


def order_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the usable fixes sorted by plate and time, with a contiguous 0-based row index.

    Reading the output files in filename order preserves the sort order.
    """
    sort_keys = ["plate", "fix_time", "point_id"]
    sorted_points = (
        RangeBlocks(read_points(spark, data_dir), sort_keys, prepare=usable_points)
        .with_row_index("row_index")
        .selectExpr(
            "point_id",
            "row_index",
            "plate",
            "to_date(fix_time) AS fix_date",
            "fix_time",
        )
    )
    return JobOutput(spark, "order_points", output_dir).table("points", sorted_points)


def cyclic_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode time of day as sine and cosine features for each fix with a valid timestamp."""
    seconds = col("seconds_since_midnight")
    return (
        parse_times(read_points(spark, data_dir))
        .withColumn("seconds_since_midnight", clock.seconds_since_midnight("fix_time"))
        .select("point_id", seconds)
        .withColumns(
            {"day_fraction": seconds / clock.SECONDS_PER_DAY}
            | clock.encode_cyclic_time(seconds)
        )
    )


def split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the usable fixes 80/20 into training and validation, using a fixed seed."""
    points = usable_points(read_points(spark, data_dir))
    split = HoldOut.draw(points, "point_id").split("validation")
    return points.select("point_id", "plate", split.alias("split"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and out-of-order fixes per ``file_day``, to size the reprocessing window."""
    return quality.count_late_arrivals(read_points(spark, data_dir))


def repeated_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fixes with the same plate and timestamp."""
    return quality.find_duplicate_fixes(read_points(spark, data_dir))


def implausible_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed outliers above 50 m/s, which distort features and scaling ranges."""
    return quality.find_speed_outliers(read_points(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than five minutes for each vehicle and day."""
    return quality.find_reporting_gaps(read_points(spark, data_dir))
