"""Row-level validation and cleaning rules for GPS fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.types import StringType

from fleetprint.functions.clock import parse_time

# Maximum valid absolute value of each coordinate, in degrees (inclusive).
COORDINATE_LIMITS = {"longitude": 180, "latitude": 90}


def is_complete(points: DataFrame) -> Column:
    """True if no required field is null or NaN. Unlabelled traces have no ``plate`` to check."""
    numeric_cols = ["longitude", "latitude", "status"]
    required_cols = [*numeric_cols, "fix_time", *({"plate"} & set(points.columns))]
    not_null_checks = [f"{name} IS NOT NULL" for name in required_cols]
    return expr(
        " AND ".join(not_null_checks + [f"NOT isnan({name})" for name in numeric_cols])
    )


def is_out_of_range() -> Column:
    """True if either coordinate is outside its valid range."""
    conditions = (f"abs({name}) > {limit}" for name, limit in COORDINATE_LIMITS.items())
    return expr(" OR ".join(conditions))


def drop_missing(points: DataFrame) -> DataFrame:
    """Drop fixes with a null or NaN in any required field."""
    return points.filter(is_complete(points))


def drop_zero_latitude(points: DataFrame) -> DataFrame:
    """Drop fixes at latitude 0, which a receiver reports while it has no position."""
    return points.filter("latitude != 0")


def parse_times(points: DataFrame) -> DataFrame:
    """Parse a string ``fix_time`` as a timestamp, dropping fixes with invalid values."""
    fix_time = col("fix_time")
    if isinstance(points.schema["fix_time"].dataType, StringType):
        points = points.filter(parse_time(fix_time).isNotNull())
    return points.withColumn("fix_time", fix_time.try_cast("timestamp_ntz"))


def usable_points(points: DataFrame) -> DataFrame:
    """Drop unusable fixes and parse ``fix_time``, leaving coordinates unchanged."""
    return parse_times(drop_zero_latitude(drop_missing(points)))


def with_fix_date(points: DataFrame) -> DataFrame:
    """Add a ``fix_date`` column derived from the parsed ``fix_time``."""
    return points.withColumn("fix_date", to_date("fix_time"))


def zero_invalid_coordinates(points: DataFrame) -> DataFrame:
    """Replace each out-of-range coordinate with 0 and keep the row.

    Adds a ``zeroed`` flag and the original values as ``reported_longitude`` and
    ``reported_latitude``.
    """
    columns = {"zeroed": is_out_of_range()}
    for name, limit in COORDINATE_LIMITS.items():
        columns[f"reported_{name}"] = col(name)
        columns[name] = expr(f"if(abs({name}) > {limit}, 0d, {name})")
    return points.withColumns(columns)


def clean(points: DataFrame) -> DataFrame:
    """Drop unusable fixes, then zero out-of-range coordinates.

    A DataFrame with a ``zeroed`` column is already clean and is returned unchanged, since a second
    pass would treat its zeroed latitudes as missing positions.
    """
    if "zeroed" in points.columns:
        return points
    return zero_invalid_coordinates(usable_points(points))
