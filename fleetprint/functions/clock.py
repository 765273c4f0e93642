"""Expressions for timezone-naive timestamps. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, pi, sin, when

SECONDS_PER_DAY = 86_400

# Exactly yyyy-MM-dd HH:mm:ss. A cast alone would also accept padding, time zones and short forms.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd HH:mm:ss, returning null if it is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from column ``start`` to column ``end`` as a double."""
    return expr(f"double(cast({end} - {start} AS decimal(18, 6)))")


def seconds_since_midnight(time_col: str) -> Column:
    """Return the whole seconds since midnight, from 0 to 86399."""
    return expr(f"cast({time_col} - cast(date({time_col}) AS timestamp_ntz) AS int)")


def encode_cyclic_time(seconds: Column) -> dict[str, Column]:
    """Encode seconds since midnight as sine and cosine, so that 23:59 is close to 00:01."""
    angle = 2 * pi() * (seconds / SECONDS_PER_DAY)
    return {"sin_time": sin(angle), "cos_time": cos(angle)}


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return expr(
        f"cast(date({time_col}) AS timestamp_ntz) + make_dt_interval(0, hour({time_col}))"
    )
