"""Strict numeric parsing. Spark's built-in casts also accept ``1d``, ``inf`` or tabs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows 64 bits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a valid number."""
    return when(is_number(text), text.try_cast("double"))
