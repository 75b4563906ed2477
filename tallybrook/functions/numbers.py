"""Strict number parsing and exact arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

# Spark's casts also accept tabs, "nan", "1d" and hexadecimal floats, so validate against these patterns first.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid or out of range.

    Numbers must use ASCII digits and be finite. Leading and trailing spaces are allowed.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    if not isinstance(data_type, FractionalType):
        return text.try_cast(data_type)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return number
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_hundredths(number: Column) -> Column:
    """Convert to integer hundredths, rounding the decimal value to two places with ties away from zero."""
    return (number.cast("decimal(14,2)") * 100).cast("long")


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))
