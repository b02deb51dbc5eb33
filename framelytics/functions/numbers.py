"""Exact fixed-point arithmetic on stored decimals.

Confidences have four decimal places and coordinates have two. Summing or comparing them as scaled
integers makes results independent of row order and costs no more than integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, greatest, least, lit, rint, when

CONFIDENCE_PLACES = 4
COORDINATE_PLACES = 2
UNITS_PER_PIXEL = 10**COORDINATE_PLACES


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    return least(greatest(value, lit(min_value)), lit(max_value))


def confidence_units(confidence: Column | str = "confidence") -> Column:
    """Scale a confidence to integer ten-thousandths."""
    return rint(as_column(confidence) * 10**CONFIDENCE_PLACES).cast("bigint")


def coordinate_units(pixels: Column | str) -> Column:
    """Scale a coordinate or length to integer hundredths of a pixel."""
    return rint(as_column(pixels) * UNITS_PER_PIXEL).cast("bigint")


def unrounded_mean_confidence(total_units: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` confidences from their fixed-point sum ``total_units``."""
    return as_column(total_units) / (as_column(count) * 10**CONFIDENCE_PLACES)


def mean_confidence(
    total_units: Column | str, count: Column | str, places: int = CONFIDENCE_PLACES
) -> Column:
    """Return the exact mean confidence from a fixed-point sum and a count, rounded half up to ``places`` decimals."""
    divisor = as_column(count) * 10 ** (CONFIDENCE_PLACES - places)
    return when(
        divisor > 0,
        integer_divide(2 * as_column(total_units) + divisor, 2 * divisor)
        / float(10**places),
    )
