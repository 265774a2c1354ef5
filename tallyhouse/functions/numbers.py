"""Rounding, clamping and finiteness checks for double columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log-transformed model inputs are clamped to this bound, which is far beyond any realistic amount.
LOG_BOUND = 50.0


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places, with ties rounded towards positive infinity.

    The value is scaled by 100 in binary floating point, so 1.005 rounds to 1.0, whereas Spark's `round` gives 1.01.
    """
    scaled = value.cast("double") * 100
    rounded = F.rint(scaled)
    return F.when(scaled - rounded == 0.5, rounded + 1).otherwise(rounded) / 100


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def bounded_log(value: Column | str) -> Column:
    """Return the natural logarithm of a positive value, clamped so that an infinite input can't make a mean infinite."""
    return clamp(F.log(value), -LOG_BOUND, LOG_BOUND)
