"""Compute the money-weighted rate of return of a series of cash flows."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
_BISECTION_ITERATIONS = math.ceil(math.log2((HIGHEST_RATE - LOWEST_RATE) / 1e-9))


def rate_of_return(flows: Column) -> Column:
    """Solve for the annual rate r at which the sum of amount * (1 + r) ** years is zero.

    `flows` is an array of (years, amount) structs with non-zero amounts. The result is null unless the sum
    has strictly opposite signs at LOWEST_RATE and HIGHEST_RATE.
    """
    return F.arrow_udf(_bisect_rates, "double")(flows)


def _bisect_rates(flows: pa.Array) -> pa.Array:
    """Solve for the rate of every cash flow series in an Arrow batch using vectorised bisection."""
    num_series = len(flows)
    series_indices = pc.list_parent_indices(flows).to_numpy()
    years, amounts = (
        flows.flatten().field(name).to_numpy() for name in ("years", "amount")
    )
    min_years = np.full(num_series, np.inf)
    max_years = np.zeros(num_series)
    np.maximum.at(max_years, series_indices, years)
    np.minimum.at(min_years, series_indices, years)

    def evaluate_sign(rates: np.ndarray) -> np.ndarray:
        # Dividing a series by its largest growth factor preserves the sign and prevents overflow.
        reference_years = np.where(rates > 0, max_years, min_years)[series_indices]
        scaled_values = amounts * np.exp(
            np.log1p(rates)[series_indices] * (years - reference_years)
        )
        return np.sign(np.bincount(series_indices, scaled_values, num_series))

    low = np.full(num_series, LOWEST_RATE)
    high = np.full(num_series, HIGHEST_RATE)
    low_sign = evaluate_sign(low)
    is_bracketed = low_sign * evaluate_sign(high) < 0
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (low + high) / 2
        too_low = evaluate_sign(midpoint) == low_sign
        low = np.where(too_low, midpoint, low)
        high = np.where(too_low, high, midpoint)
    return pa.array((low + high) / 2, mask=~is_bracketed)
