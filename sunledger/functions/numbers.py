"""Numeric helpers whose results do not depend on partitioning or ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, lit, when

from sunledger.conventions import KWH_PER_MWH
from sunledger.functions import ColumnOrName, to_column

# Much finer than meter resolution, but much coarser than floating-point summation error.
KWH_DECIMALS = 9
MWH_DECIMALS = KWH_DECIMALS + 3


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def stable_sum(value: ColumnOrName, decimals: int = KWH_DECIMALS) -> Column:
    """Sum values and round the result to remove order-dependent floating-point error.

    Mathematically equal totals then compare equal, and values that cancel out sum to exactly 0.
    """
    return F.round(F.sum(value), decimals)


def sum_as_mwh(kwh: ColumnOrName) -> Column:
    """Sum kWh values and convert the total to MWh."""
    return stable_sum(kwh) / KWH_PER_MWH


def sum_of_mwh(mwh: ColumnOrName) -> Column:
    """Sum values that are already in MWh."""
    return stable_sum(mwh, MWH_DECIMALS)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is finite and positive, otherwise null."""
    divisor = to_column(divisor)
    return to_column(dividend) / when(is_finite(divisor) & (divisor > 0), divisor)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers or intervals, truncating the quotient to an integer."""
    return call_function("div", to_column(dividend), lit(divisor))


def divide_half_even(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two integers and return a decimal rounded half to even."""
    return bround(
        dividend.cast("decimal(20,0)") / divisor.cast("decimal(14,0)"), decimals
    )
