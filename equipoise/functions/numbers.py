"""Safe arithmetic for dirty price data.

Spark orders NaN above infinity and raises on division by zero, so a plain ``close > 0`` is true
for NaN and a plain ``a / b`` can fail a job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, isnan, lit, try_divide, when

TRADING_DAYS_PER_YEAR = 252


def is_finite(value: Column) -> Column:
    """Return true for a finite number and false for null, NaN or infinite values."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether the value is finite and greater than zero. Never returns null."""
    return is_finite(value) & (value > 0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return when(~isnan(value), value)


def positive_or_zero(count: Column) -> Column:
    """Replace null or negative volumes and quantities with zero so they are safe to sum."""
    return greatest(count, lit(0))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return (try_divide(value, base) - 1) * 100


def quantile_bucket(rank: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the 1-based quantile bucket for ``rank`` among ``row_count`` rows."""
    return (call_function("div", (rank - 1) * num_buckets, row_count) + 1).cast("int")
