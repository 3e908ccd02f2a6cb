"""Strict number parsing and numeric helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity. Spark orders NaN above infinity, so one check suffices."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Unlike a cast, reject whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def drop_ratio(high: Column, low: Column) -> Column:
    """Return the relative decrease from ``high`` to ``low``, or 0 if ``high`` is not positive.

    Both are cast to double first, as 32-bit float rounding can push a ratio across a threshold.
    """
    high = high.cast("double")
    low = low.cast("double")
    return F.when(high > 0, (high - low) / high).otherwise(0.0)


def label_by_threshold(
    value: Column, default: str, buckets: Sequence[tuple[float, str]]
) -> Column:
    """Return the label of the highest ``(threshold, label)`` bucket reached, or ``default``."""
    label = F.when(value.isNotNull(), default)
    for threshold, bucket_label in sorted(buckets):
        label = F.when(value >= threshold, bucket_label).otherwise(label)
    return label
