"""Detect NaN and infinite values, and encode them as sentinels where they are unsupported."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

# Pairs each non-finite value with a finite sentinel that preserves Spark's sort order.
_NON_FINITE_SENTINELS = (
    (-math.inf, -sys.float_info.max),
    (math.inf, math.nextafter(sys.float_info.max, 0.0)),
    (math.nan, sys.float_info.max),
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def to_stand_in(value: Column) -> Column:
    """Replace non-finite values with extreme finite sentinels, preserving sort order."""
    cases = [
        when(value == original, sentinel)
        for original, sentinel in _NON_FINITE_SENTINELS
    ]
    return coalesce(*cases, value)


def from_stand_in(value: Column) -> Column:
    """Restore the non-finite values encoded by :func:`to_stand_in`."""
    cases = [
        when(value == sentinel, original)
        for original, sentinel in _NON_FINITE_SENTINELS
    ]
    return coalesce(*cases, value)
