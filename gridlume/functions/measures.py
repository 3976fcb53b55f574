"""Tests and aggregates for the two measures: carbon intensity and carbon-free share."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, when

from gridlume.schema import MEASURES

# Physically valid range of each measure (inclusive).
VALID_RANGES = {"carbon": (0, 1500), "cfe": (0, 100)}


def is_finite(value: Column | str) -> Column:
    """Return true if finite, false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def is_missing(value: Column | str) -> Column:
    """Check whether a value is null, NaN or infinite. Never returns null."""
    return ~coalesce(is_finite(value), lit(False))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null, so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def is_complete() -> Column:
    """Whether both measures are finite; never null."""
    return ~is_missing("carbon") & ~is_missing("cfe")


def is_in_valid_range(measure: str) -> Column:
    """Check whether a measure is non-null and within its valid range. Never returns null."""
    return col(measure).isNotNull() & col(measure).between(*VALID_RANGES[measure])


def clamp_to_valid_range(measure: str, value: Column) -> Column:
    """Clamp a predicted value to the measure's valid range."""
    lower_bound, upper_bound = VALID_RANGES[measure]
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def mean_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean of each measure's finite values."""
    return [
        avg(finite_or_null(measure)).alias(f"avg_{label}")
        for measure, label in MEASURES.items()
    ]


def min_max_mean_aggregates() -> list[Column]:
    """Return aggregate expressions for the min, max and mean of each measure's finite values."""
    return [
        agg_func(finite_or_null(measure)).alias(f"{prefix}_{label}")
        for measure, label in MEASURES.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max), ("avg", avg))
    ]
