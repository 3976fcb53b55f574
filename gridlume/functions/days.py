"""Expressions over daily arrays of 24 hourly slots. Missing hours are null.

Intraday calculations operate directly on the array, so that shuffles, sorts and windows process one row per day
instead of one per hour.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    lit,
    reverse,
    size,
    transform,
    when,
    zeroifnull,
)


def null_unless(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Replace elements that do not satisfy the predicate with null, preserving positions."""
    return transform(values, lambda value: when(predicate(value), value))


def count_non_null(values: Column | str) -> Column:
    """Count the non-null elements."""
    return size(array_compact(values)).cast("long")


def sum_non_null(values: Column | str) -> Column:
    """Sum the non-null elements in double precision."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + zeroifnull(value))


def build_bitmask(
    values: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Build a bitmask in which bit ``n`` is set if element ``n`` satisfies the predicate."""

    def append_bit(mask: Column, value: Column) -> Column:
        return 2 * mask + when(predicate(value), 1).otherwise(0)

    return aggregate(reverse(values), lit(0).cast("long"), append_bit)


def shift_mask_to_slot(mask: Column, slot: Column) -> Column:
    """Right-shift a bitmask so that bit 0 corresponds to ``slot``."""
    return call_function("shiftright", mask, slot)
