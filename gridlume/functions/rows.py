"""Expressions that label or explode rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, inline, lit, struct, when


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per variant in a single pass; a union would recompute the input per variant.

    A variant maps column names to columns or literals. All variants must have the same columns in the same order.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the given order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
