"""Normalize any stored layout to the prepared schema: ``ts, country, carbon, cfe, year, month``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, month, unix_micros, year

from gridlume.functions.cells import parse_boolean, parse_number, parse_text, parse_time
from gridlume.functions.clock import EPOCH, instant
from gridlume.schema import MEASURES, REQUIRED_COLUMNS, with_short_names

_TYPED_COLUMNS = {
    "ts": ("timestamp_ntz", parse_time),
    "carbon": ("float", parse_number),
    "cfe": ("float", parse_number),
    "renewable_percentage": ("float", parse_number),
    "data_estimated": ("boolean", parse_boolean),
}


def _cast_column(name: str, source_type: str) -> Column:
    column = col(name)
    if name not in _TYPED_COLUMNS:
        return column
    target_type, parse = _TYPED_COLUMNS[name]
    if source_type == "string":
        return parse(column)
    if source_type == "timestamp":
        # A plain cast would use the session time zone instead of UTC.
        return instant(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(column)
    return column.cast(target_type)


def prepare(stored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Resolve the four required columns by name, cast them and derive the UTC year and month. Preserves row count.

    Typed values pass through unchanged. Strings are parsed, and malformed values become null. Measures are always
    32-bit floats, so all source formats give the same results. Other columns are dropped unless listed in ``keep``.
    """
    renamed = with_short_names(stored, required=[*REQUIRED_COLUMNS, *keep])
    source_types = dict(renamed.dtypes)
    typed = renamed.select(
        *(
            _cast_column(name, source_types[name]).alias(name)
            for name in [*keep, *REQUIRED_COLUMNS]
        )
    )
    return typed.withColumns({"year": year("ts"), "month": month("ts")})


def prepare_text(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``prepare`` to source CSV lines, treating an empty country string as null."""
    return prepare(lines, keep).withColumn("country", parse_text(col("country")))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates. Raises ``ValueError`` if their column sets differ."""
    column_sets = [{name.lower() for name in table.columns} for table in tables]
    if missing_cols := set.union(*column_sets) - set.intersection(*column_sets):
        raise ValueError(
            f"cannot append tables: not all of them have {sorted(missing_cols)}"
        )
    return reduce(DataFrame.unionByName, tables)


def with_published_names(prepared: DataFrame) -> DataFrame:
    """Rename ``carbon`` to its full name for downstream consumers. The result is valid input to ``prepare``."""
    return prepared.withColumnsRenamed(MEASURES)
