"""Parse string cells into typed values. Malformed cells become null and never fail a job, even in ANSI mode.

Spark's casts alone are too lenient: they accept ``NaN``, ``1f`` or a bare year. A regex validates the format first,
then the cast validates the value (rejecting 30 February, for example).
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, when

from gridlume.functions.measures import is_finite

_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ? *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_PLAIN_NUMBER_PATTERN = r"\A\d{1,9}+\.?+\d{0,20}+\z"
_INTEGER_PATTERN = r"\A *[+-]?\d{1,18} *\z"
_BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"


def parse_time(cell: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, allowing padding, a ``T`` and a trailing ``Z``."""
    return when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))


def parse_number(cell: Column) -> Column:
    """Parse a cell as a 32-bit float, or return null if it fails ``is_number``."""
    return when(is_number(cell), cell.try_cast("float"))


def parse_boolean(cell: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return when(
        cell.isin("true", "false") | cell.rlike(_BOOLEAN_PATTERN),
        cell.try_cast("boolean"),
    )


def parse_text(cell: Column) -> Column:
    """Return the untrimmed text, or null for an empty string."""
    return nullif(cell, lit(""))


def is_number(cell: Column) -> Column:
    """Check whether the cell is an ASCII decimal (optional padding, sign and exponent) that is finite as a float.

    Nearly all cells are plain decimals too short to overflow, and take a fast path that skips the cast.
    """
    return cell.rlike(_PLAIN_NUMBER_PATTERN) | (
        cell.rlike(_NUMBER_PATTERN) & is_finite(cell.try_cast("float"))
    )


def is_integer(cell: Column) -> Column:
    """Check whether the cell is an optionally signed integer of up to 18 digits, which always fits in 64 bits."""
    return cell.rlike(_INTEGER_PATTERN)


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or only spaces."""
    return cell.isNull() | (trim(cell) == "")
