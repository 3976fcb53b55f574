"""Split a column of downloaded CSV content into lines and fields.

Spark's CSV reader expects the same header in all files and silently repairs unclosed quotes. Each download has its
own header and malformed lines must be reported, so the content is parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from gridlume.schema import BYTE_ORDER_MARK

_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_FIRST_LINE_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]+?)(?:\r?\n|\z)"


def split_lines(body: Column) -> Column:
    """Split a body into non-empty lines, stripping the byte-order mark. LF or CRLF ends a line, even inside quotes."""
    text = when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def extract_first_line(body: Column) -> Column:
    """Return the first element of ``split_lines(body)``, or null, without splitting the whole body."""
    return nullif(regexp_extract(body, _FIRST_LINE_PATTERN, 1), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Fields keep their quotes; see ``unquote``."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line has an odd number of double quotes."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
