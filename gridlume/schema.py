"""Column names for readings and the mappings between them.

Each column has a short name, used throughout the library; a header, used in CSV; and a sanitised form of that
header, used in Avro and Parquet, whose field names cannot contain spaces or punctuation.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Maps each short name to its header in the source CSV files.
HEADERS = {
    "ts": "Datetime (UTC)",
    "country": "Country",
    "zone_id": "Zone id",
    "carbon": "Carbon intensity gCO₂eq/kWh (direct)",
    "cfe": "Carbon-free energy percentage (CFE%)",
    "renewable_percentage": "Renewable percentage",
    "data_source": "Data source",
    "data_estimated": "Data estimated",
}
REQUIRED_COLUMNS = ("ts", "country", "carbon", "cfe")

# Names of the two measures in output columns, such as ``avg_carbon_intensity``.
MEASURES = {"carbon": "carbon_intensity", "cfe": "cfe"}

BYTE_ORDER_MARK = "\ufeff"
INVALID_NAME_CHAR_PATTERN = "[^A-Za-z0-9_]"


def sanitize(header: str) -> str:
    """Replace each character that is invalid in a stored field name with an underscore."""
    return re.sub(INVALID_NAME_CHAR_PATTERN, "_", header)


_SHORT_NAMES = {
    alias.lower(): name
    for name, header in HEADERS.items()
    for alias in (name, header, sanitize(header), MEASURES.get(name, name))
}


def _short_name(column: str) -> str | None:
    """Look up a column's short name, ignoring the BOM that Spark's CSV reader can leave on the first header."""
    return _SHORT_NAMES.get(column.removeprefix(BYTE_ORDER_MARK).lower())


def with_short_names(
    rows: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Rename known columns to their short names, matching any alias case-insensitively; others pass through.

    Raises ``ValueError`` unless every required column occurs exactly once.
    """
    names = [_short_name(column) or column for column in rows.columns]
    for name in required:
        if names.count(name) != 1:
            reason = "occurs more than once" if name in names else "is absent"
            raise ValueError(
                f"required column {HEADERS.get(name, name)!r} {reason}; found {rows.columns}"
            )
    return rows.toDF(*names)


def with_csv_headers(rows: DataFrame) -> DataFrame:
    """Rename known columns to the source's original headers."""
    return rows.toDF(
        *(HEADERS.get(_short_name(column), column) for column in rows.columns)
    )


def with_stored_names(rows: DataFrame) -> DataFrame:
    """Rename all columns to their sanitised headers. Raises ``ValueError`` if the resulting names collide."""
    names = [sanitize(header) for header in with_csv_headers(rows).columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"columns collide once sanitised: {rows.columns}")
    return rows.toDF(*names)
