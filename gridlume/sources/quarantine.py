"""Quarantine handling: invalid rows are written out with their rejection reasons, never dropped silently.

``reasons`` is a string column, as returned by ``concat_matching_labels``, that is empty for valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from gridlume.sources.formats import write_files

STATUS_COLUMN = "verdict"
_VALID = "valid"
_QUARANTINED = "quarantined"


def find_invalid_rows(df: DataFrame, reasons: Column) -> DataFrame:
    """Return the rows that fail validation, with a ``reasons`` column."""
    return df.withColumn("reasons", reasons).where(col("reasons") != "")


def quarantine_invalid_rows(df: DataFrame, reasons: Column, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the invalid rows and return the valid rows."""
    write_files(find_invalid_rows(df, reasons), path, "parquet")
    return df.where(reasons == "")


def with_original_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy raw column values into an ``original`` struct before casting, for use by ``with_validation_status``."""
    return raw_df.withColumn("original", struct(*columns))


def with_validation_status(typed_df: DataFrame, reasons: Column) -> DataFrame:
    """Mark each row as valid or quarantined; ``original`` and ``reasons`` are null for valid rows.

    Writing the result partitioned by ``STATUS_COLUMN`` yields the valid and quarantined rows as sibling folders from
    a single parse and in a single commit, so together they always account for every input row.
    """
    is_invalid = col("reasons") != ""
    return typed_df.withColumn("reasons", reasons).withColumns(
        {
            STATUS_COLUMN: when(is_invalid, _QUARANTINED).otherwise(_VALID),
            "original": when(is_invalid, col("original")),
            "reasons": when(is_invalid, col("reasons")),
        }
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``with_validation_status``."""
    return validated_df.where(col(STATUS_COLUMN) == _VALID).drop(
        STATUS_COLUMN, "original", "reasons"
    )


def get_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows from the output of ``with_validation_status``."""
    return validated_df.where(col(STATUS_COLUMN) == _QUARANTINED).drop(STATUS_COLUMN)
