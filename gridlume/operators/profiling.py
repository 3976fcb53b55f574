"""Data profiling of raw string columns before parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    trim,
    when,
)


def profile_columns(
    lines: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode of each column per ``group_col``.

    Cells are first counted per distinct value, which spreads large groups across tasks and reduces a skewed value
    to one row. All metrics are then computed exactly from those counts.
    """
    value, n = col("value"), col("count")
    value_counts = (
        lines.unpivot(group_col, list(columns), "column_name", "value")
        .groupBy(group_col, "column_name", "value")
        .count()
    )
    mode = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(when(trim(value) == "", n).otherwise(0)).alias("n_blank"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )


def compute_control_totals(
    lines: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows, fully populated rows and characters per key, to reconcile a copy against its source."""
    lengths = [coalesce(length(name), lit(0)).cast("long") for name in columns]
    return lines.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(array_min(array(*lengths)) > 0).alias("n_full"),
        F.sum(sum(lengths)).alias("n_chars"),
    )
