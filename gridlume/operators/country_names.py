"""Fuzzy matching of country spellings against the reference list."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sequence,
    struct,
    substr,
    trim,
    when,
)


def _normalise_name(name: Column) -> Column:
    """Normalise a name's Unicode form, case and spacing."""

    # Spark has no Unicode normalisation. This runs once per distinct name, not per reading.
    @pandas_udf("string")
    def to_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return regexp_replace(trim(lower(to_nfc(name))), " +", " ")


def _pieces(names: DataFrame, text_col: str, max_edits: int, slack: int) -> DataFrame:
    """Split ``text_col`` into ``max_edits + 1`` even segments for each target ``length`` within ``slack`` of its own.

    Each segment (``piece``) is also extracted at offsets of up to ``slack`` characters to the left and right.
    """
    n_segments = max_edits + 1
    length = col("length")
    segment_index = col("piece_no")
    start, end = (
        floor(length * bound / n_segments).cast("int")
        for bound in (segment_index, segment_index + 1)
    )
    return (
        names.withColumn(
            "length",
            explode(sequence(F.length(text_col) - slack, F.length(text_col) + slack)),
        )
        .withColumn("piece_no", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("start", explode(sequence(start - slack, start + slack)))
        .where((length >= 0) & (col("start") >= 0))
        .withColumn("piece", substr(text_col, col("start") + 1, end - start))
        .drop("start")
    )


def fuzzy_match_countries(
    readings: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each distinct spelling with its row count and the closest reference country within ``max_edits``, if any.

    Within that edit distance, at least one of the reference name's ``max_edits + 1`` segments stays intact and near
    its original position (the Pass-Join filter of Li, Deng, Wang and Feng). An equi-join on segments therefore finds
    every match without a cross join. Ties go to an exact match, then to the lexicographically smallest name.
    """
    spellings = (
        readings.where(col("country").isNotNull())
        .groupBy(col("country").alias("spelling"))
        .agg(count("*").alias("n_rows"))
        .withColumn("folded_spelling", _normalise_name(col("spelling")))
    )
    reference_names = countries.select(
        "country", _normalise_name(col("country")).alias("folded_country")
    )
    candidates = _pieces(spellings, "folded_spelling", max_edits, slack=max_edits).join(
        _pieces(reference_names, "folded_country", max_edits, slack=0),
        ["length", "piece_no", "piece"],
        "left",
    )
    distance = col("distance")
    sort_key = struct(
        distance, (col("country") != col("spelling")).alias("differs"), "country"
    )
    best_match = F.min(when(distance <= max_edits, sort_key))
    return (
        candidates.withColumn(
            "distance", levenshtein("folded_spelling", "folded_country")
        )
        .groupBy("spelling", "n_rows")
        .agg(
            best_match["country"].alias("country"),
            best_match["distance"].alias("distance"),
        )
    )
