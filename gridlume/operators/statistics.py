"""Yearly statistics and monthly means of prepared readings.

Each aggregation needs one scan and one shuffle of partial aggregates, so skew towards one country does not increase
the merge cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count

from gridlume.functions.measures import (
    min_max_mean_aggregates,
    is_complete,
    is_missing,
    mean_aggregates,
)
from gridlume.functions.rows import concat_matching_labels
from gridlume.schema import MEASURES


def yearly_stats(readings: DataFrame, *also: Column) -> DataFrame:
    """Minimum, maximum and mean of both measures per country and year, after the aggregates in ``also``."""
    return readings.groupBy("country", "year").agg(*also, *min_max_mean_aggregates())


def monthly_means(readings: DataFrame, country: str | None = None) -> DataFrame:
    """Compute the mean of both measures per year and month, optionally filtered to one country."""
    if country is not None:
        readings = readings.where(col("country") == country)
    return readings.groupBy("year", "month").agg(*mean_aggregates())


def compute_monthly_means_by_country(readings: DataFrame, *also: Column) -> DataFrame:
    """Compute the ``also`` aggregates, followed by the mean of both measures, per country, year and month."""
    return readings.groupBy("country", "year", "month").agg(*also, *mean_aggregates())


def drop_missing_country_or_time(readings: DataFrame) -> DataFrame:
    """Drop readings with a null country or timestamp."""
    return readings.where(col("country").isNotNull() & col("ts").isNotNull())


def incomplete_reading_reasons() -> Column:
    """Return the quarantine reasons for a reading that lacks a measure required by ``compute_strict_stats``."""
    return concat_matching_labels(
        {f"no_{measure}": is_missing(measure) for measure in MEASURES}
    )


def compute_strict_stats(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each measure's sum, min, max and mean over the same set of readings, counted in ``n_readings``.

    The job fails if a reading is missing either measure. The assertion is applied as a filter, so it runs regardless
    of which columns the caller selects.
    """
    assertion = assert_true(
        is_complete(), "strict statistics need both measures of a reading"
    )
    n_readings = count("*")
    statistics = [
        statistic
        for measure, label in MEASURES.items()
        for statistic in (
            F.min(measure).alias(f"min_{label}"),
            F.max(measure).alias(f"max_{label}"),
            (F.sum(measure) / n_readings).alias(f"avg_{label}"),
        )
    ]
    sums = [F.sum(measure).alias(f"sum_{measure}") for measure in MEASURES]
    return (
        readings.where(assertion.isNull())
        .groupBy(*keys)
        .agg(n_readings.alias("n_readings"), *sums, *statistics)
    )
