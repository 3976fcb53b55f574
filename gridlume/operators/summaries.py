"""Mergeable summaries: the count, sum, min and max of each measure.

Fine-grained summaries roll up to exact statistics at any coarser grain, so the readings are scanned once and
downstream steps (roll-ups, joins to the country list, multiple outputs) process few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, try_divide

from gridlume.functions.measures import finite_or_null
from gridlume.functions.rows import explode_variants
from gridlume.schema import MEASURES


def summarise(
    readings: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Summarise each measure's finite values per key, adding ``n_rows`` and any ``extra_aggs``."""
    measure_aggs = [
        agg_func(finite_or_null(measure)).alias(f"{prefix}_{measure}")
        for measure in MEASURES
        for prefix, agg_func in (
            ("n", count),
            ("sum", F.sum),
            ("min", F.min),
            ("max", F.max),
        )
    ]
    extra_cols = [agg.alias(name) for name, agg in extra_aggs.items()]
    return readings.groupBy(*keys).agg(
        count("*").alias("n_rows"), *measure_aggs, *extra_cols
    )


def total(name: str) -> Column:
    """Sum a count column across summaries, keeping its name."""
    return F.sum(name).alias(name)


def _merged_mean(measure: str) -> Column:
    return try_divide(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}")).alias(
        f"avg_{MEASURES[measure]}"
    )


def merged_means() -> list[Column]:
    """Return aggregates for the mean of both measures across summaries, weighting every reading equally."""
    return [_merged_mean(measure) for measure in MEASURES]


def merged_extremes_and_means() -> list[Column]:
    """Minimum, maximum and mean of both measures over merged summaries."""
    return [
        statistic
        for measure, label in MEASURES.items()
        for statistic in (
            F.min(f"min_{measure}").alias(f"min_{label}"),
            F.max(f"max_{measure}").alias(f"max_{label}"),
            _merged_mean(measure),
        )
    ]


def summarise_by_day(readings: DataFrame) -> DataFrame:
    """Summarise readings per country and UTC day."""
    return summarise(
        readings.where(col("ts").isNotNull()),
        "country",
        col("ts").cast("date").alias("day"),
    )


def roll_up_days(daily: DataFrame) -> DataFrame:
    """Roll up the output of ``summarise_by_day`` to per-country statistics at day, month, year and all-time grain."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
        "all": lit(None).cast("date"),
    }
    periods = explode_variants(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily.select("*", periods)
        .groupBy("country", "grain", "period_start")
        .agg(total("n_carbon"), total("n_cfe"), *merged_extremes_and_means())
    )
