"""How countries' carbon intensity develops over months and years.

The windows here run over means, one row per country and month or year, never over readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rank, try_divide, when

from gridlume.functions.clock import to_month_index
from gridlume.functions.measures import is_finite
from gridlume.operators.statistics import drop_missing_country_or_time


def _mean_carbon(readings: DataFrame, *period_cols: str) -> DataFrame:
    grouped = (
        drop_missing_country_or_time(readings)
        .where(is_finite("carbon"))
        .groupBy("country", *period_cols)
    )
    return grouped.agg(
        avg("carbon").alias("mean"), F.sum("carbon").alias("sum"), count("*").alias("n")
    )


def compare_year_over_year(readings: DataFrame) -> DataFrame:
    """Compare each month's mean carbon intensity with the same month of the prior year and the year-to-date mean."""
    prior_avg = F.max("mean").over(
        Window.partitionBy("country", "month").orderBy("year").rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("country", "year").orderBy("month")
    return (
        _mean_carbon(readings, "year", "month")
        .repartition("country")
        .select(
            "country",
            "year",
            "month",
            col("mean").alias("avg_carbon_intensity"),
            prior_avg.alias("prior_avg"),
            try_divide("mean", prior_avg).alias("ratio"),
            (F.sum("sum").over(ytd_window) / F.sum("n").over(ytd_window)).alias(
                "ytd_avg"
            ),
        )
    )


def rank_countries_by_carbon(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank the listed countries by ascending mean carbon intensity per year, with the year-over-year rank change."""
    prior_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _mean_carbon(readings, "year")
        .join(countries, "country", "left_semi")
        .select("year", "country", col("mean").alias("avg_carbon_intensity"))
        .withColumn(
            "place",
            rank().over(Window.partitionBy("year").orderBy("avg_carbon_intensity")),
        )
        .withColumn("prior_place", F.max("place").over(prior_year_window))
        .withColumn("places_gained", col("prior_place") - col("place"))
    )


def decompose_monthly_carbon(readings: DataFrame) -> DataFrame:
    """Apply classical additive seasonal decomposition to each country's monthly carbon intensity.

    The trend is a centred 13-month moving average. Its endpoints are the same calendar month, so each has half weight.
    """
    observed = col("observed")
    month_window = Window.partitionBy("country").orderBy(
        to_month_index(col("year"), col("month"))
    )
    window_13m = month_window.rangeBetween(-6, 6)
    window_11m = month_window.rangeBetween(-5, 5)
    centred_mean = (
        F.sum(observed).over(window_13m) + F.sum(observed).over(window_11m)
    ) / 24
    return (
        _mean_carbon(readings, "year", "month")
        .select("country", "year", "month", col("mean").alias("observed"))
        .withColumn("trend", when(count("*").over(window_13m) == 13, centred_mean))
        .withColumn(
            "seasonal",
            avg(observed - col("trend")).over(Window.partitionBy("country", "month")),
        )
        .withColumn("adjusted", observed - col("seasonal"))
    )
