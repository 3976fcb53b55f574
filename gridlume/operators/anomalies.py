"""Anomaly detection for carbon readings: hour-to-hour ramps and monthly outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, median, row_number, trunc, when, year

from gridlume.functions.clock import epoch_hour_to_date
from gridlume.functions.measures import is_finite
from gridlume.operators.current import (
    get_current_daily_arrays,
    hour_start_column,
    explode_hours,
)
from gridlume.operators.timeline import zone_block_window, get_current_with_overlap


def find_largest_ramps(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest hour-to-hour changes in carbon per country and year.

    Spark also applies the rank limit before the shuffle, so each task sends only its own top rows.
    """
    series = get_current_with_overlap(readings, before=1).where(is_finite("carbon"))
    is_consecutive = lag("hour_no").over(zone_block_window()) == col("hour_no") - 1
    ramps = (
        series.withColumn(
            "carbon_before",
            when(is_consecutive, lag("carbon").over(zone_block_window())),
        )
        .where(
            col("own") & col("carbon_before").isNotNull() & col("country").isNotNull()
        )
        .withColumns(
            {
                "year": year(epoch_hour_to_date(col("hour_no"))),
                "ramp": col("carbon").cast("double") - col("carbon_before"),
            }
        )
    )
    rank_window = Window.partitionBy("country", "year").orderBy(
        F.abs("ramp").desc(), "hour_no", "zone_id"
    )
    top_ramps = ramps.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= top_n
    )
    carbon_after = col("carbon").alias("carbon_after")
    return top_ramps.select(
        "country",
        "year",
        "position",
        "zone_id",
        hour_start_column(),
        "carbon_before",
        carbon_after,
        "ramp",
    )


def find_monthly_outliers(readings: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Find carbon readings more than ``tolerance`` median absolute deviations from their zone's monthly median.

    A zone-month has at most 744 current readings, so exact medians are cheap to compute over a single window.
    """
    days = get_current_daily_arrays(readings, "carbon").withColumn(
        "month", trunc("day", "month")
    )
    month_window = Window.partitionBy("zone_id", "month")
    deviation = col("carbon") - col("median_carbon")
    return (
        explode_hours(days.repartition("zone_id", "month"), "carbon")
        .where(is_finite("carbon"))
        .withColumn("median_carbon", median("carbon").over(month_window))
        .withColumn("mad", median(F.abs(deviation)).over(month_window))
        .where((col("mad") > 0) & (F.abs(deviation) > tolerance * col("mad")))
        .select(
            "zone_id",
            hour_start_column(),
            "carbon",
            "median_carbon",
            "mad",
            (deviation / col("mad")).alias("score"),
        )
    )
