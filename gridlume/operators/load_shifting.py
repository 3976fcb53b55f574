"""Daily lowest-carbon windows and the savings from shifting flexible loads into them."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    get,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    year,
)

from gridlume.functions.clock import (
    HOURS_PER_DAY,
    date_to_epoch_hour,
    epoch_hour_to_timestamp,
)
from gridlume.functions.days import count_non_null, null_unless, sum_non_null
from gridlume.functions.measures import is_finite
from gridlume.operators.current import get_current_daily_arrays


def find_lowest_carbon_windows(readings: DataFrame, width: int = 4) -> DataFrame:
    """Find the ``width`` consecutive hours with the lowest mean carbon per zone and UTC day (earliest on ties)."""

    def compute_window_mean(start: Column) -> Column:
        return (
            reduce(
                add,
                (
                    get("values", start + offset).cast("double")
                    for offset in range(width)
                ),
            )
            / width
        )

    start_hours = sequence(lit(0), lit(HOURS_PER_DAY - width))
    days = get_current_daily_arrays(readings, "carbon").withColumns(
        {
            "means": null_unless(
                transform(start_hours, compute_window_mean), is_finite
            ),
            "known": null_unless("values", is_finite),
        }
    )
    min_mean = array_min("means")
    return days.where(min_mean.isNotNull()).select(
        "zone_id",
        "day",
        epoch_hour_to_timestamp(
            date_to_epoch_hour(col("day")) + array_position("means", min_mean) - 1
        ).alias("window_start"),
        min_mean.alias("window_avg"),
        (sum_non_null("known") / count_non_null("known")).alias("day_avg"),
        count_non_null("known").alias("n_hours"),
    )


def compute_shifting_savings(windows: DataFrame) -> DataFrame:
    """Compute the mean g/kWh saved per zone and year by ``find_lowest_carbon_windows`` versus the daily average.

    ``usual_start`` is the most frequent UTC start hour (earliest on ties).
    """
    n_days = col("n_days")
    hour = col("start_hour")
    start_hour_stats = windows.groupBy(
        "zone_id", year("day").alias("year"), F.hour("window_start").alias("start_hour")
    ).agg(
        count("*").alias("n_days"),
        F.sum(col("day_avg") - col("window_avg")).alias("saved"),
    )
    return start_hour_stats.groupBy("zone_id", "year").agg(
        F.sum(n_days).alias("n_days"),
        (F.sum("saved") / F.sum(n_days)).alias("avg_saving"),
        max_by(hour, struct(n_days, -hour)).alias("usual_start"),
        (F.max(n_days) / F.sum(n_days)).alias("usual_start_share"),
    )
