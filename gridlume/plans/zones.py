"""Hourly time-series analyses of each zone's current readings."""

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import CLEAN_CFE_THRESHOLD
from gridlume.operators import anomalies, comparisons, hourly, load_shifting, runs
from gridlume.plans import shared_sql as sql
from gridlume.sources import tables

_WITH_CARBON = f"(SELECT * FROM {sql.CURRENT_READINGS} WHERE isfinite(carbon))"


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day and one-week rolling means of carbon intensity per zone.

    Returns one row per current reading, with the count and mean of the finite values in the 24-hour and 168-hour
    windows ending at that reading. The windows are time-based, so missing hours lower the count without extending them.
    """
    return hourly.compute_trailing_means(tables.readings(spark, data_dir))


ROLLING_MEANS_SQL = f"""
SELECT zone_id, hour, count({sql.CARBON}) OVER one_day AS n_day, avg({sql.CARBON}) OVER one_day AS avg_day,
       count({sql.CARBON}) OVER one_week AS n_week, avg({sql.CARBON}) OVER one_week AS avg_week
FROM {sql.CURRENT_READINGS}
WINDOW one_day AS (PARTITION BY zone_id ORDER BY hour RANGE INTERVAL 23 HOUR PRECEDING),
       one_week AS (PARTITION BY zone_id ORDER BY hour RANGE INTERVAL 167 HOUR PRECEDING)"""


def clean_streaks(
    spark: SparkSession, data_dir: str, threshold: float = CLEAN_CFE_THRESHOLD
) -> DataFrame:
    """Find each zone's streaks of consecutive clean-energy hours.

    Returns one row per streak, of any length, in which the carbon-free percentage is at least ``threshold``. A missing
    hour or value ends a streak.
    """
    return runs.find_clean_energy_runs(tables.readings(spark, data_dir), threshold)


CLEAN_STREAKS_SQL = f"""
SELECT zone_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, min(cfe) AS min_cfe,
       avg(cfe) AS avg_cfe
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY hour)) AS run
      FROM {sql.CURRENT_READINGS} WHERE isfinite(cfe) AND cfe >= 80)
GROUP BY zone_id, run"""


def cleanest_daily_window(
    spark: SparkSession, data_dir: str, width: int = 4
) -> DataFrame:
    """Find each day's lowest-carbon window for running a flexible load.

    Returns one row per zone and UTC day that has ``width`` consecutive hours with finite carbon intensity, with the
    start and mean of the lowest-carbon window and the mean of the whole day.
    """
    return load_shifting.find_lowest_carbon_windows(
        tables.readings(spark, data_dir), width
    )


CLEANEST_DAILY_WINDOW_SQL = f"""
SELECT zone_id, day, hour AS window_start, window_avg, day_avg, n_hours FROM (
    SELECT *, avg(carbon) OVER ahead AS window_avg, count(*) OVER ahead AS width,
           avg(carbon) OVER whole AS day_avg, count(*) OVER whole AS n_hours
    FROM {_WITH_CARBON}
    WINDOW whole AS (PARTITION BY zone_id, day),
           ahead AS (PARTITION BY zone_id, day ORDER BY hour RANGE BETWEEN CURRENT ROW AND INTERVAL 3 HOUR FOLLOWING))
WHERE width = 4 QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY window_avg, hour) = 1"""


def load_shift_savings(spark: SparkSession, data_dir: str, width: int = 4) -> DataFrame:
    """Compute the carbon savings from load shifting and how often a fixed start time would be optimal.

    Returns one row per zone and year. ``avg_saving`` is the average difference, in grams per kWh, between the daily
    mean and the mean of the lowest-carbon ``width``-hour window. ``usual_start`` is that window's most frequent UTC
    start hour, and ``usual_start_share`` is the fraction of ``n_days`` on which it starts at that hour.
    """
    return load_shifting.compute_shifting_savings(
        cleanest_daily_window(spark, data_dir, width)
    )


LOAD_SHIFT_SAVINGS_SQL = f"""
SELECT zone_id, year, count(*) AS n_days, avg(day_avg - window_avg) AS avg_saving,
       first(start_hour ORDER BY alike DESC, start_hour) AS usual_start, max(alike) / count(*) AS usual_start_share
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, year, start_hour) AS alike FROM (
    SELECT *, year(day)::INT AS year, hour(window_start)::INT AS start_hour FROM ({CLEANEST_DAILY_WINDOW_SQL})))
GROUP BY zone_id, year"""


def largest_ramps(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Find the largest hour-over-hour changes in carbon intensity per country and year.

    Returns the top ``size`` by absolute change, each within one zone, with the values before and after. A change is
    attributed to the hour, year and country of the later reading.
    """
    return anomalies.find_largest_ramps(tables.readings(spark, data_dir), size)


LARGEST_RAMPS_SQL = f"""
WITH known AS {_WITH_CARBON}
SELECT b.country, b.year,
       (row_number() OVER (PARTITION BY b.country, b.year
                           ORDER BY abs(b.carbon::DOUBLE - a.carbon) DESC, b.hour, b.zone_id))::INT AS position,
       b.zone_id, b.hour, a.carbon AS carbon_before, b.carbon AS carbon_after, b.carbon::DOUBLE - a.carbon AS ramp
FROM known AS a JOIN known AS b ON a.zone_id = b.zone_id AND a.hour + INTERVAL 1 HOUR = b.hour
WHERE b.country IS NOT NULL QUALIFY position <= 10"""


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample carbon readings to at most four per zone and week, roughly preserving the shape of the series.

    Keeps each week's first, last, minimum and maximum current reading; ``roles`` lists which of these apply to a row.
    """
    return hourly.downsample_weekly(tables.readings(spark, data_dir))


DOWNSAMPLE_SERIES_SQL = f"""
SELECT zone_id, week_start, hour, carbon, concat_ws(',',
    if(row_number() OVER (w ORDER BY hour) = 1, 'first', NULL),
    if(row_number() OVER (w ORDER BY hour DESC) = 1, 'last', NULL),
    if(row_number() OVER (w ORDER BY carbon, hour) = 1, 'min', NULL),
    if(row_number() OVER (w ORDER BY carbon DESC, hour) = 1, 'max', NULL)) AS roles
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM {_WITH_CARBON})
WINDOW w AS (PARTITION BY zone_id, week_start) QUALIFY roles <> ''"""


def zone_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's carbon intensity with that of the other zones in its country for the same hour.

    Returns one row per country, zone and year. Uses only current readings with finite carbon intensity, in hours for
    which another zone in the country also has such a reading.
    """
    return comparisons.compare_zones_to_peers(tables.readings(spark, data_dir))


ZONE_VS_COUNTRY_SQL = f"""
SELECT country, zone_id, year, count(*) AS n_hours, avg(carbon) AS avg_own, avg(peers) AS avg_peers,
       avg(abs(carbon - peers)) AS avg_abs_gap
FROM (SELECT *, avg(carbon) OVER (PARTITION BY country, hour
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peers
      FROM {_WITH_CARBON} WHERE country IS NOT NULL)
WHERE peers IS NOT NULL GROUP BY ALL"""
