"""Country-level analyses: distributions, yearly trends and cross-country comparisons."""

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import COMPARED_COUNTRIES
from gridlume.operators import comparisons, distribution, geography, progress
from gridlume.operators.rankings import rank_months
from gridlume.operators.statistics import (
    compute_monthly_means_by_country,
    drop_missing_country_or_time,
)
from gridlume.plans import shared_sql as sql
from gridlume.sources import tables

_LISTED = f"(SELECT * FROM {sql.READINGS_WITH_COUNTRY_AND_TIME} JOIN countries USING (country))"
_WITH_CARBON = (
    f"(SELECT * FROM {sql.READINGS_WITH_COUNTRY_AND_TIME} WHERE isfinite(carbon))"
)
_BY_MEASURE = f"""(SELECT * FROM (
    SELECT *, unnest(['carbon', 'cfe']) AS measure, unnest([carbon, cfe]) AS value FROM {sql.READINGS_WITH_COUNTRY_AND_TIME}
) WHERE isfinite(value))"""
_HOURLY = (
    f"(SELECT country, hour, avg(carbon) AS carbon FROM {_WITH_CARBON} GROUP BY ALL)"
)


def rankings_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rankings (Question 2) for all countries in one pass.

    Returns one row per country, ranking and position. Unlike ``monthly_rankings``, this excludes a month from any
    ranking for which its mean is null, and drops readings without a timestamp.
    """
    monthly_means = compute_monthly_means_by_country(
        drop_missing_country_or_time(tables.readings(spark, data_dir))
    )
    return rank_months(monthly_means, within=["country"], skip_missing=True)


RANKINGS_ALL_COUNTRIES_SQL = f"""
WITH monthly AS (SELECT country, year, month, {sql.MEANS} FROM {sql.READINGS_WITH_COUNTRY_AND_TIME} GROUP BY ALL)
SELECT country, ranking, position, year, month, avg_carbon_intensity, avg_cfe
FROM ({sql.top_months_sql("monthly", within="country,", keep="mean IS NOT NULL")})"""


def yearly_extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone and timestamp of each yearly minimum and maximum.

    Returns one row per country, year and extreme, with the earliest reading at that value and the number of distinct
    records tied for it.
    """
    return distribution.find_extreme_readings(tables.readings(spark, data_dir))


YEARLY_EXTREME_HOURS_SQL = f"""
SELECT country, year, side || '_' || measure AS extreme, value, first(record_id ORDER BY ts, record_id) AS record_id,
       min(ts) AS ts, first(zone_id ORDER BY ts, record_id) AS zone_id, count(DISTINCT record_id) AS n_reached
FROM (SELECT * FROM (SELECT *, unnest(['min', 'max']) AS side FROM {_BY_MEASURE})
      WINDOW w AS (PARTITION BY country, year, measure)
      QUALIFY value = if(side = 'min', min(value) OVER w, max(value) OVER w))
GROUP BY country, year, side, measure, value"""


def yearly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact spread of both measures per country and year.

    One row per country, year and measure, with the quartiles and the 95th percentile, interpolated between
    neighbouring values, and the sample standard deviation.
    """
    return distribution.compute_exact_percentiles(tables.readings(spark, data_dir))


YEARLY_PERCENTILES_SQL = f"""
SELECT country, year, measure, count(*) AS n_values,
       quantile_cont(value::DOUBLE, 0.25) AS p25, quantile_cont(value::DOUBLE, 0.5) AS p50,
       quantile_cont(value::DOUBLE, 0.75) AS p75, quantile_cont(value::DOUBLE, 0.95) AS p95,
       stddev_samp(value) AS std_dev
FROM {_BY_MEASURE} GROUP BY ALL"""


def carbon_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of a country's readings per year at or above each carbon intensity level.

    Returns one row per country, year and non-empty band of 25 g/kWh. Band -1 holds negative values, and band 60 holds
    values of 1500 and above.
    """
    return distribution.compute_duration_curve(tables.readings(spark, data_dir))


CARBON_DURATION_CURVE_SQL = f"""
SELECT *, sum(n_values) OVER (PARTITION BY country, year ORDER BY band DESC)
          / sum(n_values) OVER (PARTITION BY country, year) AS share_at_or_above
FROM (SELECT country, year, least(greatest(floor(carbon::DOUBLE / 25), -1), 60)::INT AS band, count(*) AS n_values
      FROM {_WITH_CARBON} GROUP BY ALL)"""


def carbon_cfe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in carbon intensity (g/kWh) per percentage point of carbon-free share.

    Fits a least-squares regression per country and year on the readings with both measures. The slope and intercept
    are null if the share is constant, and ``r_squared`` is null if either measure is constant.
    """
    return distribution.fit_carbon_to_cfe(tables.readings(spark, data_dir))


CARBON_CFE_FIT_SQL = f"""
SELECT country, year, count(*) AS n_readings,
       if(count(DISTINCT cfe) > 1, regr_slope(carbon, cfe), NULL) AS slope,
       if(count(DISTINCT cfe) > 1, regr_intercept(carbon, cfe), NULL) AS intercept,
       if(count(DISTINCT cfe) > 1 AND count(DISTINCT carbon) > 1, corr(carbon, cfe) ** 2, NULL) AS r_squared
FROM {_WITH_CARBON} WHERE isfinite(cfe) GROUP BY ALL"""


def carbon_free_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's carbon-free share into renewables and other sources, such as nuclear power.

    Returns one row per country and year, based on the readings with both shares between 0 and 100. The three means
    are percentages that sum to 100. Readings whose renewable share exceeds their carbon-free share are counted
    separately and excluded from the means.
    """
    return distribution.split_carbon_free_share(tables.readings(spark, data_dir))


CARBON_FREE_MIX_SQL = f"""
SELECT country, year, count(*) FILTER (sound) AS n_readings, count(*) FILTER (NOT sound) AS n_contradictory,
       avg(renewable_percentage) FILTER (sound) AS avg_renewable,
       avg(cfe) FILTER (sound) - avg_renewable AS avg_other_carbon_free, 100 - avg(cfe) FILTER (sound) AS avg_fossil
FROM (SELECT *, renewable_percentage <= cfe AS sound FROM {sql.READINGS_WITH_COUNTRY_AND_TIME})
WHERE cfe BETWEEN 0 AND 100 AND renewable_percentage BETWEEN 0 AND 100 GROUP BY country, year"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly carbon intensity with the same month of the previous year.

    Returns one row per country, year and month, with the monthly mean, the prior-year mean for that month, their
    ratio, and the year-to-date mean including that month.
    """
    return progress.compare_year_over_year(tables.readings(spark, data_dir))


_MONTHLY_CARBON = f"""(SELECT country, year, month, avg(carbon) AS mean, sum(carbon) AS total, count(*) AS n
    FROM {_WITH_CARBON} GROUP BY ALL)"""

YEAR_OVER_YEAR_SQL = f"""
WITH monthly AS {_MONTHLY_CARBON}
SELECT m.country, m.year, m.month, m.mean AS avg_carbon_intensity, p.mean AS prior_avg,
       m.mean / nullif(p.mean, 0) AS ratio, sum(m.total) OVER w / sum(m.n) OVER w AS ytd_avg
FROM monthly AS m LEFT JOIN monthly AS p ON p.country = m.country AND p.year = m.year - 1 AND p.month = m.month
WINDOW w AS (PARTITION BY m.country, m.year ORDER BY m.month)"""


def country_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by yearly mean carbon intensity and report their changes in rank.

    Only countries in the ``countries`` table are included. Rank 1 has the lowest intensity, and ties share a rank.
    ``places_gained`` is relative to the previous calendar year.
    """
    return progress.rank_countries_by_carbon(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir)
    )


COUNTRY_LEAGUE_TABLE_SQL = f"""
WITH places AS (
    SELECT year, country, avg(carbon) AS avg_carbon_intensity,
           (rank() OVER (PARTITION BY year ORDER BY avg(carbon)))::INT AS place
    FROM {_LISTED} WHERE isfinite(carbon) GROUP BY year, country)
SELECT c.*, p.place AS prior_place, p.place - c.place AS places_gained
FROM places AS c LEFT JOIN places AS p ON p.country = c.country AND p.year = c.year - 1"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust monthly carbon intensity so that winter months do not dominate the rankings.

    Returns one row per country and month. ``trend`` is a centred 12-month moving average and requires six months on
    either side. ``seasonal`` is the calendar month's mean deviation from the trend, and ``adjusted`` is the observed
    mean minus ``seasonal``.
    """
    return progress.decompose_monthly_carbon(tables.readings(spark, data_dir))


SEASONAL_DECOMPOSITION_SQL = f"""
WITH monthly AS (SELECT *, year * 12 + month AS number FROM {_MONTHLY_CARBON}),
trended AS (
    SELECT m.country, m.year, m.month, m.mean AS observed,
           if(count(*) = 13, sum(o.mean / if(abs(o.number - m.number) = 6, 24, 12)), NULL) AS trend
    FROM monthly AS m JOIN monthly AS o ON o.country = m.country AND abs(o.number - m.number) <= 6 GROUP BY ALL)
SELECT *, avg(observed - trend) OVER (PARTITION BY country, month) AS seasonal, observed - seasonal AS adjusted
FROM trended"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly means at the zone, country, grid region and world levels.

    ``level`` identifies each row's aggregation level; finer-grained keys are null. Only countries in the
    ``countries`` table are included, and readings are weighted equally at every level.
    """
    return geography.roll_up_regions(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir)
    )


REGION_ROLLUP_SQL = f"""
SELECT CASE grouping(grid_region, country, zone_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'country' WHEN 3 THEN 'region'
            ELSE 'world' END AS level,
       year, grid_region, country, zone_id, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones, {sql.MEANS}
FROM {_LISTED} GROUP BY year, ROLLUP (grid_region, country, zone_id)"""


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How both measures move through a country's day, on weekdays and at weekends.

    One row per listed country, kind of day and local hour. Local time is UTC plus the country's fixed offset;
    countries without one are left out.
    """
    return geography.compute_local_hour_stats(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir)
    )


LOCAL_HOUR_PROFILE_SQL = f"""
SELECT country, isodow(local_ts) >= 6 AS weekend, hour(local_ts)::INT AS local_hour, count(*) AS n_rows,
       {sql.EXTREMES_AND_MEANS}
FROM (SELECT *, ts + to_minutes(utc_offset_minutes) AS local_ts FROM {_LISTED} WHERE utc_offset_minutes IS NOT NULL)
GROUP BY ALL"""


def country_pair_gap(
    spark: SparkSession,
    data_dir: str,
    first: str = COMPARED_COUNTRIES[0],
    second: str = COMPARED_COUNTRIES[1],
) -> DataFrame:
    """Compute the difference in carbon intensity between two countries over the hours that both report.

    Readings are first averaged per country and hour. Returns one row per year and month, with all shared hours
    weighted equally.
    """
    return comparisons.compute_monthly_carbon_difference(
        tables.readings(spark, data_dir), first, second
    )


COUNTRY_PAIR_GAP_SQL = f"""
WITH hourly AS {_HOURLY}
SELECT year(hour)::INT AS year, month(hour)::INT AS month, count(*) AS n_hours, avg(a.carbon) AS avg_first,
       avg(b.carbon) AS avg_second, min(a.carbon - b.carbon) AS min_gap, max(a.carbon - b.carbon) AS max_gap,
       avg(a.carbon - b.carbon) AS avg_gap
FROM hourly AS a JOIN hourly AS b USING (hour) WHERE a.country = 'Italy' AND b.country = 'Sweden' GROUP BY ALL"""


def country_correlations(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute pairwise correlations of carbon intensity between countries.

    Returns one row per pair from the ``countries`` table with at least ``min_hours`` hours in common, with the Pearson
    correlation of their hourly means over those hours. The correlation is null if either series is constant.
    """
    return comparisons.compute_correlations(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir), min_hours
    )


COUNTRY_CORRELATIONS_SQL = f"""
WITH hourly AS (SELECT * FROM {_HOURLY} SEMI JOIN countries USING (country))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_hours,
       if(min(a.carbon) < max(a.carbon) AND min(b.carbon) < max(b.carbon),
          corr(a.carbon, b.carbon), NULL) AS correlation
FROM hourly AS a JOIN hourly AS b ON a.hour = b.hour AND a.country < b.country GROUP BY ALL HAVING count(*) >= 24"""
