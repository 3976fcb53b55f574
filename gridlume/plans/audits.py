"""Reliability audits for the published figures: source quality, feed latency, overlaps and sensitivity to cleaning."""

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import FOCUS_COUNTRY
from gridlume.functions.measures import is_in_valid_range
from gridlume.operators import provenance
from gridlume.operators.current import current_readings
from gridlume.operators.downloads import get_latest_downloads, parse_downloads
from gridlume.operators.rankings import compare_rankings
from gridlume.operators.statistics import monthly_means
from gridlume.plans import shared_sql as sql
from gridlume.sources import tables


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per source to identify unreliable providers.

    Returns one row per ``data_source`` with its row and zone counts and the fractions of rows that are estimated,
    lack a zone or timestamp, are not aligned to the hour, lack a measure, or have both measures with at least one
    outside its valid range.
    """
    return provenance.score_sources(tables.readings(spark, data_dir))


SOURCE_SCORECARD_SQL = f"""
SELECT data_source, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones,
       count(*) FILTER (data_estimated) / n_rows AS estimated_share,
       count(*) FILTER (zone_id IS NULL OR ts IS NULL) / n_rows AS unlocated_share,
       count(*) FILTER (date_trunc('second', ts) <> hour) / n_rows AS off_hour_share,
       1 - count(*) FILTER (complete) / n_rows AS incomplete_share,
       count(*) FILTER (complete AND NOT plausible) / n_rows AS implausible_share
FROM (SELECT *, isfinite(carbon) AND isfinite(cfe) AS complete, {sql.PLAUSIBLE} AS plausible FROM {sql.READINGS})
GROUP BY data_source"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's publication latency to determine how soon daily figures can be finalised.

    Returns one row per country and event date. ``n_hours`` counts the zone-hours with a value and ``n_metered`` those
    with a metered value. Delays are in hours, from the end of the measured hour to the first message of each kind.
    """
    return provenance.compute_publication_delays(tables.read_feed(spark, data_dir))


FEED_LATENCY_SQL = f"""
SELECT country, day, count(*) AS n_hours, avg(earliest) AS avg_first_delay, count(metered) AS n_metered,
       avg(metered) AS avg_metered_delay, max(metered) AS max_metered_delay
FROM (SELECT country, day, min(delay) AS earliest, min(delay) FILTER (NOT data_estimated) AS metered
      FROM (SELECT *, date_diff('microsecond', hour, published_at) / 3.6e9 - 1 AS delay FROM {sql.MESSAGES})
      WHERE NOT withdrawn AND zone_id IS NOT NULL AND ts IS NOT NULL GROUP BY country, day, zone_id, hour)
GROUP BY ALL"""


def download_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours duplicated across downloads, which ingestion retains and the reports then double-count.

    Returns one row per dataset and zone, based on the lines that ingestion would store. Of its ``n_hours``,
    ``n_shared`` occur in more than one file, and ``n_conflicting`` of those have conflicting values for a measure.
    """
    return provenance.find_file_overlaps(
        parse_downloads(get_latest_downloads(tables.source_files(spark, data_dir)))
    )


DOWNLOAD_OVERLAPS_SQL = f"""
WITH {sql.INGESTED_LINES}
SELECT dataset, zone_id, count(*) AS n_hours, count(*) FILTER (n_files > 1) AS n_shared,
       count(*) FILTER (n_files > 1 AND differs) AS n_conflicting, max(gap) FILTER (n_files > 1) AS max_carbon_gap
FROM (SELECT dataset, zone_id, count(DISTINCT file_id) AS n_files, max(carbon)::DOUBLE - min(carbon) AS gap,
             count(DISTINCT carbon) > 1 OR count(DISTINCT cfe) > 1 AS differs
      FROM taken JOIN data_lines USING (file_id) WHERE NOT broken AND zone_id IS NOT NULL AND ts IS NOT NULL
      GROUP BY dataset, zone_id, date_trunc('hour', ts))
GROUP BY ALL"""


def ranking_sensitivity(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Measure how duplicate, superseded and out-of-range readings affect a country's monthly rankings.

    The four rankings are computed from all rows, as published, and again from only the current readings with both
    measures in their valid range. Returns one row per ranking and month in the top five of either version, with its
    mean and position in both. The cleaned values are null if cleaning removes all of the month's readings.
    """
    readings = tables.readings(spark, data_dir)
    cleaned = current_readings(readings).where(
        is_in_valid_range("carbon") & is_in_valid_range("cfe")
    )
    return compare_rankings(
        published=monthly_means(readings, country),
        cleaned=monthly_means(cleaned, country),
    )


RANKING_SENSITIVITY_SQL = f"""
WITH monthly AS (
    SELECT 'published' AS version, year, month, {sql.MEANS} FROM {sql.READINGS} WHERE country = 'Italy' GROUP BY ALL
    UNION ALL
    SELECT 'cleaned', year, month, {sql.MEANS} FROM {sql.CURRENT_READINGS} WHERE country = 'Italy' AND {sql.PLAUSIBLE}
    GROUP BY ALL),
placed AS ({sql.rank_months_sql("monthly", within="version,")})
SELECT p.ranking, p.year, p.month, p.position AS published_position, p.mean AS published_mean,
       c.position AS cleaned_position, c.mean AS cleaned_mean
FROM (FROM placed WHERE version = 'published') AS p LEFT JOIN (FROM placed WHERE version = 'cleaned') AS c
  ON p.ranking = c.ranking AND p.year = c.year AND p.month = c.month
WHERE least(p.position, c.position) <= 5"""
