"""Streaming jobs, each reading its input table as a file stream.

A query processes all available data and returns its published output. If ``every`` is set to a trigger interval, such
as "1 minute", it keeps running instead. Rerunning with the same ``destination`` resumes the query and processes only
new files. Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from gridlume.plans import shared_sql as sql
from gridlume.plans.reports import MONTHLY_RANKINGS_SQL
from gridlume.runtime import new_work_folder
from gridlume.sources import tables
from gridlume.streaming.downloads import IncrementalDownloadPipeline
from gridlume.streaming.monitoring import BaselineAlerts, EstimateErrors, ZoneStatus
from gridlume.streaming.reports import LiveRankings, LiveYearlyStats
from gridlume.streaming.standing import CorrectedMeans, FeedUpsert
from gridlume.streaming.windows import DailyMeans, HighCarbonEpisodes, SlidingMeans

_REPORTS = f"""(SELECT * FROM {sql.MESSAGES}
    WHERE NOT withdrawn AND zone_id IS NOT NULL AND ts IS NOT NULL AND isfinite(carbon))"""


def stream_downloads_to_results(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest downloads and publish results in one stream, replacing a file's lines when it is downloaded again.

    Each batch validates its downloads as ``ingest_source_files`` does, updates the ``lines`` table and ``quarantine``,
    and overwrites the files and collections under ``results``. Returns the published yearly statistics and monthly
    means, distinguished by the ``output`` column.
    """
    output_dir = destination or new_work_folder(spark, "downloads-to-results")
    return IncrementalDownloadPipeline(
        tables.stream_source_files(spark, data_dir), output_dir
    ).run(every)


STREAM_DOWNLOADS_TO_RESULTS_SQL = f"""
WITH {sql.INGESTED_LINES},
standing AS (SELECT dataset, country, carbon, cfe, year(ts)::INT AS year, month(ts)::INT AS month
             FROM taken JOIN data_lines USING (file_id) WHERE NOT broken)
{sql.published_statistics_sql("standing")}"""


def stream_yearly_stats(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the yearly statistics (Question 1) as readings arrive.

    Each batch upserts the affected country-years into the ``query_1`` collection. Returns that collection: the rows
    of ``yearly_stats``, each with its reading count.
    """
    output_dir = destination or new_work_folder(spark, "live-yearly-stats")
    return LiveYearlyStats(tables.stream_readings(spark, data_dir), output_dir).run(
        every
    )


STREAM_YEARLY_STATS_SQL = f"""
SELECT country, year, count(*) AS n_rows, {sql.EXTREMES_AND_MEANS} FROM {sql.READINGS} GROUP BY ALL"""


def stream_monthly_rankings(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the monthly rankings (Question 2) as readings arrive.

    Each batch overwrites the four ranking files. Reads them back and returns the same output as ``monthly_rankings``.
    """
    output_dir = destination or new_work_folder(spark, "live-rankings")
    return LiveRankings(tables.stream_readings(spark, data_dir), output_dir).run(every)


STREAM_MONTHLY_RANKINGS_SQL = MONTHLY_RANKINGS_SQL


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert feed messages to maintain the current value for each zone and hour.

    The highest ``message_id`` takes precedence regardless of arrival order. If that message is a withdrawal, the
    zone-hour is deleted from the ``current`` table. Messages missing a zone or timestamp are written to ``quarantine``.
    """
    output_dir = destination or new_work_folder(spark, "feed-upsert")
    return FeedUpsert(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_FEED_UPSERT_SQL = f"""
SELECT zone_id, hour, message_id, country, carbon, cfe, data_estimated FROM {sql.LATEST_MESSAGES} WHERE NOT withdrawn"""


def stream_corrected_means(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly means per country, applying corrections and withdrawals from the feed.

    Only the current value for each zone-hour is included. Each batch publishes the affected months to ``monthly`` and
    deletes any country-month with no remaining values.
    """
    output_dir = destination or new_work_folder(spark, "corrected-means")
    return CorrectedMeans(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_CORRECTED_MEANS_SQL = f"""
SELECT country, year, month, count(*) AS n_readings, {sql.MEANS} FROM {sql.LATEST_MESSAGES}
WHERE NOT withdrawn GROUP BY ALL"""


def stream_daily_means_late(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily means per country, excluding late messages.

    The cutoff is 48 hours after the start of the day. Messages published after it are counted in ``n_late`` and
    written to ``late`` for restatement, but do not affect the means. Withdrawals are ignored.
    """
    output_dir = destination or new_work_folder(spark, "daily-means")
    return DailyMeans(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_DAILY_MEANS_LATE_SQL = f"""
SELECT country, day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg({sql.CARBON}) FILTER (NOT late) AS avg_carbon_intensity, avg({sql.CFE}) FILTER (NOT late) AS avg_cfe
FROM (SELECT *, published_at > day + INTERVAL 48 HOUR AS late
      FROM {sql.MESSAGES} WHERE NOT withdrawn AND ts IS NOT NULL)
GROUP BY ALL"""


def stream_sliding_means(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute mean and peak carbon intensity per zone over 24-hour windows that slide every six hours.

    Returns one row per zone and window. Every message with a finite carbon intensity counts once in each of its four
    windows, even if a later message corrects it.
    """
    output_dir = destination or new_work_folder(spark, "sliding-means")
    return SlidingMeans(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_SLIDING_MEANS_SQL = f"""
SELECT zone_id, day + to_hours(6 * (hour(ts) // 6 - back)) AS window_start, count(*) AS n_messages,
       avg(carbon) AS avg_carbon_intensity, max(carbon) AS max_carbon_intensity
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {_REPORTS}) GROUP BY ALL"""


def stream_high_carbon_episodes(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionise each zone's messages of at least 400 g/kWh into high-carbon episodes.

    Returns one row per episode, in which consecutive messages are at most one hour apart. A late message can merge
    two episodes. Each batch publishes the affected episodes to ``episodes``.
    """
    output_dir = destination or new_work_folder(spark, "episodes")
    return HighCarbonEpisodes(tables.stream_feed(spark, data_dir), output_dir).run(
        every
    )


STREAM_HIGH_CARBON_EPISODES_SQL = f"""
SELECT zone_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_messages, max(carbon) AS peak_carbon
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY zone_id ORDER BY ts) AS episode FROM (
    SELECT *, ts > lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) + INTERVAL 60 MINUTE AS apart
    FROM {_REPORTS} WHERE carbon >= 400))
GROUP BY zone_id, episode"""


def stream_zone_status(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest message from each zone to detect zones that stop reporting.

    A zone is flagged as ``silent`` if its latest event time is more than six hours behind the latest across all
    zones. The ``board`` output is overwritten after each batch.
    """
    output_dir = destination or new_work_folder(spark, "zone-status")
    return ZoneStatus(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_ZONE_STATUS_SQL = f"""
SELECT zone_id, ts AS last_ts, message_id, carbon, cfe, ts < max(ts) OVER () - INTERVAL 6 HOUR AS silent
FROM {sql.MESSAGES} WHERE NOT withdrawn AND zone_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC, message_id DESC) = 1"""


def stream_estimate_errors(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the error of each estimate against the subsequent metered value.

    Returns one row per estimate, joined to the metered message with the lowest ID for the same zone and timestamp
    published within the next 48 hours. ``metered_id`` and ``carbon_error`` are null for unmatched estimates.
    """
    output_dir = destination or new_work_folder(spark, "estimate-errors")
    return EstimateErrors(tables.stream_feed(spark, data_dir), output_dir).run(every)


STREAM_ESTIMATE_ERRORS_SQL = f"""
SELECT e.message_id AS estimate_id, e.zone_id, e.ts, min(m.message_id) AS metered_id,
       arg_min(e.carbon::DOUBLE - m.carbon, m.message_id) AS carbon_error
FROM (FROM {_REPORTS} WHERE data_estimated) AS e LEFT JOIN (FROM {_REPORTS} WHERE NOT data_estimated) AS m
  ON m.zone_id = e.zone_id AND m.ts = e.ts
 AND m.published_at BETWEEN e.published_at AND e.published_at + INTERVAL 48 HOUR
GROUP BY ALL"""


def stream_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit alerts when live carbon intensity deviates from the zone's historical baseline for that hour of day.

    Returns one row per message more than three standard deviations from the baseline mean. A baseline requires at
    least ten stored in-range readings. An alert remains in ``alerts`` even if the value is later corrected.
    """
    output_dir = destination or new_work_folder(spark, "baseline-alerts")
    return BaselineAlerts(
        tables.stream_feed(spark, data_dir),
        output_dir,
        tables.readings(spark, data_dir),
    ).run(every)


STREAM_BASELINE_ALERTS_SQL = f"""
SELECT message_id, zone_id, ts, carbon, baseline_avg, baseline_std
FROM (SELECT *, hour(ts) AS hour_of_day FROM {_REPORTS})
JOIN (SELECT zone_id, hour(ts) AS hour_of_day, avg(carbon) AS baseline_avg, stddev_samp(carbon) AS baseline_std
      FROM {sql.READINGS} WHERE carbon BETWEEN 0 AND 1500
      GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT carbon) > 1) USING (zone_id, hour_of_day)
WHERE abs(carbon - baseline_avg) > 3 * baseline_std"""
