"""Table maintenance queries for duplicates, corrections, withdrawals and new downloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridlume.functions.clock import instant
from gridlume.functions.measures import mean_aggregates
from gridlume.jobs.ledger import DownloadIngestor
from gridlume.jobs.merge import (
    PublishedYearlyStats,
    ReadingStore,
    get_current_hourly_readings,
)
from gridlume.operators import revisions, summaries
from gridlume.operators.current import (
    get_current_readings_with_counts,
    hour_start_column,
)
from gridlume.plans import shared_sql as sql
from gridlume.runtime import new_work_folder
from gridlume.sources import tables
from gridlume.sources.formats import save_table
from gridlume.sources.yearly_store import STORED_COLUMNS, YearlyStore


def dedupe_readings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate readings, keeping the latest row for each zone and hour.

    The latest row is kept even if it lacks values that an older row has. ``n_rows`` and ``n_versions`` count the rows
    and distinct records before deduplication. Writes the ``current`` table and reads it back.
    """
    current = get_current_readings_with_counts(tables.readings(spark, data_dir)).select(
        "zone_id",
        hour_start_column(),
        "record_id",
        "country",
        "carbon",
        "cfe",
        "n_rows",
        "n_versions",
    )
    return save_table(
        current, f"{destination or new_work_folder(spark, 'dedupe')}/current"
    )


DEDUPE_READINGS_SQL = f"""
SELECT zone_id, hour, record_id, country, carbon, cfe, n_rows, n_versions FROM {sql.CURRENT_READINGS}
JOIN (SELECT zone_id, hour, count(*) AS n_rows, count(DISTINCT record_id) AS n_versions
      FROM {sql.READINGS} GROUP BY ALL) USING (zone_id, hour)"""


def partitioned_store(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    reloaded_year: int = 2024,
) -> DataFrame:
    """Write readings partitioned by year and country, then overwrite one year with exact duplicates removed.

    Partitions for other years are not rewritten. Returns the resulting row count, time range and means for each
    country and year.
    """
    readings = tables.readings(spark, data_dir)
    store = YearlyStore(
        spark, f"{destination or new_work_folder(spark, 'yearly-store')}/readings"
    )
    store.replace(readings)
    store.reload_year(readings.select(*STORED_COLUMNS).distinct(), reloaded_year)
    ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return (
        store.read()
        .groupBy("country", "year")
        .agg(count("*").alias("n_rows"), *ts_bounds, *mean_aggregates())
    )


PARTITIONED_STORE_SQL = f"""
SELECT country, year, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, {sql.MEANS}
FROM (SELECT * FROM {sql.READINGS} QUALIFY year IS DISTINCT FROM 2024 OR row_number() OVER (PARTITION BY record_id) = 1)
GROUP BY ALL"""


def resumable_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    first_run_until: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Return the download ledger after three ingestion runs: an initial load, a catch-up and a no-op.

    One row per download, with the run that recorded it. Downloads of the same file name are compared in fetch order
    and marked ``failed``, ``new``, ``unchanged`` or ``changed``. The latest new or changed download is current, and its
    body is stored in the ``landing`` table.
    """
    files = tables.source_files(spark, data_dir)
    ingestor = DownloadIngestor(spark, destination or new_work_folder(spark, "intake"))
    for available_files in (
        files.where(col("fetched_at") < instant(first_run_until)),
        files,
        files,
    ):
        ingestor.run(available_files)
    return ingestor.ledger.read().select(
        "file_id", "dataset", "file_name", "run_no", "status", "is_current"
    )


RESUMABLE_INGEST_SQL = """
WITH judged AS (
    SELECT *, CASE WHEN body IS NULL THEN 'failed' WHEN before IS NULL THEN 'new'
                   WHEN body = before THEN 'unchanged' ELSE 'changed' END AS status
    FROM (SELECT *, lag(body IGNORE NULLS) OVER (PARTITION BY dataset, file_name ORDER BY fetched_at, file_id) AS before
          FROM source_files))
SELECT file_id, dataset, file_name, CASE WHEN fetched_at < '2023-01-01' THEN 1 ELSE 2 END AS run_no, status,
       status IN ('new', 'changed') AND 1 = row_number() OVER (
           PARTITION BY dataset, file_name, status IN ('new', 'changed') ORDER BY fetched_at DESC, file_id DESC
       ) AS is_current
FROM judged"""


def merge_feed(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the feed into the stored current readings.

    The latest message for each zone-hour upserts or deletes its reading. Returns one row per remaining zone-hour, with
    an ``outcome`` of kept, updated or inserted. Messages without a zone or timestamp are written to ``quarantine``.
    """
    store = ReadingStore(spark, destination or new_work_folder(spark, "reading-store"))
    store.load(tables.readings(spark, data_dir))
    store.merge(tables.read_feed(spark, data_dir))
    return store.read()


MERGE_FEED_SQL = f"""
WITH stored AS {sql.CURRENT_READINGS}, latest AS {sql.LATEST_MESSAGES}
SELECT zone_id, hour, country, carbon, cfe, data_estimated, 'kept' AS outcome
FROM stored ANTI JOIN latest USING (zone_id, hour)
UNION ALL
SELECT zone_id, hour, m.country, m.carbon, m.cfe, m.data_estimated, if(record_id IS NULL, 'inserted', 'updated')
FROM latest AS m LEFT JOIN stored USING (zone_id, hour) WHERE NOT withdrawn"""


def incremental_yearly_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish yearly statistics for the current readings, then refresh them incrementally from the feed.

    Only country-years that gain or lose a reading through the feed are rewritten. Each is recomputed and marked
    ``touched``, or deleted if it has no readings left.
    """
    output_dir = destination or new_work_folder(spark, "yearly-refresh")
    current = save_table(
        get_current_hourly_readings(tables.readings(spark, data_dir)),
        f"{output_dir}/current",
        partition_by=["year"],
    )
    yearly_stats = PublishedYearlyStats(spark, f"{output_dir}/yearly")
    yearly_stats.publish(current)
    yearly_stats.refresh(current, tables.read_feed(spark, data_dir))
    return yearly_stats.read()


INCREMENTAL_YEARLY_REFRESH_SQL = f"""
WITH affected AS (
    SELECT country, year FROM {sql.CURRENT_READINGS} SEMI JOIN {sql.LATEST_MESSAGES} USING (zone_id, hour)
    UNION SELECT country, year FROM {sql.LATEST_MESSAGES} WHERE NOT withdrawn)
SELECT *, EXISTS (FROM affected AS a WHERE a.country IS NOT DISTINCT FROM s.country AND a.year = s.year) AS touched
FROM (SELECT country, year(hour)::INT AS year, count(*) AS n_readings, {sql.EXTREMES_AND_MEANS}
      FROM ({MERGE_FEED_SQL}) GROUP BY ALL) AS s"""


def revision_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the feed, with a validity interval for each version of a zone-hour.

    One row per state change, numbered in publication order. A withdrawal creates its own version, and messages that
    change nothing are skipped. Writes the ``history`` table and reads it back.
    """
    history = revisions.build_version_history(tables.read_feed(spark, data_dir))
    return save_table(
        history, f"{destination or new_work_folder(spark, 'revisions')}/history"
    )


REVISION_HISTORY_SQL = f"""
WITH states AS (
    SELECT zone_id, hour, message_id, published_at, withdrawn,
           if(withdrawn, NULL, {sql.CARBON}) AS carbon, if(withdrawn, NULL, {sql.CFE}) AS cfe
    FROM {sql.MESSAGES} WHERE zone_id IS NOT NULL AND ts IS NOT NULL),
changes AS (
    SELECT * FROM states WINDOW before AS (PARTITION BY zone_id, hour ORDER BY published_at, message_id)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER before OR carbon IS DISTINCT FROM lag(carbon) OVER before
         OR cfe IS DISTINCT FROM lag(cfe) OVER before)
SELECT zone_id, hour, (row_number() OVER w)::INT AS version, message_id, withdrawn, carbon, cfe,
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY zone_id, hour ORDER BY published_at, message_id)"""


def monthly_means_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Compare point-in-time monthly carbon means with their latest restated values.

    One row per country, year and month. The ``then`` columns use messages published up to ``as_of``, and the ``final``
    columns use all messages. Both take the latest message per zone-hour and exclude it if it is a withdrawal.
    """
    return revisions.compare_monthly_means_as_of(
        tables.read_feed(spark, data_dir), as_of
    )


MONTHLY_MEANS_AS_OF_SQL = f"""
SELECT country, year, month, count(*) FILTER (early) AS n_then, avg({sql.CARBON}) FILTER (early) AS avg_carbon_then,
       count(*) FILTER (NOT early) AS n_final, avg({sql.CARBON}) FILTER (NOT early) AS avg_carbon_final
FROM (SELECT *, true AS early FROM {sql.latest_messages_sql("published_at <= '2025-01-01'")}
      UNION ALL SELECT *, false FROM {sql.LATEST_MESSAGES})
WHERE NOT withdrawn GROUP BY ALL"""


def partials_rollup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compute daily, monthly, yearly and all-time statistics per country from a single scan of the readings.

    Daily partial aggregates (count, sum, min and max) are written to ``daily``, and every ``grain`` is rolled up from
    that table. Readings are weighted equally at every grain.
    """
    daily = summaries.summarise_by_day(tables.readings(spark, data_dir))
    return summaries.roll_up_days(
        save_table(daily, f"{destination or new_work_folder(spark, 'summaries')}/daily")
    )


PARTIALS_ROLLUP_SQL = f"""
SELECT country, grain, period_start, count({sql.CARBON}) AS n_carbon, count({sql.CFE}) AS n_cfe,
       {sql.EXTREMES_AND_MEANS}
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
             unnest([day, make_date(year, month, 1), make_date(year, 1, 1), NULL]) AS period_start
      FROM {sql.READINGS} WHERE ts IS NOT NULL)
GROUP BY ALL"""
