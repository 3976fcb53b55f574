"""Data quality checks for malformed lines, misspelt countries, missing hours and implausible values."""

from pyspark.sql import Column, DataFrame, SparkSession

from gridlume.operators import anomalies, coverage, hourly, runs, validation
from gridlume.operators.copies import find_duplicate_zone_groups
from gridlume.operators.country_names import fuzzy_match_countries
from gridlume.operators.profiling import profile_columns
from gridlume.operators.revisions import reconcile
from gridlume.plans import shared_sql as sql
from gridlume.runtime import new_work_folder
from gridlume.sources import quarantine, tables
from gridlume.sources.formats import save_table


def _judged(
    lines: DataFrame, rejection_reasons: Column, destination: str | None
) -> DataFrame:
    """Validate lines, write typed valid rows and quarantined rows to separate partitions, and read both back."""
    path = f"{destination or new_work_folder(lines.sparkSession, 'validation')}/lines"
    return save_table(
        validation.validate_lines(lines, rejection_reasons),
        path,
        partition_by=[quarantine.STATUS_COLUMN],
    )


def validate_raw_readings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate raw lines and return the invalid ones with all their rejection reasons.

    The reasons are ``bad_ts``, ``no_country``, ``no_zone``, ``bad_carbon`` and ``bad_cfe``, or just ``header`` for a
    header row found in the data. All lines are written under ``lines``: valid ones with typed columns, invalid ones
    with their original values.
    """
    validated = _judged(
        tables.raw_readings(spark, data_dir),
        validation.load_rejection_reasons(),
        destination,
    )
    return quarantine.get_quarantined_rows(validated).select(
        "line_id", "dataset", "reasons"
    )


VALIDATE_RAW_READINGS_SQL = f"""
SELECT * FROM (
    SELECT line_id, dataset, CASE WHEN ts_cell = 'Datetime (UTC)' THEN 'header' ELSE concat_ws(',',
        if(ts IS NULL, 'bad_ts', NULL), if(trim(country, ' ') <> '', NULL, 'no_country'),
        if(trim(zone_id, ' ') <> '', NULL, 'no_zone'), if(carbon BETWEEN 0 AND 1500, NULL, 'bad_carbon'),
        if(cfe BETWEEN 0 AND 100, NULL, 'bad_cfe')) END AS reasons
    FROM {sql.PARSED_LINES})
WHERE reasons <> ''"""


def cleaned_yearly_stats(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compute yearly statistics (question 1) after validation and deduplication, using canonical country names.

    Valid lines have a timestamp, a zone and both measures in range; the rest are quarantined under ``lines``. The
    latest valid line per zone and hour is kept and attributed to its dataset's country. Returns one row per country
    and year, including the share of estimated readings.
    """
    lines = validation.with_estimate_flag(tables.raw_readings(spark, data_dir))
    valid = quarantine.get_valid_rows(
        _judged(lines, validation.report_rejection_reasons(), destination)
    )
    return validation.compute_reported_yearly_stats(
        valid, tables.countries(spark, data_dir)
    )


CLEANED_YEARLY_STATS_SQL = f"""
SELECT country, year, count(*) AS n_readings, count(*) FILTER (data_estimated = 'true') / count(*) AS estimated_share,
       {sql.EXTREMES_AND_MEANS}
FROM (SELECT * EXCLUDE (country) FROM {sql.PARSED_LINES}
      WHERE ts IS NOT NULL AND zone_id <> '' AND carbon BETWEEN 0 AND 1500 AND cfe BETWEEN 0 AND 100
      QUALIFY line_id = max(line_id) OVER (PARTITION BY dataset, zone_id, hour))
LEFT JOIN (SELECT dataset, min(country) AS country FROM countries GROUP BY ALL) USING (dataset)
GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each raw dataset for missing values, cardinality and length.

    One row per dataset and string column, with exact null, blank and distinct counts, the maximum length and the most
    frequent value. Values are neither trimmed nor parsed.
    """
    lines = tables.scan_table(spark, data_dir, "raw_readings")
    return profile_columns(lines, "dataset", lines.drop("line_id", "dataset").columns)


COLUMN_PROFILE_SQL = """
SELECT dataset, column_name, sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS n_blank, count(value) AS n_distinct,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT dataset, column_name, value, count(*) AS n
      FROM raw_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, dataset))))
      GROUP BY ALL)
GROUP BY ALL"""


def resolve_country_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Build a lookup table that fuzzy-matches each country spelling in the readings to its canonical name.

    Names match within a Levenshtein distance of ``max_edits`` after normalising case, spacing and Unicode form. Returns
    one row per spelling, with its reading count. Country and distance are null for unmatched spellings.
    """
    return fuzzy_match_countries(
        tables.readings(spark, data_dir), tables.countries(spark, data_dir), max_edits
    )


def _normalise_name_sql(name: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({name})), ' '), ' +', ' ', 'g')"


# DuckDB computes edit distance on bytes, so the characters of each pair are first mapped to single-byte codes.
RESOLVE_COUNTRY_NAMES_SQL = f"""
WITH spellings AS (SELECT country AS spelling, count(*) AS n_rows FROM readings WHERE country IS NOT NULL GROUP BY ALL),
letters AS (
    SELECT *, list_distinct(a || b) AS alphabet FROM (
        SELECT spelling, country, regexp_extract_all({_normalise_name_sql("spelling")}, '(?s).') AS a,
               regexp_extract_all({_normalise_name_sql("country")}, '(?s).') AS b
        FROM spellings, countries)),
distances AS (
    SELECT spelling, country, levenshtein(
        coalesce(array_to_string(list_transform(a, lambda c: chr(list_position(alphabet, c))), ''), ''),
        coalesce(array_to_string(list_transform(b, lambda c: chr(list_position(alphabet, c))), ''), '')
    )::INT AS distance FROM letters)
SELECT spelling, n_rows, country, distance FROM spellings LEFT JOIN (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, country <> spelling, country) = 1
) USING (spelling)"""


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly completeness per month, to identify means based on sparse data.

    One row per zone and month of the reporting years, including months without readings. An hour is present if it has
    any row, and usable if at least one row has both measures. ``extra_rows`` counts the rows beyond one per hour.
    """
    return coverage.compute_monthly_completeness(tables.readings(spark, data_dir))


HOURLY_COMPLETENESS_SQL = f"""
SELECT zone_id, year, month, (24 * day(last_day(make_date(year, month, 1))))::INT AS expected_hours,
       count(DISTINCT hour) AS present_hours,
       count(DISTINCT hour) FILTER (isfinite(carbon) AND isfinite(cfe)) AS usable_hours,
       count(hour) - present_hours AS extra_rows, usable_hours / expected_hours AS completeness
FROM (SELECT zone_id, (2021 + i // 12)::INT AS year, (i % 12 + 1)::INT AS month
      FROM (SELECT DISTINCT zone_id FROM readings WHERE zone_id IS NOT NULL), range(48) AS months(i))
LEFT JOIN {sql.READINGS} USING (zone_id, year, month) GROUP BY zone_id, year, month"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each zone's readings that need backfilling.

    One row per run of consecutive hours with no rows, between the zone's first and last reading.
    """
    return coverage.find_outages(tables.readings(spark, data_dir))


READING_GAPS_SQL = f"""
SELECT zone_id, before + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', before, hour) - 1 AS n_hours
FROM (SELECT *, lag(hour) OVER (PARTITION BY zone_id ORDER BY hour) AS before FROM {sql.CURRENT_READINGS})
WHERE date_diff('hour', before, hour) > 1"""


def fill_short_gaps(spark: SparkSession, data_dir: str, longest: int = 6) -> DataFrame:
    """Linearly interpolate carbon values across short gaps in each zone's time series.

    One row per hour without a finite carbon value, for gaps of at most ``longest`` consecutive hours that have a known
    value on both sides.
    """
    return hourly.interpolate_gaps(tables.readings(spark, data_dir), longest)


FILL_SHORT_GAPS_SQL = f"""
SELECT zone_id, before + to_hours(step) AS hour, low + (high - low) * step / (n + 1) AS carbon, n::INT AS gap_hours
FROM (SELECT *, unnest(range(1, n + 1)) AS step FROM (
    SELECT zone_id, lag(hour) OVER w AS before, lag(carbon::DOUBLE) OVER w AS low, carbon::DOUBLE AS high,
           date_diff('hour', lag(hour) OVER w, hour) - 1 AS n
    FROM {sql.CURRENT_READINGS} WHERE isfinite(carbon) WINDOW w AS (PARTITION BY zone_id ORDER BY hour))
    WHERE n BETWEEN 1 AND 6)"""


def stuck_values(spark: SparkSession, data_dir: str, shortest: int = 6) -> DataFrame:
    """Detect stuck meters by finding runs of hours with a constant carbon value.

    One row per run of at least ``shortest`` consecutive current readings. Runs at zero are excluded, since a fully
    carbon-free grid can legitimately stay at zero.
    """
    return runs.find_stuck_runs(tables.readings(spark, data_dir), shortest)


STUCK_VALUES_SQL = f"""
SELECT zone_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, carbon
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY zone_id, carbon ORDER BY hour)) AS run
      FROM {sql.CURRENT_READINGS} WHERE isfinite(carbon) AND carbon <> 0)
GROUP BY zone_id, carbon, run HAVING count(*) >= 6"""


def carbon_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 5.0
) -> DataFrame:
    """Find carbon intensity outliers within each zone and month.

    One row per current reading more than ``tolerance`` median absolute deviations (``mad``) from the monthly median.
    ``score`` is the signed deviation in units of ``mad``. A month with a ``mad`` of zero has no outliers.
    """
    return anomalies.find_monthly_outliers(tables.readings(spark, data_dir), tolerance)


CARBON_OUTLIERS_SQL = f"""
SELECT zone_id, hour, carbon, median_carbon, mad, (carbon - median_carbon) / mad AS score
FROM (SELECT *, median(abs(carbon - median_carbon)) OVER (PARTITION BY zone_id, year, month) AS mad FROM (
    SELECT *, median(carbon::DOUBLE) OVER (PARTITION BY zone_id, year, month) AS median_carbon
    FROM {sql.CURRENT_READINGS} WHERE isfinite(carbon)))
WHERE mad > 0 AND abs(carbon - median_carbon) > 5 * mad"""


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the current readings per zone, as a dry run of the merge.

    Every zone-hour in the current readings or the feed's latest messages is counted once: as withdrawn, store-only,
    feed-only, equal or different. Non-finite values are compared as nulls.
    """
    return reconcile(
        tables.readings(spark, data_dir), tables.read_feed(spark, data_dir)
    )


RECONCILE_FEED_SQL = f"""
SELECT zone_id, count(*) FILTER (withdrawn) AS n_withdrawn, count(*) FILTER (message_id IS NULL) AS n_store_only,
       count(*) FILTER (NOT withdrawn AND record_id IS NULL) AS n_feed_only,
       count(*) FILTER (paired AND same) AS n_equal, count(*) FILTER (paired AND NOT same) AS n_different,
       max(gap) FILTER (paired AND NOT same) AS max_carbon_gap
FROM (SELECT zone_id, withdrawn, message_id, record_id, NOT withdrawn AND record_id IS NOT NULL AS paired,
             {sql.finite_or_null("s.carbon")} IS NOT DISTINCT FROM {sql.finite_or_null("m.carbon")}
             AND {sql.finite_or_null("s.cfe")} IS NOT DISTINCT FROM {sql.finite_or_null("m.cfe")} AS same,
             {sql.finite_or_null("abs(s.carbon::DOUBLE - m.carbon)")} AS gap
      FROM {sql.CURRENT_READINGS} AS s FULL JOIN {sql.LATEST_MESSAGES} AS m USING (zone_id, hour))
GROUP BY zone_id"""


def copied_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones that share duplicated data and so must not be treated as independent sources.

    Two zones are linked if they have the same non-constant series of 24 finite carbon values on any day. Groups are the
    connected components of these links. Returns one row per zone, with its group's smallest ``zone_id`` and size.
    """
    return find_duplicate_zone_groups(tables.readings(spark, data_dir))


COPIED_ZONE_GROUPS_SQL = f"""
WITH RECURSIVE days AS (
    SELECT zone_id, day, list(carbon ORDER BY hour) AS series FROM {sql.CURRENT_READINGS} WHERE isfinite(carbon)
    GROUP BY ALL HAVING count(*) = 24 AND min(carbon) < max(carbon)),
links AS (SELECT DISTINCT a.zone_id AS here, b.zone_id AS there FROM days AS a JOIN days AS b USING (day, series)),
reach(zone_id, other) AS (
    SELECT DISTINCT zone_id, zone_id FROM {sql.CURRENT_READINGS}
    UNION SELECT zone_id, there FROM reach JOIN links ON other = here)
SELECT zone_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY zone_id"""
