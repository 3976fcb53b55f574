"""Standard reports: yearly statistics, monthly means, rankings, result publishing and dashboards."""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlume.defaults import (
    COMPARED_COUNTRIES,
    COMPARED_DATASETS,
    DATABASE,
    FOCUS_COUNTRY,
    FOCUS_DATASET,
    MONTHLY_RESULT,
    YEARLY_RESULT,
)
from gridlume.jobs.analysis import compare_formats
from gridlume.jobs.publish import publish, read_results, read_statistics
from gridlume.jobs.run_times import export_run_times, summarise_run_times
from gridlume.jobs.serve import monthly_dashboard, yearly_dashboard
from gridlume.operators import dashboards, statistics
from gridlume.operators.prepare import prepare_text
from gridlume.operators.rankings import rank_months
from gridlume.plans import shared_sql as sql
from gridlume.runtime import materialise, new_work_folder
from gridlume.schema import REQUIRED_COLUMNS
from gridlume.sources import quarantine, tables
from gridlume.sources.datasets import write_datasets
from gridlume.sources.documents import JsonFolderStore
from gridlume.sources.formats import FORMATS

_log = logging.getLogger(__name__)


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: the lowest, highest and mean value of both measures per country and year.

    One row per country and UTC year, sorted by both with nulls first. All stored rows take part, so a repeated or
    corrected hour counts more than once, and implausible values are not screened out. ``cleaned_yearly_stats`` is the
    version that does both.
    """
    return statistics.yearly_stats(tables.readings(spark, data_dir)).orderBy(
        "country", "year"
    )


YEARLY_STATS_SQL = f"""
SELECT country, year, {sql.EXTREMES_AND_MEANS} FROM {sql.READINGS}
GROUP BY ALL ORDER BY country NULLS FIRST, year NULLS FIRST"""


def monthly_means(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute the monthly means of both measures for one country (the input to question 2).

    One row per year and month in which the country has readings. Readings without a timestamp are grouped into one
    additional row with a null year and month.
    """
    return statistics.monthly_means(tables.readings(spark, data_dir), country)


MONTHLY_MEANS_SQL = f"SELECT year, month, {sql.MEANS} FROM {sql.READINGS} WHERE country = 'Italy' GROUP BY ALL"


def monthly_rankings(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return one country's top five and bottom five months by each measure (question 2).

    One row per ``ranking`` and ``position``. ``ca`` and ``cd`` sort the rows of ``monthly_means`` by carbon,
    ascending and descending; ``cfea`` and ``cfed`` do the same by carbon-free share. Null means sort lowest, and ties
    are broken by the earlier month.
    """
    return rank_months(monthly_means(spark, data_dir, country))


MONTHLY_RANKINGS_SQL = f"""
SELECT ranking, position, year, month, avg_carbon_intensity, avg_cfe FROM ({sql.top_months_sql(f"({MONTHLY_MEANS_SQL})")})"""


def yearly_stats_strict(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Question 1 with every figure resting on the same readings: those that have both measures.

    One row per country and year, with the count and the sums behind the means, so that results can be merged later.
    The other readings are written to ``quarantine`` with the measure they lack.
    """
    output_dir = destination or new_work_folder(spark, "yearly-stats-strict")
    readings = tables.readings(spark, data_dir)
    complete = quarantine.quarantine_invalid_rows(
        readings, statistics.incomplete_reading_reasons(), f"{output_dir}/quarantine"
    )
    return statistics.compute_strict_stats(complete, ["country", "year"])


YEARLY_STATS_STRICT_SQL = f"""
SELECT country, year, count(*) AS n_readings, sum(carbon) AS sum_carbon, sum(cfe) AS sum_cfe, {sql.EXTREMES_AND_MEANS}
FROM {sql.READINGS} WHERE isfinite(carbon) AND isfinite(cfe) GROUP BY ALL"""


def monthly_means_strict(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    dataset: str = FOCUS_DATASET,
) -> DataFrame:
    """Monthly means of one raw dataset, over the lines in which both measures can be read.

    One row per year and month, with the number of lines behind both means. The dataset alone selects the lines; their
    country cell is not looked at. The other lines are written to ``quarantine`` with their original cells.
    """
    output_dir = destination or new_work_folder(spark, "monthly-means-strict")
    lines = tables.raw_readings(spark, data_dir).where(col("dataset") == dataset)
    parsed = prepare_text(
        quarantine.with_original_values(lines, REQUIRED_COLUMNS),
        keep=["line_id", "original"],
    )
    complete = quarantine.quarantine_invalid_rows(
        parsed, statistics.incomplete_reading_reasons(), f"{output_dir}/quarantine"
    )
    monthly = statistics.compute_strict_stats(complete, ["year", "month"])
    return monthly.select(
        "year", "month", "n_readings", "avg_carbon_intensity", "avg_cfe"
    )


MONTHLY_MEANS_STRICT_SQL = f"""
SELECT year, month, count(*) AS n_readings, {sql.MEANS} FROM {sql.PARSED_LINES}
WHERE dataset = 'italy' AND carbon IS NOT NULL AND cfe IS NOT NULL GROUP BY ALL"""


def monthly_rankings_strict(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    dataset: str = FOCUS_DATASET,
) -> DataFrame:
    """Compute monthly rankings (question 2) using only raw lines that have both measures.

    Ranks the output of ``monthly_means_strict`` by the same rules as ``monthly_rankings``.
    """
    return rank_months(monthly_means_strict(spark, data_dir, destination, dataset))


MONTHLY_RANKINGS_STRICT_SQL = f"""
SELECT ranking, position, year, month, n_readings, avg_carbon_intensity, avg_cfe
FROM ({sql.top_months_sql(f"({MONTHLY_MEANS_STRICT_SQL})")})"""


def publish_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run the reporting pipeline end to end, from raw lines to result files and dashboard collections.

    The lines are written under ``data`` as one CSV dataset per country. The publish job reads those and overwrites,
    under ``results``, the folders ``query_1`` (yearly statistics), ``query_2`` (the focus dataset's monthly means)
    and the four rankings, plus the two collections. Returns the rows of all six folders, labelled by ``output``.
    """
    output_dir = destination or new_work_folder(spark, "publish-results")
    write_datasets(
        tables.raw_readings(spark, data_dir).drop("line_id"),
        f"{output_dir}/data",
        "csv",
    )
    # The datasets were just written from the table, so a missing dataset can only mean it has no rows.
    publish(spark, f"{output_dir}/data", f"{output_dir}/results", allow_absent=True)
    return read_results(spark, f"{output_dir}/results")


_RESULT_COLUMNS = """output, position, country, year, month,
    min_carbon_intensity, max_carbon_intensity, avg_carbon_intensity, min_cfe, max_cfe, avg_cfe"""

PUBLISH_RESULTS_SQL = f"""
WITH lines AS {sql.PARSED_LINES},
monthly AS (SELECT year, month, {sql.MEANS} FROM lines WHERE dataset = 'italy' GROUP BY ALL)
SELECT {_RESULT_COLUMNS} FROM (
    SELECT 'query_1' AS output, country, year, {sql.EXTREMES_AND_MEANS} FROM lines GROUP BY country, year
    UNION ALL BY NAME SELECT 'query_2' AS output, * FROM monthly
    UNION ALL BY NAME SELECT ranking AS output, * FROM ({sql.top_months_sql("monthly")}))"""


def publish_named_datasets(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    datasets: Sequence[str] = COMPARED_DATASETS,
) -> DataFrame:
    """Publish the given datasets and show that the results are preserved when later runs fail on a missing dataset.

    All lines are written under ``data`` as CSV. The first run publishes ``datasets``, using the first as the focus
    dataset. The second requests them as Avro and the third requests a nonexistent dataset, so both fail. Returns the
    yearly statistics and monthly means under ``results`` after each run, with its ``run_no`` and ``status``.
    """
    output_dir = destination or new_work_folder(spark, "named-datasets")
    source_dir = f"{output_dir}/data"
    results_dir = f"{output_dir}/results"
    write_datasets(
        tables.raw_readings(spark, data_dir).drop("line_id"), source_dir, "csv"
    )

    def publish_and_snapshot(
        run_no: int, dataset_names: Sequence[str], file_format: str
    ) -> DataFrame:
        status = "published"
        try:
            publish(spark, source_dir, results_dir, file_format, datasets=dataset_names)
        except FileNotFoundError as exc:
            _log.warning("run %d failed: %s", run_no, exc)
            status = "failed"
        run_columns = lit(run_no).alias("run_no"), lit(status).alias("status")
        return materialise(
            read_statistics(spark, results_dir).select(*run_columns, "*")
        )

    runs = [
        (datasets, "csv"),
        (datasets, "avro"),
        ([datasets[-1], f"absent-{uuid.uuid4().hex}"], "csv"),
    ]
    return reduce(
        DataFrame.unionByName,
        [publish_and_snapshot(run_no, *run) for run_no, run in enumerate(runs, 1)],
    )


PUBLISH_NAMED_DATASETS_SQL = f"""
WITH lines AS (FROM {sql.PARSED_LINES} WHERE dataset IN ('italy', 'sweden'))
SELECT unnest([1, 2, 3]) AS run_no, unnest(['published', 'failed', 'failed']) AS status, *
FROM ({sql.published_statistics_sql("lines")}) WHERE (SELECT count(DISTINCT dataset) FROM lines) = 2"""


def analysis_by_format(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Run both questions against each storage format to show that the results are identical.

    A copy of the readings is written in each format, read back and prepared. Returns, for each ``format``, the yearly
    statistics (output ``query_1``) and the four rankings. Columns that do not apply to an output are null.
    """
    output_dir = destination or new_work_folder(spark, "analysis-by-format")
    return compare_formats(tables.readings(spark, data_dir), output_dir, formats)


ANALYSIS_BY_FORMAT_SQL = f"""
SELECT unnest(['csv', 'avro', 'parquet']) AS format, {_RESULT_COLUMNS} FROM (
    SELECT 'query_1' AS output, * FROM ({YEARLY_STATS_SQL})
    UNION ALL BY NAME SELECT ranking AS output, * FROM ({MONTHLY_RANKINGS_SQL}))"""


def dashboard_yearly_series(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    countries: Sequence[str] = COMPARED_COUNTRIES,
) -> DataFrame:
    """Build the time series for the yearly dashboard, which compares countries.

    Writes the yearly statistics of all countries to the ``query_1`` collection and reads the data points from it: one
    per ``panel`` (carbon or cfe), country (the ``label``) and year, timestamped 1 January.
    """
    store = JsonFolderStore(destination or new_work_folder(spark, "documents"))
    store.write(
        statistics.yearly_stats(tables.readings(spark, data_dir)), YEARLY_RESULT
    )
    return yearly_dashboard(spark, store, countries)


DASHBOARD_YEARLY_SERIES_SQL = f"""
SELECT unnest(['carbon', 'cfe']) AS panel, country AS label, make_timestamp(year, 1, 1, 0, 0, 0) AS timestamp,
       unnest([avg_carbon_intensity, avg_cfe]) AS value
FROM ({YEARLY_STATS_SQL}) WHERE country IN ('Italy', 'Sweden')"""


def dashboard_monthly_series(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    country: str = FOCUS_COUNTRY,
) -> DataFrame:
    """Build the time series for the monthly dashboard, which tracks one country.

    Writes the country's monthly means to the ``query_2`` collection and reads the data points from it: one per
    ``panel`` (carbon or cfe) and month, timestamped on the first of the month. A null mean gives a null-valued point.
    """
    store = JsonFolderStore(destination or new_work_folder(spark, "documents"))
    store.write(monthly_means(spark, data_dir, country), MONTHLY_RESULT)
    return monthly_dashboard(spark, store)


DASHBOARD_MONTHLY_SERIES_SQL = f"""
SELECT unnest(['carbon', 'cfe']) AS panel, unnest(['carbon intensity', '']) AS label,
       make_timestamp(year, month, 1, 0, 0, 0) AS timestamp, unnest([avg_carbon_intensity, avg_cfe]) AS value
FROM ({MONTHLY_MEANS_SQL})"""


def series_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country's yearly and monthly means within the dashboard time ranges.

    One row per ``grain`` (year or month), country and period that starts within the range for that grain. Means always
    cover the full period, even if it ends after the range.
    """
    return dashboards.get_series_in_range(tables.readings(spark, data_dir))


SERIES_TIME_RANGE_SQL = f"""
SELECT grain, country, date_trunc(grain, ts)::TIMESTAMP AS timestamp, {sql.MEANS}
FROM (SELECT *, unnest(['year', 'month']) AS grain FROM {sql.READINGS_WITH_COUNTRY_AND_TIME})
WHERE CASE grain WHEN 'year' THEN date_trunc(grain, ts) BETWEEN '2020-07-05 12:00:00' AND '2025-06-29 12:00:00'
                 ELSE date_trunc(grain, ts) BETWEEN '2021-01-01' AND '2024-12-01' END
GROUP BY ALL"""


def append_result_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    database: str = DATABASE,
    collection: str = "monthly_means",
    handover_year: int = 2023,
) -> DataFrame:
    """Write monthly means to a collection, overwrite it with the historical years, then append the recent years.

    Both periods include ``handover_year``. Append mode does not deduplicate, so that year's documents appear twice.
    Returns the contents of the collection.
    """
    store = JsonFolderStore(
        destination or new_work_folder(spark, "documents"), database
    )
    documents = materialise(
        statistics.compute_monthly_means_by_country(tables.readings(spark, data_dir))
    )
    year = col("year")
    store.write(documents, collection)
    store.write(documents.where(year.isNull() | (year <= handover_year)), collection)
    store.write(documents.where(year >= handover_year), collection, mode="append")
    return store.read(spark, collection, documents.schema)


APPEND_RESULT_DOCUMENTS_SQL = f"""
WITH monthly AS (SELECT country, year, month, {sql.MEANS} FROM {sql.READINGS} GROUP BY ALL)
SELECT * FROM monthly WHERE year IS NULL OR year <= 2023 UNION ALL SELECT * FROM monthly WHERE year >= 2023"""


def run_times_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the measured load and execution times to a single CSV file for use in a spreadsheet.

    Overwrites the ``times`` folder and reads it back.
    """
    return export_run_times(
        spark,
        tables.run_times(spark, data_dir),
        destination or new_work_folder(spark, "run-times"),
    )


RUN_TIMES_EXPORT_SQL = (
    "SELECT query_no, tipo, formato, load_time, exec_time FROM run_times"
)


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's run times across formats and run types.

    One row per question, run type and format. ``slowdown`` is 1 for the question's fastest variant.
    """
    return summarise_run_times(tables.run_times(spark, data_dir))


RUN_TIME_SUMMARY_SQL = """
SELECT *, (avg_load_time + avg_exec_time)
          / nullif(min(avg_load_time + avg_exec_time) OVER (PARTITION BY query_no), 0) AS slowdown
FROM (SELECT query_no, tipo, formato, count(*) AS n_runs, avg(load_time) AS avg_load_time,
             min(exec_time) AS min_exec_time, avg(exec_time) AS avg_exec_time, stddev_samp(exec_time) AS std_exec_time
      FROM run_times GROUP BY ALL)"""
