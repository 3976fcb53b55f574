"""Ingestion queries that load readings from downloads, CSV files and stored datasets into the prepared table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gridlume.jobs.ingest import ingest
from gridlume.operators import downloads
from gridlume.operators.prepare import (
    union_by_name,
    prepare,
    prepare_text,
    with_published_names,
)
from gridlume.operators.profiling import compute_control_totals
from gridlume.operators.statistics import yearly_stats
from gridlume.plans import shared_sql as sql
from gridlume.runtime import run_concurrently, new_work_folder
from gridlume.schema import REQUIRED_COLUMNS, with_short_names
from gridlume.sources import datasets, tables
from gridlume.sources.formats import FORMATS


def ingest_source_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest downloads into country datasets in CSV, Avro and Parquet, and return a report per dataset.

    Uses the latest download with a body for each file name. A file is accepted if its name ends in ``.csv`` and each
    required header occurs exactly once. Its lines are written to ``data``, with malformed values stored as nulls.
    Rejected files and lines with an unclosed quote or the wrong number of fields are written to ``quarantine`` instead.
    """
    return ingest(
        tables.source_files(spark, data_dir),
        destination or new_work_folder(spark, "ingest"),
    )


INGEST_SOURCE_FILES_SQL = f"""
WITH {sql.INGESTED_LINES}
SELECT dataset,
       count(DISTINCT file_id) FILTER (file_id IN (FROM accepted)) AS files_accepted,
       count(DISTINCT file_id) FILTER (file_id NOT IN (FROM accepted)) AS files_rejected,
       count(*) FILTER (broken) AS broken_lines, count(*) FILTER (NOT broken) AS rows_stored,
       min(ts) FILTER (NOT broken) AS first_ts, max(ts) FILTER (NOT broken) AS last_ts,
       avg(carbon) FILTER (NOT broken) AS avg_carbon_intensity, avg(cfe) FILTER (NOT broken) AS avg_cfe
FROM taken LEFT JOIN data_lines USING (file_id) GROUP BY dataset"""


def prepare_csv_readings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build the prepared table from CSV files with the original source headers.

    Writes the raw lines to CSV and reads them back by column name. Each line produces one row, keyed by ``line_id``.
    Unparseable timestamps and measures become null instead of failing the job.
    """
    output_dir = destination or new_work_folder(spark, "csv-readings")
    file_name = datasets.get_dataset_path("readings", "csv")
    datasets.write_dataset(
        tables.raw_readings(spark, data_dir).drop("dataset"), output_dir, file_name
    )
    prepared = prepare_text(
        datasets.load_dataset(spark, output_dir, file_name), keep=["line_id"]
    )
    return with_published_names(
        prepared.withColumn("line_id", col("line_id").cast("long"))
    )


PREPARE_CSV_READINGS_SQL = f"""
SELECT line_id, ts, country, carbon AS carbon_intensity, cfe, year, month FROM {sql.PARSED_LINES}"""


def prepare_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared table from readings that are already typed and have sanitised column names.

    Preserves each row's timestamp, country and both measures, and adds the UTC year and month.
    """
    return with_published_names(prepare(tables.scan_table(spark, data_dir, "readings")))


PREPARE_STORED_READINGS_SQL = f"SELECT ts, country, carbon AS carbon_intensity, cfe, year, month FROM {sql.READINGS}"


def load_by_extension(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip datasets in mixed formats to check that they load by file extension without data loss.

    Writes Italy's raw values as CSV, Sweden's as Avro and all others as Parquet. Returns control totals for each
    reloaded dataset: the row count, the number of rows with all four fields populated, and the character count.
    """
    output_dir = destination or new_work_folder(spark, "mixed-formats")
    raw_readings = tables.raw_readings(spark, data_dir).select(
        "dataset", *REQUIRED_COLUMNS
    )
    dataset = col("dataset")
    format_filters = {
        "csv": dataset == "italy",
        "avro": dataset == "sweden",
        "parquet": ~dataset.isin("italy", "sweden"),
    }
    run_concurrently(
        spark,
        [
            partial(
                datasets.write_datasets,
                raw_readings.where(format_filters[fmt]),
                output_dir,
                fmt,
            )
            for fmt in FORMATS
        ],
    )

    def with_uri(df: DataFrame) -> DataFrame:
        uri = col("_metadata.file_path") if df.inputFiles() else lit("")
        return with_short_names(df.withColumn("uri", uri))

    loaded = datasets.load_datasets(
        spark, output_dir, datasets.list_datasets(spark, output_dir), with_uri
    )
    file_totals = compute_control_totals(loaded, ["uri"], REQUIRED_COLUMNS)
    source_columns = datasets.source_columns_from_uri(col("uri"))
    sum_exprs = [F.sum(name).alias(name) for name in file_totals.drop("uri").columns]
    return (
        file_totals.withColumns(source_columns).groupBy(*source_columns).agg(*sum_exprs)
    )


LOAD_BY_EXTENSION_SQL = """
SELECT dataset, dataset || '/' || dataset || '_dataset.' || format AS file_name, format, count(*) AS n_rows,
       count(*) FILTER (list_min(sizes) > 0) AS n_full, sum(list_sum(sizes))::BIGINT AS n_chars
FROM (SELECT dataset, CASE dataset WHEN 'italy' THEN 'csv' WHEN 'sweden' THEN 'avro' ELSE 'parquet' END AS format,
             list_transform([datetime__utc_, country, carbon_intensity_gco_eq_kwh__direct_,
                             carbon_free_energy_percentage__cfe__], lambda cell: coalesce(length(cell), 0)) AS sizes
      FROM raw_readings)
GROUP BY ALL"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each download to help find malformed values.

    Returns one row per ``.csv`` download and header position. The type is the first of integer, decimal, timestamp,
    boolean and string that fits every non-empty value in the well-formed lines, or ``empty`` if there are none.
    """
    return downloads.infer_column_types(tables.source_files(spark, data_dir))


_CSV_LINES = sql.download_lines_sql(
    "(SELECT * FROM source_files WHERE suffix(file_name, '.csv'))"
)

INFER_CSV_TYPES_SQL = rf"""
SELECT file_id, position, column_name, count(cell) AS n_values,
       CASE count(cell)
           WHEN 0 THEN 'empty'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'integer'
           WHEN count({sql.parse_number_sql("cell")}) THEN 'decimal'
           WHEN count({sql.parse_time_sql("cell")}) THEN 'timestamp'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string' END AS inferred_type
FROM (SELECT *, CASE WHEN line_no > 1 THEN nullif(trim(field, ' '), '') END AS cell FROM (
    SELECT file_id, line_no, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name,
           unnest(fields) AS field
    FROM {_CSV_LINES} WHERE line_no = 1 OR NOT broken))
GROUP BY file_id, position, column_name"""


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of the headers seen in downloads to detect schema drift.

    Returns one row per distinct header field, with its sanitised name for Avro and Parquet, its first and last fetch
    times, and the number of files in which that name collides case-insensitively with another column's.
    """
    return downloads.build_header_catalogue(tables.source_files(spark, data_dir))


SANITIZE_HEADERS_SQL = f"""
SELECT header, sanitized, count(DISTINCT file_id) AS n_files, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(DISTINCT file_id) FILTER (namesakes > 1) AS n_collisions
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, lower(sanitized)) AS namesakes FROM (
    SELECT *, regexp_replace(header, '[^A-Za-z0-9_]', '_', 'g') AS sanitized
    FROM (SELECT file_id, unnest(fields) AS header FROM {_CSV_LINES} WHERE line_no = 1)))
JOIN source_files USING (file_id) GROUP BY ALL"""


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly statistics (Question 1) over the union of raw and typed readings.

    The inputs are prepared separately and then unioned by column name, without deduplication. Returns one row per
    country and year, with the row count from each input.
    """
    csv_readings = prepare_text(
        tables.scan_table(spark, data_dir, "raw_readings")
    ).withColumn("is_csv", lit(True))
    stored_readings = prepare(
        tables.scan_table(spark, data_dir, "readings")
    ).withColumn("is_csv", lit(False))
    count_exprs = count_if("is_csv").alias("n_csv"), count_if(~col("is_csv")).alias(
        "n_stored"
    )
    return yearly_stats(union_by_name(csv_readings, stored_readings), *count_exprs)


UNION_LAYOUTS_SQL = f"""
SELECT country, year, count(line_id) AS n_csv, count(record_id) AS n_stored, {sql.EXTREMES_AND_MEANS}
FROM (SELECT line_id, country, year, carbon, cfe FROM {sql.PARSED_LINES}
      UNION ALL BY NAME SELECT record_id, country, year, carbon, cfe FROM {sql.READINGS})
GROUP BY ALL"""
