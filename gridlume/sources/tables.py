"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlume.operators.prepare import prepare
from gridlume.schema import HEADERS, with_short_names

BYTES_PER_BATCH = 64 * 2**30

_READING_DETAILS = (
    "record_id",
    "zone_id",
    "renewable_percentage",
    "data_source",
    "data_estimated",
)


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of bounded size."""
    reader = spark.readStream.schema(scan_table(spark, data_dir, table).schema)
    # The file stream source rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def _prepare_readings(df: DataFrame) -> DataFrame:
    renamed_df = with_short_names(df)
    return prepare(
        renamed_df,
        keep=[name for name in _READING_DETAILS if name in renamed_df.columns],
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare the typed readings, keeping ``record_id``, zone, renewable share, source and estimate flag."""
    return _prepare_readings(scan_table(spark, data_dir, "readings"))


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``readings``."""
    return _prepare_readings(stream_table(spark, data_dir, "readings"))


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV records with ``line_id`` and ``dataset``, using short column names and leaving fields as strings."""
    return with_short_names(
        scan_table(spark, data_dir, "raw_readings"), required=tuple(HEADERS)
    )


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded files. ``body`` holds the full content, or null if the download failed."""
    return scan_table(spark, data_dir, "source_files")


def stream_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``source_files``."""
    return stream_table(spark, data_dir, "source_files")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes keyed by zone and hour; a higher ``message_id`` is newer."""
    return scan_table(spark, data_dir, "reading_feed")


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``read_feed``."""
    return stream_table(spark, data_dir, "reading_feed")


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load and execution times of analysis runs."""
    return scan_table(spark, data_dir, "run_times")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country lookup table, with each country's dataset, grid region and UTC offset."""
    return scan_table(spark, data_dir, "countries")
