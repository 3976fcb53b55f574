"""Ingest downloaded CSV files into one dataset per country, published as CSV, Avro and Parquet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridlume.functions.measures import mean_aggregates
from gridlume.operators.downloads import get_latest_downloads, parse_downloads
from gridlume.runtime import run_concurrently
from gridlume.schema import HEADERS
from gridlume.sources.datasets import MAX_DATASETS, check_dataset_count, write_datasets
from gridlume.sources.formats import FORMATS, check_format, write_files

_COUNTED_KINDS = {
    "files_accepted": "accepted_file",
    "files_rejected": "rejected_file",
    "broken_lines": "broken_line",
    "rows_stored": "reading",
}


def ingest(
    downloads_df: DataFrame, destination: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Overwrite the datasets in ``<destination>/data`` from each file's latest download; return per-dataset metrics.

    Rejected files and malformed lines overwrite ``<destination>/quarantine``. File contents are parsed once into a
    table that feeds all formats, the quarantine and the metrics, keeping them consistent. Every output is fully
    overwritten, so the job is idempotent.
    """
    data_path = f"{destination}/data"
    quarantine_path = f"{destination}/quarantine"
    formats = [check_format(file_format) for file_format in formats]
    parsed_df = parse_downloads(get_latest_downloads(downloads_df))

    readings_df = parsed_df.where(col("kind") == "reading").select("dataset", *HEADERS)
    invalid_df = parsed_df.where(col("reason").isNotNull()).select(
        "dataset", "file_id", "line_no", "reason", "text"
    )
    # One name per output directory. A dataset whose files were all rejected must not keep stale rows.
    dataset_rows = (
        parsed_df.where(col("line_no") == 0)
        .select("dataset")
        .distinct()
        .head(MAX_DATASETS + 1)
    )
    datasets = check_dataset_count([row.dataset for row in dataset_rows])
    write_tasks = [
        partial(write_datasets, readings_df, data_path, file_format, datasets)
        for file_format in formats
    ]
    run_concurrently(
        downloads_df.sparkSession,
        [*write_tasks, partial(write_files, invalid_df, quarantine_path, "parquet")],
    )

    count_exprs = [
        count_if(col("kind") == kind).alias(name)
        for name, kind in _COUNTED_KINDS.items()
    ]
    return parsed_df.groupBy("dataset").agg(
        *count_exprs,
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *mean_aggregates(),
    )
