"""Readers and writers for the supported file formats, with options that ensure a lossless round trip."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlume.sources.filesystem import children, concat_files, move, staging_folder

# Refer to Avro by its class name: Spark 4 ships the class, but only the optional module registers the short name.
PROVIDERS = {
    "csv": "csv",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
}
FORMATS = tuple(PROVIDERS)

# Escape quotes by doubling them instead of using a backslash, and preserve leading and trailing whitespace.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Each line is one record, so an unmatched quote corrupts only that line; use ``multiLine=True`` for well-formed files.
# An unquoted empty field is null. Setting ``nullValue`` to a random sentinel preserves a quoted one as an empty
# string. ``enforceSchema`` is off so that a file with mismatched headers fails instead of being read by position.
# Schema inference parses timestamps as instants, so they must be read as UTC rather than in the session time zone.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so keep each part file close to the size of one input split.
CSV_ROWS_PER_FILE = 2_000_000


def check_format(file_format: str) -> str:
    """Return the format, or raise ``ValueError`` if it is not supported."""
    if file_format not in PROVIDERS:
        raise ValueError(
            f"unsupported format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return file_format


def format_of(file_name: str) -> str:
    """Infer the format from the file extension. Raises ``ValueError`` naming the file if it is not supported."""
    _, dot, extension = file_name.rstrip("/").rpartition(".")
    if not dot or extension not in PROVIDERS:
        raise ValueError(
            f"cannot choose a reader for {file_name!r}: its extension is not one of {', '.join(FORMATS)}"
        )
    return extension


def read_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read files or folders. Without a schema, CSV columns are strings unless ``inferSchema=True`` is passed."""
    defaults = CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.load(
        path, PROVIDERS[check_format(file_format)], schema, **{**defaults, **options}
    )


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Overwrite the folder at ``path`` with ``rows``."""
    defaults = (
        {**CSV_WRITE_OPTIONS, "maxRecordsPerFile": CSV_ROWS_PER_FILE}
        if file_format == "csv"
        else {}
    )
    provider = PROVIDERS[check_format(file_format)]
    write_options = {"partitionOverwriteMode": "static", **defaults, **options}
    rows.write.save(
        path, provider, "overwrite", list(partition_by) or None, **write_options
    )


def write_single_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite a folder with a single CSV file, sorted by ``order_by`` if given and otherwise in input order.

    A single task writes the file, so use this for reports, never for readings.
    """
    coalesced_df = rows.coalesce(1)
    write_files(
        coalesced_df.sortWithinPartitions(*order_by) if order_by else coalesced_df,
        path,
        "csv",
        maxRecordsPerFile=0,
    )


def write_merged_csv(rows: DataFrame, parent: str, name: str) -> None:
    """Overwrite the folder ``name`` with a single CSV file, concatenated from part files written in parallel."""
    spark = rows.sparkSession
    path = f"{parent}/{name}"
    with staging_folder(spark, parent) as staging:
        write_files(rows, staging, "csv", header=False)
        part_files = [f"{staging}/{part}" for part in children(spark, staging)]
        write_single_csv(rows.limit(0), path)
        (file_name,) = children(spark, path)
        move(spark, f"{path}/{file_name}", f"{staging}/header")
        move(
            spark,
            concat_files(spark, [f"{staging}/header", *part_files]),
            f"{path}/{file_name}",
        )


def read_single_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_single_csv``. It is correctly quoted, so multiline values are supported."""
    return read_files(spark, path, "csv", schema, multiLine=True)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    write_files(rows, path, "parquet", partition_by)
    return read_files(rows.sparkSession, path, "parquet", rows.schema).select(
        *rows.columns
    )
