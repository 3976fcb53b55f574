"""Read and write per-country datasets, stored at ``<dataset>/<dataset>_dataset.<format>`` under a base folder."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from gridlume.runtime import run_concurrently
from gridlume.schema import REQUIRED_COLUMNS, with_csv_headers, with_stored_names
from gridlume.sources import filesystem
from gridlume.sources.formats import (
    FORMATS,
    check_format,
    format_of,
    read_files,
    write_files,
)

# Cap the number of datasets, because each is a folder that is looked up and moved individually.
MAX_DATASETS = 10_000

_UNNAMED_DATASET_FOLDER = "%"
# Characters that could hide a folder, allow path traversal or be read as a glob: a leading underscore, and all ASCII
# except letters, digits, hyphens and underscores.
_UNSAFE_CHAR_PATTERN = re.compile(r"^_|[^-\w\x80-\U0010ffff]", re.ASCII)
# Schema sidecar that this library writes with each dataset. It lets readers skip schema inference, and marks a CSV
# dataset as correctly quoted, so multiline values can be read safely.
_SCHEMA_SIDECAR_FILE = "_written_schema.json"


def _build_relative_path(folder: str, file_format: str) -> str:
    return f"{folder}/{folder}_dataset.{check_format(file_format)}"


def get_dataset_path(dataset: str, file_format: str) -> str:
    """Return a dataset's relative path. Names come from the data, so unsafe characters are percent-encoded."""
    return _build_relative_path(
        _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", dataset)
        or _UNNAMED_DATASET_FOLDER,
        file_format,
    )


def dataset_of(file_name: str) -> str:
    """Extract the dataset name from a path relative to the base folder."""
    folder = file_name.partition("/")[0]
    return "" if folder == _UNNAMED_DATASET_FOLDER else unquote(folder)


def decode_dataset_from_uri(folder: Column) -> Column:
    """Decode the dataset name from a URI-encoded folder name. This is the column equivalent of ``dataset_of``."""
    unescaped = url_decode(replace(folder, lit("+"), lit("%2B")))
    decoded = try_url_decode(replace(unescaped, lit("+"), lit("%2B")))
    return when(unescaped == _UNNAMED_DATASET_FOLDER, "").otherwise(
        coalesce(decoded, unescaped)
    )


def source_columns_from_uri(uri: Column) -> dict[str, Column]:
    """Derive the ``dataset``, decoded ``file_name`` and ``format`` columns from the URI of a dataset file."""
    folder, file_format = (
        regexp_extract(uri, r".*/([^/]+)/\1_dataset\.(\w+)", group) for group in (1, 2)
    )
    dataset = decode_dataset_from_uri(folder)
    file_name = format_string("%1$s/%1$s_dataset.%2$s", dataset, file_format)
    return {"dataset": dataset, "file_name": file_name, "format": file_format}


def check_dataset_count(names: Sequence[str]) -> Sequence[str]:
    """Return the names, or raise ``ValueError`` if there are more than ``MAX_DATASETS``."""
    if len(names) > MAX_DATASETS:
        raise ValueError(
            f"more than {MAX_DATASETS} datasets; a dataset is meant to be a country"
        )
    return names


def list_datasets(
    spark: SparkSession, base: str, formats: Sequence[str] = FORMATS
) -> list[str]:
    """List the paths, relative to ``base``, of all datasets in the given formats."""
    folders = check_dataset_count(filesystem.children(spark, base))
    candidates = (
        _build_relative_path(folder, file_format)
        for folder in folders
        for file_format in formats
    )
    return [
        file_name
        for file_name in candidates
        if filesystem.exists(spark, f"{base}/{file_name}")
    ]


class _Scan(NamedTuple):
    """Read settings for a dataset. Datasets with identical settings can share a scan."""

    file_format: str
    schema: StructType
    is_own: bool

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "_Scan":
        """Build settings from the schema sidecar, or else from one file, so Spark need not list the whole dataset."""
        file_format = format_of(path)
        schema_json = filesystem.read_text_file(spark, f"{path}/{_SCHEMA_SIDECAR_FILE}")
        if schema_json is not None:
            return cls(file_format, StructType.fromJson(json.loads(schema_json)), True)
        return cls(
            file_format,
            read_files(
                spark, filesystem.find_first_data_file(spark, path) or path, file_format
            ).schema,
            False,
        )


def _write_schema_sidecar(
    spark: SparkSession, path: str, written_schema: StructType
) -> None:
    string_schema = StructType(
        [StructField(name, StringType()) for name in written_schema.names]
    )
    schema = string_schema if format_of(path) == "csv" else written_schema.toNullable()
    filesystem.write_text_file(spark, f"{path}/{_SCHEMA_SIDECAR_FILE}", schema.json())


def load_dataset(
    spark: SparkSession, base: str, file_name: str, **options
) -> DataFrame:
    """Read one dataset in the format given by its extension, passing ``options`` to the reader."""
    file_format = format_of(file_name)
    path = f"{base}/{file_name}"
    has_sidecar = filesystem.exists(spark, f"{path}/{_SCHEMA_SIDECAR_FILE}")
    return read_files(spark, path, file_format, **{"multiLine": has_sidecar, **options})


def load_datasets(
    spark: SparkSession,
    base: str,
    file_names: Sequence[str],
    conform: Callable[[DataFrame], DataFrame],
    **labels: Callable[[str], object],
) -> DataFrame:
    """Read datasets and union them by column name. Each entry in ``labels`` adds a column derived from the file name.

    ``conform`` first maps the datasets to a common schema: their column names, order and types differ, and a union
    of the raw scans would coerce one dataset's values to another's types. Datasets with the same schema and labels
    share one scan, so the query plan does not grow with the number of countries.
    """

    def get_labels(file_name: str) -> tuple[tuple[str, object], ...]:
        return tuple((name, label_fn(file_name)) for name, label_fn in labels.items())

    def conform_and_label(rows: DataFrame, group_files: Sequence[str]) -> DataFrame:
        try:
            return conform(rows).withColumns(
                {name: lit(value) for name, value in get_labels(group_files[0])}
            )
        except ValueError as exc:
            raise ValueError(f"{', '.join(group_files)}: {exc}") from exc

    if not file_names:
        empty_df = spark.range(0).select(
            *(lit(None).cast("string").alias(name) for name in REQUIRED_COLUMNS)
        )
        return conform_and_label(empty_df, [get_dataset_path("", "csv")])

    scan_groups = defaultdict(list)
    scans = run_concurrently(
        spark,
        [partial(_Scan.of, spark, f"{base}/{file_name}") for file_name in file_names],
    )
    for file_name, scan in zip(file_names, scans, strict=True):
        scan_groups[scan, get_labels(file_name)].append(file_name)
    dfs = []
    for (scan, _), group_files in scan_groups.items():
        paths = [f"{base}/{file_name}" for file_name in group_files]
        rows = read_files(
            spark, paths, scan.file_format, scan.schema, multiLine=scan.is_own
        )
        dfs.append(conform_and_label(rows, group_files))
    return reduce(DataFrame.unionByName, dfs)


def rename_columns_for_format(rows: DataFrame, file_format: str) -> DataFrame:
    """Rename columns for storage: original headers for CSV, sanitised headers for other formats."""
    return (
        with_csv_headers(rows)
        if check_format(file_format) == "csv"
        else with_stored_names(rows)
    )


def write_dataset(rows: DataFrame, base: str, file_name: str) -> None:
    """Overwrite one dataset in the format given by its extension."""
    file_format = format_of(file_name)
    path = f"{base}/{file_name}"
    renamed_df = rename_columns_for_format(rows, file_format)
    write_files(renamed_df, path, file_format)
    _write_schema_sidecar(rows.sparkSession, path, renamed_df.schema)


def write_datasets(
    rows: DataFrame, base: str, file_format: str, expected: Sequence[str] = ()
) -> None:
    """Overwrite each dataset named in the ``dataset`` column; ``expected`` datasets with no rows are written empty.

    All datasets are written in one pass without a shuffle, so a large country is written by every task that holds
    its rows. The staged files are then moved into place, so reruns do not duplicate rows.
    """
    spark = rows.sparkSession
    # Prefix the partition value to distinguish an empty name from null.
    staged_df = rename_columns_for_format(
        rows.withColumn("dataset", concat(lit("d"), col("dataset"))), file_format
    )
    empty_df = staged_df.drop("dataset").where(lit(False))

    def commit_dataset(dataset: str, source: str | None) -> None:
        target = f"{base}/{get_dataset_path(dataset, file_format)}"
        if source is not None and not filesystem.exists(spark, target):
            filesystem.move(spark, source, target)
        else:
            write_files(empty_df, target, file_format)
            for part in filesystem.children(spark, source) if source else ():
                filesystem.move(spark, f"{source}/{part}", f"{target}/{part}")
        _write_schema_sidecar(spark, target, empty_df.schema)

    with filesystem.staging_folder(spark, base) as staging:
        write_files(staged_df, staging, file_format, partition_by=["dataset"])
        staged_paths = dict.fromkeys(expected)
        for folder in check_dataset_count(filesystem.children(spark, staging)):
            staged_paths[unquote(folder.removeprefix("dataset=d"))] = (
                f"{staging}/{folder}"
            )
        run_concurrently(
            spark, [partial(commit_dataset, *item) for item in staged_paths.items()]
        )
