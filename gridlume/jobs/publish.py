"""Publish job: compute statistics from the country datasets and write the result files and dashboard collections."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlume.defaults import DATABASE, FOCUS_DATASET, MONTHLY_RESULT, YEARLY_RESULT
from gridlume.jobs.analysis import (
    MONTHLY_SCHEMA,
    YEARLY_SCHEMA,
    compute_yearly_and_monthly_stats,
    union_results,
)
from gridlume.operators.prepare import prepare_text
from gridlume.operators.rankings import RANKINGS, get_top_months, with_positions
from gridlume.runtime import run_concurrently
from gridlume.sources.datasets import (
    get_dataset_path,
    dataset_of,
    list_datasets,
    load_datasets,
)
from gridlume.sources.documents import DocumentStore, JsonFolderStore
from gridlume.sources.filesystem import exists
from gridlume.sources.formats import read_single_csv, write_single_csv


def default_document_store(
    destination: str, database: str = DATABASE
) -> JsonFolderStore:
    """Return the JSON store next to the result files, used when no document store is provided."""
    return JsonFolderStore(f"{destination}/documents", database)


def build_ranking_writers(
    monthly: DataFrame, destination: str
) -> list[Callable[[], None]]:
    """Return four callables that each overwrite a ranking directory with a single CSV file sorted by rank."""
    return [
        partial(
            write_single_csv, get_top_months(monthly, name), f"{destination}/{name}"
        )
        for name in RANKINGS
    ]


def write_results(
    yearly: DataFrame,
    monthly: DataFrame,
    destination: str,
    document_store: DocumentStore,
) -> None:
    """Fully overwrite the six CSV result directories and the two collections."""
    writers = [
        partial(
            write_single_csv,
            yearly,
            f"{destination}/{YEARLY_RESULT}",
            order_by=["country", "year"],
        ),
        partial(
            write_single_csv,
            monthly,
            f"{destination}/{MONTHLY_RESULT}",
            order_by=["year", "month"],
        ),
        partial(document_store.write, yearly, YEARLY_RESULT),
        partial(document_store.write, monthly, MONTHLY_RESULT),
    ]
    run_concurrently(
        yearly.sparkSession, writers + build_ranking_writers(monthly, destination)
    )


def publish(
    spark: SparkSession,
    source: str,
    destination: str,
    file_format: str = "csv",
    focus_dataset: str | None = None,
    document_store: DocumentStore | None = None,
    datasets: Sequence[str] = (),
    allow_absent: bool = False,
) -> None:
    """Recompute and overwrite the results for ``datasets`` (by default, all datasets under ``source``).

    Yearly statistics cover every selected dataset. Monthly means and rankings cover ``focus_dataset``, which defaults
    to the first of ``datasets``, or ``FOCUS_DATASET`` if none are given. Raises ``FileNotFoundError`` if the focus
    dataset or a requested dataset is missing in ``file_format``, unless ``allow_absent`` is set, which treats it as
    empty. Inputs are validated and scanned once before anything is written, so a failure at that stage leaves the
    results unchanged. Rerun the job to recover from an interrupted run.
    """
    if focus_dataset is None:
        focus_dataset = datasets[0] if datasets else FOCUS_DATASET
    if datasets and focus_dataset not in datasets:
        raise ValueError(
            f"the focus dataset {focus_dataset!r} is not among those named"
        )
    available_files = list_datasets(spark, source, [file_format])
    available = set(map(dataset_of, available_files))
    missing = [
        get_dataset_path(name, file_format)
        for name in datasets or [focus_dataset]
        if name not in available
    ]
    if missing and not allow_absent:
        raise FileNotFoundError(f"no dataset {', '.join(missing)} under {source}")

    input_files = [
        file_name
        for file_name in available_files
        if not datasets or dataset_of(file_name) in datasets
    ]
    focus_files = {
        file_name for file_name in input_files if dataset_of(file_name) == focus_dataset
    }
    readings = load_datasets(
        spark,
        source,
        input_files,
        prepare_text,
        in_focus=lambda name: name in focus_files,
    )
    yearly, monthly = compute_yearly_and_monthly_stats(readings, col("in_focus"))
    write_results(
        yearly,
        monthly,
        destination,
        document_store or default_document_store(destination),
    )


def read_rankings(spark: SparkSession, destination: str) -> DataFrame:
    """Read the four published rankings, adding ``ranking`` and ``position`` columns."""
    ranking_dfs = [
        read_single_csv(spark, f"{destination}/{name}", MONTHLY_SCHEMA).withColumn(
            "ranking", lit(name)
        )
        for name in RANKINGS
    ]
    return with_positions(reduce(DataFrame.unionByName, ranking_dfs))


def read_results(spark: SparkSession, destination: str) -> DataFrame:
    """Read all six published results into one DataFrame, labelled by the ``output`` column."""
    yearly = read_single_csv(spark, f"{destination}/{YEARLY_RESULT}", YEARLY_SCHEMA)
    monthly = read_single_csv(spark, f"{destination}/{MONTHLY_RESULT}", MONTHLY_SCHEMA)
    return union_results(yearly, read_rankings(spark, destination), monthly)


def read_statistics(spark: SparkSession, destination: str) -> DataFrame:
    """Read the published yearly statistics and monthly means, labelled by ``output``; empty before the first run."""

    def read_if_exists(name: str, schema: str) -> DataFrame:
        paths = [path for path in [f"{destination}/{name}"] if exists(spark, path)]
        return read_single_csv(spark, paths, schema).withColumn("output", lit(name))

    yearly = read_if_exists(YEARLY_RESULT, YEARLY_SCHEMA)
    monthly = read_if_exists(MONTHLY_RESULT, MONTHLY_SCHEMA)
    keys = ["output", "country", "year", "month"]
    return yearly.unionByName(monthly, allowMissingColumns=True).select(
        *keys, *yearly.drop(*keys).columns
    )
