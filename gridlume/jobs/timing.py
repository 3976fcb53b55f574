"""Benchmark the two standard queries on each storage format, to help choose a format for a cluster."""

import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import FOCUS_DATASET
from gridlume.functions.measures import is_complete
from gridlume.jobs.run_times import Timing
from gridlume.operators.prepare import prepare_text
from gridlume.operators.rankings import rank_months
from gridlume.operators.statistics import (
    monthly_means,
    compute_strict_stats,
    yearly_stats,
)
from gridlume.sources.datasets import get_dataset_path, list_datasets, load_datasets

# Query implementations, keyed by query number and then by the variant name reported in the timing rows.
_QUERY_VARIANTS: dict[int, dict[str, Callable[[DataFrame], DataFrame]]] = {
    1: {
        "df": yearly_stats,
        "strict": lambda readings: compute_strict_stats(
            readings.where(is_complete()), ["country", "year"]
        ),
    },
    2: {
        "df": lambda readings: rank_months(monthly_means(readings)),
        "strict": lambda readings: rank_months(
            compute_strict_stats(readings.where(is_complete()), ["year", "month"])
        ),
    },
}


def _benchmark_query(
    spark: SparkSession,
    base_path: str,
    file_names: Sequence[str],
    query_no: int,
    file_format: str,
) -> Iterator[Timing]:
    start_time = time.perf_counter()
    readings = load_datasets(spark, base_path, file_names, prepare_text).persist()
    try:
        # Fully materialise the cache so that load time is not counted in any query's execution time.
        readings.count()
        load_time = time.perf_counter() - start_time
        for variant, query_fn in _QUERY_VARIANTS[query_no].items():
            start_time = time.perf_counter()
            query_fn(readings).write.save(format="noop", mode="overwrite")
            yield query_no, variant, file_format, load_time, time.perf_counter() - start_time
    finally:
        readings.unpersist()


def benchmark_queries(
    spark: SparkSession,
    base_path: str,
    file_format: str,
    focus_dataset: str = FOCUS_DATASET,
) -> list[Timing]:
    """Return one timing row per query and variant, for use with ``export_run_times``.

    The prepared readings are cached to measure load time separately from execution time, and are unpersisted
    afterwards. Query 1 covers all datasets under ``base_path``; query 2 covers only ``focus_dataset``.
    """
    inputs = {
        1: list_datasets(spark, base_path, [file_format]),
        2: [get_dataset_path(focus_dataset, file_format)],
    }
    return [
        timing
        for query_no, file_names in inputs.items()
        for timing in _benchmark_query(
            spark, base_path, file_names, query_no, file_format
        )
    ]
