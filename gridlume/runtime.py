"""Runtime helpers for Spark jobs: shared work folders, materialised intermediate results and concurrent actions."""

import atexit
import math
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridlume.sources.filesystem import CreatedFolderTracker, iter_file_sizes

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8
# About a million readings on disk, which expand roughly 20x in each sort or hash table.
STORED_BYTES_PER_TASK = 8 * 2**20
MOST_SIZED_PARTITIONS = 32_000

_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as the process runs.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gridlume-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{_RUN_FOLDER.get() or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Place the work folders requested in this context under one temporary folder, and delete it on exit.

    DataFrames may still read lazily from their work folders, so write them out before leaving the context.
    """
    tracker = CreatedFolderTracker(spark)
    folder = tracker.claim(new_work_folder(spark, "run"))
    token = _RUN_FOLDER.set(folder)
    try:
        yield
    finally:
        _RUN_FOLDER.reset(token)
        tracker.discard(folder)


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, a table has accurate size statistics: a downstream join broadcasts it only if it is below the
    session's broadcast threshold, and otherwise shuffles it and splits skewed partitions.
    """
    path = new_work_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, before coalescing by adaptive query execution (AQE)."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a shuffle partition count for ``rows``, so that more input yields more tasks rather than larger ones.

    AQE only coalesces the configured partitions, based on their compressed size, so it can give one task many
    millions of narrow rows. This estimate uses input file sizes instead. It falls back to the configured count if there
    are no input files, or if that count exceeds ``MOST_SIZED_PARTITIONS`` and the estimate reaches that cap.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    total_bytes = 0
    if not files:
        return get_shuffle_partitions(spark)
    for size in iter_file_sizes(spark, files):
        total_bytes += size
        if total_bytes >= MOST_SIZED_PARTITIONS * STORED_BYTES_PER_TASK:
            return max(MOST_SIZED_PARTITIONS, get_shuffle_partitions(spark))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(math.ceil(total_bytes / STORED_BYTES_PER_TASK), min_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
