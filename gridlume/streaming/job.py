"""Shared infrastructure for streaming jobs: folder layout, query lifecycle and idempotent sinks.

Late data is never dropped. Sources restate hours that are years old, and results must not depend on arrival time,
so there is no event-time watermark. State therefore grows with the number of keys and is kept on disk in RocksDB.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridlume.sources.formats import read_files, save_table
from gridlume.sources.upsert_table import UpsertTable

Sinks = dict[str, DataStreamWriter]

# Session setting, such as "30 days", for feeds that never redeliver a message after that long. It bounds the state of
# ``deduplicate_messages``. If unset, every id is retained indefinitely. Set it before a job's first run.
DEDUP_RETENTION_CONF = "spark.gridlume.forgetMessagesAfter"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()
_POLL_SECONDS = 1


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for the session's unset state store settings. A query copies them on startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``. Apply filters first, because every id is kept in state.

    Spark's streaming deduplication shuffles all duplicates of a message to one task. To limit skew, messages are
    first deduplicated within each Arrow batch, which no built-in operator can do on a stream.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["message_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    locally_deduped_df = messages.mapInArrow(
        deduplicate_within_batches, messages.schema
    )
    retention = messages.sparkSession.conf.get(DEDUP_RETENTION_CONF, None)
    if retention is None:
        return locally_deduped_df.dropDuplicates(["message_id"])
    # A processing-time watermark evicts old ids from state without ever dropping a row as late.
    watermarked_df = locally_deduped_df.withColumn(
        "processed_at", current_timestamp()
    ).withWatermark("processed_at", retention)
    return watermarked_df.dropDuplicatesWithinWatermark(["message_id"]).drop(
        "processed_at"
    )


def create_upsert_sink(table: UpsertTable, df: DataFrame) -> DataStreamWriter:
    """Create a sink that upserts only the aggregate rows updated by each batch."""
    return df.writeStream.outputMode("update").foreachBatch(table.upsert)


def overwrite_partitions(
    table: UpsertTable,
    source_df: DataFrame,
    keys: Sequence[str],
    partitions: Sequence[int],
    version: int,
) -> None:
    """Overwrite the given partitions with ``source_df``, deleting any of their keys that it does not contain."""
    value_struct = struct(*source_df.drop(*keys).columns).alias("row")
    combined_df = source_df.select(*keys, value_struct).unionByName(
        table.read(version, partitions).select(*keys), allowMissingColumns=True
    )
    merged_df = combined_df.groupBy(*keys).agg(F.max("row").alias("row"))
    table.upsert(
        merged_df.select("*", "row.*"), version, delete_where=col("row").isNull()
    )


def create_append_sink(
    path: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Create a Parquet file sink, whose metadata log exposes each batch to readers exactly once."""
    writer = df.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


class StreamJob(ABC):
    """One or more streaming queries whose checkpoints and output are stored under ``folder``.

    A job recreated with the same folder resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _sinks(self) -> Sinks:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``, or with Spark's default trigger."""
        queries = []
        sinks = self._sinks()
        try:
            with _use_state_store_defaults(self.spark):
                for name, sink in sinks.items():
                    writer = sink.trigger(**trigger) if trigger else sink
                    queries.append(
                        writer.option(
                            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                        ).start()
                    )
        except BaseException:
            _stop_queries(queries)
            raise
        return queries

    def run(self, every: str | None = None) -> DataFrame:
        """Process all available data and return the result, or keep running at an interval such as ``"1 minute"``.

        If one of the job's queries fails, the others are stopped and its error is raised.
        """
        queries = running = (
            self.start(processingTime=every) if every else self.start(availableNow=True)
        )
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            _stop_queries(queries)
        return self.result()

    def _table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, keys, part=partition_expr
        )

    def _saved(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a batch for reuse. Evaluating it once and in full commits all of its state."""
        return save_table(batch_df, f"{self.folder}/last_batch")

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows that a ``create_append_sink`` sink has committed to one of this job's subfolders."""
        return read_files(
            self.spark, f"{self.folder}/{name}", "parquet", schema
        ).select(*schema.names)


def _stop_queries(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
