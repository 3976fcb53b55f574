"""End-to-end streaming pipeline from downloaded files to published results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gridlume.defaults import FOCUS_DATASET
from gridlume.functions.clock import to_month_index
from gridlume.jobs.analysis import merge_monthly_summaries, compute_monthly_summaries
from gridlume.jobs.ledger import file_name_bucket
from gridlume.jobs.publish import default_document_store, read_statistics, write_results
from gridlume.operators.downloads import get_latest_file_ids, parse_downloads
from gridlume.runtime import materialise, materialized, temporary_work
from gridlume.sources.documents import DocumentStore
from gridlume.sources.formats import write_files
from gridlume.streaming.job import Sinks, StreamJob, overwrite_partitions

_FILE_KEYS = ["dataset", "file_name"]
_FILES_SCHEMA = "dataset string, file_name string, file_id long, months array<int>"
_LINES_SCHEMA = (
    "dataset string, file_id long, line_no int, ts timestamp_ntz, country string, carbon float, cfe float, "
    "year int, month int"
)
_GROUP = ("in_focus", "country", "year", "month")


class IncrementalDownloadPipeline(StreamJob):
    """Incrementally maintains the prepared ``lines`` of the latest download per file name, and the derived results.

    A newer download deletes the lines of the one it supersedes, even if it is itself rejected. Each batch reads and
    aggregates only the months with inserted or deleted lines; results are merged from the stored monthly summaries.
    Every step starts from the table versions preceding the batch, so replays are idempotent.
    """

    def __init__(
        self,
        files: DataFrame,
        folder: str,
        focus_dataset: str = FOCUS_DATASET,
        documents: DocumentStore | None = None,
    ):
        super().__init__(files.sparkSession, folder)
        self._arriving = files
        self._in_focus = col("dataset") == focus_dataset
        self._results = f"{folder}/results"
        self._documents = documents or default_document_store(self._results)
        self._month = zeroifnull(to_month_index(col("year"), col("month")))
        self._files = self._table(
            "files", StructType.fromDDL(_FILES_SCHEMA), _FILE_KEYS, file_name_bucket()
        )
        self._lines = self._table(
            "lines",
            StructType.fromDDL(_LINES_SCHEMA),
            ["file_id", "line_no"],
            self._month,
        )
        summary_schema = compute_monthly_summaries(
            self._lines.read(parts=()), self._in_focus
        ).schema
        self._summaries = self._table("summaries", summary_schema, _GROUP, self._month)

    def _sinks(self) -> Sinks:
        return {"downloads": self._arriving.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_work(self.spark):
            affected_months = self._replace_lines(batch_df, batch_id)
        summaries_df = compute_monthly_summaries(
            self._lines.read(parts=affected_months), self._in_focus
        )
        overwrite_partitions(
            self._summaries, summaries_df, _GROUP, affected_months, batch_id
        )
        write_results(
            *merge_monthly_summaries(materialise(self._summaries.read())),
            self._results,
            self._documents,
        )

    def _replace_lines(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Replace the lines of superseded downloads with those of newer ones, and return the affected months."""
        latest_files_df = materialized(get_latest_file_ids(batch_df))
        stored_files_df = self._files.read(
            batch_id, self._files.parts_of(latest_files_df)
        )
        joined_df = latest_files_df.join(
            stored_files_df.select(
                *_FILE_KEYS, struct("file_id", "months").alias("old")
            ),
            _FILE_KEYS,
            "left",
        )
        newer_files_df = materialized(
            joined_df.where(coalesce(col("file_id") > col("old.file_id"), lit(True)))
        )

        parsed_df = parse_downloads(
            batch_df.join(newer_files_df, "file_id", "left_semi")
        )
        invalid_df = parsed_df.where(col("reason").isNotNull()).select(
            "dataset", "file_id", "line_no", "reason", "text"
        )
        write_files(invalid_df, f"{self.folder}/quarantine/batch={batch_id}", "parquet")

        old_months = (
            newer_files_df.select(explode("old.months").alias("month_no"))
            .agg(collect_set("month_no"))
            .first()[0]
        )
        deletes_df = self._lines.read(batch_id, old_months).join(
            newer_files_df.select("old.file_id"), "file_id", "left_semi"
        )
        inserts_df = parsed_df.where(col("kind") == "reading").select(
            *deletes_df.columns
        )
        changes_df = inserts_df.unionByName(
            deletes_df.withColumn("leaves", lit(True)), allowMissingColumns=True
        )
        file_months_df = inserts_df.groupBy("file_id").agg(
            collect_set(self._month).alias("months")
        )
        self._files.upsert(
            newer_files_df.join(file_months_df, "file_id", "left"), batch_id
        )
        return self._lines.upsert(changes_df, batch_id, delete_where=col("leaves"))

    def result(self) -> DataFrame:
        return read_statistics(self.spark, self._results)

    def lines(self) -> DataFrame:
        """Return the prepared lines of the latest download of each file."""
        return self._lines.read()

    def quarantined(self) -> DataFrame:
        """Return rejected files and malformed lines of all downloads parsed so far, with ``file_id`` and ``reason``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine").drop("batch")
