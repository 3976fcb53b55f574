"""Resumable download ingestion: a ledger of all downloads and a landing table with each file's latest content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, struct, unhex, when, xxhash64
from pyspark.sql.types import StructType

from gridlume.operators.skew import OrderedGroups
from gridlume.runtime import materialized
from gridlume.sources.upsert_table import UpsertTable

_FILE_KEY = ["dataset", "file_name"]
_ORDER_COLUMNS = ["fetched_at", "file_id"]
_DOWNLOAD_SCHEMA = (
    "file_id long, dataset string, file_name string, fetched_at timestamp_ntz"
)
_N_FILE_NAME_BUCKETS = 32


def file_name_bucket() -> Column:
    """Return the hash bucket of the file key, so that all downloads of a file share a table partition."""
    return pmod(xxhash64(*_FILE_KEY), lit(_N_FILE_NAME_BUCKETS))


def classify_downloads(downloads_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``is_current`` by comparing content digests. Requires each file's full download history."""
    digest = col("digest")
    prev_digest = col("digest_before")
    ordered_groups = OrderedGroups.of(
        downloads_df.where(digest.isNotNull()), _FILE_KEY, _ORDER_COLUMNS
    )
    with_prev_digest = ordered_groups.with_previous("digest_before", digest)
    new_or_changed = with_prev_digest.where(~digest.eqNullSafe(prev_digest)).with_next(
        "successor", col("file_id")
    )

    def add_status(
        df: DataFrame, status: Column | str, is_current: Column | bool
    ) -> DataFrame:
        return df.select(
            *downloads_df.columns,
            lit(status).alias("status"),
            lit(is_current).alias("is_current"),
        )

    return (
        add_status(
            new_or_changed.rows,
            when(prev_digest.isNull(), "new").otherwise("changed"),
            col("successor").isNull(),
        )
        .unionByName(
            add_status(
                with_prev_digest.rows.where(digest == prev_digest), "unchanged", False
            )
        )
        .unionByName(add_status(downloads_df.where(digest.isNull()), "failed", False))
    )


class DownloadIngestor:
    """Ingests downloads incrementally, maintaining the ``ledger`` and ``landing`` tables under one directory.

    File contents are compared by SHA-256 digest, so only new and changed files are copied. Each run commits the
    landing table first and the ledger last, both versioned by run number. If it is interrupted between the two
    commits, the next run reuses the number and overwrites that landing version.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        ledger_schema = StructType.fromDDL(
            f"{_DOWNLOAD_SCHEMA}, digest binary, run_no int, status string, is_current boolean"
        )
        landing_schema = StructType.fromDDL(f"{_DOWNLOAD_SCHEMA}, body string")
        self._folder = base_path
        self.ledger = UpsertTable(
            spark, f"{base_path}/ledger", ledger_schema, ["file_id"]
        )
        self.landing = UpsertTable(
            spark,
            f"{base_path}/landing",
            landing_schema,
            _FILE_KEY,
            part=file_name_bucket(),
        )

    def run(self, downloads_df: DataFrame) -> int | None:
        """Ingest downloads not yet in the ledger. Return the run number, or None if there was nothing to do."""
        last_run = self.ledger.last_version()
        ledger_df = self.ledger.read()
        pending_ids_df = downloads_df.select("file_id").join(
            ledger_df, "file_id", "left_anti"
        )
        min_id, max_id = pending_ids_df.agg(F.min("file_id"), F.max("file_id")).first()
        if min_id is None and last_run is not None:
            return None
        run_no = (last_run or 0) + 1

        # The range filter lets the scans below skip already ingested files. The join carries digests, not contents.
        in_range = col("file_id").between(min_id, max_id)
        digests_df = downloads_df.where(in_range).select(
            *_FILE_KEY, *_ORDER_COLUMNS, unhex(sha2("body", 256)).alias("digest")
        )
        new_df = materialized(
            digests_df.join(ledger_df, "file_id", "left_anti").withColumn(
                "run_no", lit(run_no)
            )
        )

        # Reclassify existing entries with the same file keys, because downloads may arrive out of order.
        classification = struct("status", "is_current")
        file_keys_df = new_df.select(*_FILE_KEY).distinct()
        existing_df = ledger_df.join(file_keys_df, _FILE_KEY, "left_semi").select(
            *new_df.columns, classification.alias("recorded")
        )
        classified_df = classify_downloads(
            existing_df.unionByName(new_df, allowMissingColumns=True)
        )
        changes_df = materialized(
            classified_df.where(~classification.eqNullSafe(col("recorded")))
        )

        newly_current_df = changes_df.where(
            col("is_current") & (col("run_no") == run_no)
        )
        self.landing.upsert(
            downloads_df.where(in_range).join(newly_current_df, "file_id", "left_semi"),
            run_no,
        )
        self.ledger.upsert(changes_df, run_no)
        return run_no

    def landed(self) -> DataFrame:
        """Return the current download of each file. Raise ``FileNotFoundError`` if no run has been committed."""
        last_run = self.ledger.last_version()
        if last_run is None:
            raise FileNotFoundError(
                f"no downloads have been taken in at {self._folder}"
            )
        return self.landing.read(before=last_run + 1)
