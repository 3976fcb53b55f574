"""Merge the change feed into the current readings table and its published yearly statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    year,
)
from pyspark.sql.types import StructType

from gridlume.functions.clock import timestamp_to_month_index
from gridlume.jobs.analysis import YEARLY_SCHEMA
from gridlume.operators.current import (
    VALUE_COLUMNS,
    current_readings,
    hour_start_column,
    get_latest_messages,
    missing_key_reasons,
)
from gridlume.operators.statistics import yearly_stats
from gridlume.runtime import materialized
from gridlume.sources.quarantine import quarantine_invalid_rows
from gridlume.sources.upsert_table import UpsertTable

_KEY = ["zone_id", "hour"]


def _next_version(table: UpsertTable) -> int:
    last_version = table.last_version()
    return 0 if last_version is None else last_version + 1


def get_current_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the current reading for each zone and ``hour``, with a ``year`` column."""
    return (
        current_readings(readings)
        .select("zone_id", hour_start_column(), *VALUE_COLUMNS)
        .withColumn("year", year("hour"))
    )


def _latest_by_hour(messages_df: DataFrame) -> DataFrame:
    """Materialize the latest message per zone and hour, so its size is known and small feeds avoid a store shuffle."""
    return materialized(
        get_latest_messages(messages_df).select(
            "zone_id", hour_start_column(), "message_id", "withdrawn", *VALUE_COLUMNS
        )
    )


class ReadingStore:
    """A table of current readings into which feed messages are upserted.

    Each row stores the ``message_id`` that last updated it, and withdrawn readings are kept as tombstones. A message
    is applied only if its id is higher, so replaying the same or older messages is a no-op.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = StructType.fromDDL(
            "zone_id string, hour timestamp_ntz, country string, carbon float, cfe float, data_estimated boolean, "
            "outcome string, message_id long"
        )
        self._spark = spark
        self._folder = base_path
        self._table = UpsertTable(
            spark,
            f"{base_path}/current",
            schema,
            _KEY,
            part=timestamp_to_month_index("hour"),
        )

    def is_loaded(self) -> bool:
        """Check whether a load has been committed to this table."""
        return self._table.last_version() is not None

    def load(self, readings: DataFrame) -> None:
        """Overwrite the table with the current reading for each zone and hour in ``readings``."""
        snapshot_df = get_current_hourly_readings(readings).withColumns(
            {"outcome": lit("kept"), "message_id": lit(None).cast("long")}
        )
        self._table.replace(snapshot_df, _next_version(self._table))

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert the latest message per key, reading only affected months. Quarantine messages with a missing key."""
        version = _next_version(self._table)
        valid_df = quarantine_invalid_rows(
            messages_df,
            missing_key_reasons(),
            f"{self._folder}/quarantine/merge={version}",
        )
        latest_df = _latest_by_hour(valid_df)
        matched_df = self._table.read(parts=self._table.parts_of(latest_df)).join(
            latest_df, _KEY, "left_semi"
        )
        stored_df = matched_df.select(
            *_KEY, struct("outcome", "message_id").alias("stored")
        )
        outcome = (
            when(col("withdrawn"), "withdrawn")
            .when(col("stored.outcome") != "withdrawn", "updated")
            .otherwise("inserted")
        )
        changes_df = (
            latest_df.join(stored_df, _KEY, "left")
            .where(coalesce(col("message_id") > col("stored.message_id"), lit(True)))
            .withColumn("outcome", outcome)
        )
        self._table.upsert(changes_df, version)

    def read(self) -> DataFrame:
        """Return the readings, excluding tombstones; ``outcome`` marks each as kept, updated or inserted."""
        return (
            self._table.read().where(col("outcome") != "withdrawn").drop("message_id")
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined messages from all merges, with their rejection ``reasons``."""
        return (
            self._spark.read.parquet(f"{self._folder}/quarantine")
            .drop("merge")
            .distinct()
        )


class PublishedYearlyStats:
    """Yearly statistics of current readings, refreshed incrementally for the country-years affected by the feed."""

    def __init__(self, spark: SparkSession, path: str):
        country_field, year_field, *stat_fields = StructType.fromDDL(YEARLY_SCHEMA)
        n_readings_field, touched_field = StructType.fromDDL(
            "n_readings long, touched boolean"
        )
        schema = StructType(
            [country_field, year_field, n_readings_field, *stat_fields, touched_field]
        )
        self._table = UpsertTable(spark, path, schema, ["country", "year"])

    def publish(self, current: DataFrame) -> None:
        """Overwrite the table with statistics for ``current``, the output of ``get_current_hourly_readings``."""
        stats_df = yearly_stats(current, count("*").alias("n_readings"))
        self._table.replace(
            stats_df.withColumn("touched", lit(False)), _next_version(self._table)
        )

    def refresh(self, current: DataFrame, messages_df: DataFrame) -> None:
        """Upsert the country-years affected by ``messages_df``, and delete those with no readings left.

        Statistics are recomputed rather than adjusted, because a withdrawn value cannot be retracted from a min or
        max. ``current`` is the snapshot before the messages are applied; only the affected years are scanned.
        """
        latest_df = _latest_by_hour(messages_df).withColumns(
            {"year": year("hour"), "touched": lit(True)}
        )
        affected_years = latest_df.agg(collect_set("year")).first()[0]
        is_unchanged = col("touched").isNull()
        stored_df = (
            current.where(col("year").isin(affected_years))
            .join(latest_df.select(*_KEY, "touched"), _KEY, "left")
            .select(
                "country",
                "year",
                "touched",
                is_unchanged.alias("counts"),
                "carbon",
                "cfe",
            )
            .withColumns(
                {
                    measure: when(is_unchanged, col(measure))
                    for measure in ("carbon", "cfe")
                }
            )
        )
        upserts_df = latest_df.where(~col("withdrawn")).withColumn("counts", lit(True))
        stats_df = yearly_stats(
            stored_df.unionByName(upserts_df.select(*stored_df.columns)),
            count_if("counts").alias("n_readings"),
            bool_or("touched").alias("touched"),
        )
        self._table.upsert(
            stats_df.where("touched"),
            _next_version(self._table),
            col("n_readings") == 0,
        )

    def read(self) -> DataFrame:
        """Return the statistics; ``touched`` marks rows refreshed since the last publish."""
        return self._table.read()
