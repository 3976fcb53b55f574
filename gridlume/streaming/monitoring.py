"""Feed monitoring: stale zones, estimation errors, and outliers against a zone's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    lit,
    make_dt_interval,
    stddev_samp,
    struct,
)

from gridlume.functions.clock import timestamp_to_month_index
from gridlume.functions.measures import is_in_valid_range
from gridlume.operators.current import drop_missing_keys
from gridlume.operators.estimates import MATCH_SCHEMA, match_estimates
from gridlume.runtime import temporary_work
from gridlume.streaming.job import Sinks, StreamJob
from gridlume.streaming.windows import filter_carbon_reports


class ZoneStatus(StreamJob):
    """Publishes a status table with each zone's latest reading after every batch.

    A zone is flagged ``silent`` if that reading is more than ``silent_after_hours`` older than the latest across all
    zones. Any batch can advance that timestamp, so the whole table is overwritten.
    """

    def __init__(self, messages: DataFrame, folder: str, silent_after_hours: int = 6):
        super().__init__(messages.sparkSession, folder)
        self._patience = make_dt_interval(hours=lit(silent_after_hours))
        reading = struct(col("ts").alias("last_ts"), "message_id", "carbon", "cfe")
        latest_df = (
            drop_missing_keys(messages)
            .where(~col("withdrawn"))
            .groupBy("zone_id")
            .agg(F.max(reading).alias("newest"))
        )
        self._newest = latest_df.select("zone_id", "newest.*")
        self._board = self._table(
            "board", self._newest.withColumn("silent", lit(False)).schema, ["zone_id"]
        )

    def _sinks(self) -> Sinks:
        return {
            "board": self._newest.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = self._saved(batch_df)
        max_ts = latest_df.agg(F.max("last_ts")).scalar()
        self._board.replace(
            latest_df.withColumn("silent", col("last_ts") + self._patience < max_ts),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._board.read()


class EstimateErrors(StreamJob):
    """Matches each estimate to the metered value that follows it.

    A stream-stream outer join would need a watermark to emit unmatched estimates, and would pair every estimate for a
    zone and timestamp with every metered value. Instead, messages are stored by month and each batch rematches only
    the affected zones and timestamps, so a better match that arrives later replaces the earlier one.
    """

    def __init__(self, messages: DataFrame, folder: str, within_hours: int = 48):
        super().__init__(messages.sparkSession, folder)
        self._within_hours = within_hours
        flagged_df = filter_carbon_reports(messages).where(
            col("data_estimated").isNotNull()
        )
        self._messages = flagged_df.select(
            "message_id", "zone_id", "ts", "published_at", "data_estimated", "carbon"
        )
        # Zone and timestamp are part of the key so that lookups on them are pushed down below the merge of deltas.
        self._seen = self._table(
            "messages",
            self._messages.schema,
            ["zone_id", "ts", "message_id"],
            timestamp_to_month_index("ts"),
        )
        self._matches = self._table(
            "matches", MATCH_SCHEMA, ["estimate_id"], timestamp_to_month_index("ts")
        )

    def _sinks(self) -> Sinks:
        return {"matches": self._messages.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._saved(batch_df.distinct())
        affected_months = self._seen.upsert(incoming_df, batch_id)
        affected_keys_df = incoming_df.select("zone_id", "ts").distinct()
        candidates_df = self._seen.read(parts=affected_months).join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        with temporary_work(self.spark):
            self._matches.upsert(
                match_estimates(candidates_df, self._within_hours), batch_id
            )

    def result(self) -> DataFrame:
        return self._matches.read()


def compute_hour_of_day_baselines(
    readings: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of in-range carbon values per zone and UTC hour of day.

    Groups with fewer than ``min_samples`` values or with zero variance are excluded.
    """
    is_usable = (count("*") >= min_samples) & (F.min("carbon") < F.max("carbon"))
    return (
        drop_missing_keys(readings)
        .where(is_in_valid_range("carbon"))
        .groupBy("zone_id", hour("ts").alias("hour_of_day"))
        .agg(
            avg("carbon").alias("baseline_avg"),
            stddev_samp("carbon").alias("baseline_std"),
            is_usable.alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )


class BaselineAlerts(StreamJob):
    """Appends one alert for each incoming value more than ``z_threshold`` standard deviations from its baseline.

    Baselines are computed from ``history`` once and persisted with the job, so batches never rescan the history and a
    restart uses the same baselines. They are joined per batch rather than in the streaming plan, where stateful
    deduplication would disable adaptive query execution and leave a heavily skewed zone in a single task.
    """

    _KEY = ("zone_id", "hour_of_day")

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        history: DataFrame,
        z_threshold: float = 3.0,
    ):
        super().__init__(messages.sparkSession, folder)
        self._deviations = z_threshold
        baselines_df = compute_hour_of_day_baselines(history)
        self._baselines = self._table("baselines", baselines_df.schema, self._KEY)
        if self._baselines.last_version() is None:
            self._baselines.replace(baselines_df, version=0)
        self._reports = filter_carbon_reports(messages).select(
            "message_id", "zone_id", "ts", "carbon"
        )
        self._alerts = self._table(
            "alerts",
            self._deviating(self._reports).schema,
            ["message_id"],
            timestamp_to_month_index("ts"),
        )

    def _deviating(self, reports: DataFrame) -> DataFrame:
        return (
            reports.withColumn("hour_of_day", hour("ts"))
            .join(self._baselines.read(), list(self._KEY))
            .where(
                F.abs(col("carbon") - col("baseline_avg"))
                > self._deviations * col("baseline_std")
            )
            .select(*reports.columns, "baseline_avg", "baseline_std")
        )

    def _sinks(self) -> Sinks:
        return {"alerts": self._reports.writeStream.foreachBatch(self._append)}

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = self._saved(self._deviating(batch_df).distinct())
        existing_alerts_df = self._alerts.read(
            before=batch_id, parts=self._alerts.parts_of(alerts_df)
        )
        self._alerts.upsert(
            alerts_df.join(existing_alerts_df, "message_id", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
