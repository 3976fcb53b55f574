"""Windowed streaming aggregations: daily means, sliding windows and sessionised high-carbon episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    make_dt_interval,
    sequence,
    size,
    struct,
    when,
    window,
)

from gridlume.functions.clock import timestamp_to_month_index
from gridlume.functions.measures import is_finite, mean_aggregates
from gridlume.operators.current import (
    ZONE_HOUR_KEYS,
    key_by_zone_hour,
    drop_missing_keys,
)
from gridlume.schema import MEASURES
from gridlume.streaming.job import (
    Sinks,
    StreamJob,
    create_append_sink,
    deduplicate_messages,
    create_upsert_sink,
)


def filter_carbon_reports(messages: DataFrame) -> DataFrame:
    """Return the non-withdrawn messages that have a zone, a timestamp and a finite carbon value."""
    return drop_missing_keys(messages).where(~col("withdrawn") & is_finite("carbon"))


class DailyMeans(StreamJob):
    """Computes daily means per country from on-time messages and routes late ones to a side table for restatement.

    A message is late if it was published more than ``closes_after_hours`` after the start of its day. This depends only
    on the message, so unlike a watermark it gives the same result in any arrival order.
    """

    def __init__(self, messages: DataFrame, folder: str, closes_after_hours: int = 48):
        super().__init__(messages.sparkSession, folder)
        day = col("ts").cast("date")
        is_late = col("late")
        cutoff_ts = day.cast("timestamp_ntz") + make_dt_interval(
            hours=lit(closes_after_hours)
        )
        valid_df = messages.where(~col("withdrawn") & col("ts").isNotNull())
        flagged_df = valid_df.withColumns(
            {"day": day, "late": col("published_at") > cutoff_ts}
        )
        self._late = deduplicate_messages(flagged_df.where(is_late).drop("late"))
        self._days = (
            deduplicate_messages(
                flagged_df.select("message_id", "country", "day", is_late, *MEASURES)
            )
            .withColumns(
                {measure: when(~is_late, col(measure)) for measure in MEASURES}
            )
            .groupBy("country", "day")
            .agg(
                count_if(~is_late).alias("n_on_time"),
                count_if(is_late).alias("n_late"),
                *mean_aggregates(),
            )
        )
        self._daily = self._table(
            "daily",
            self._days.schema,
            ["country", "day"],
            timestamp_to_month_index("day"),
        )

    def _sinks(self) -> Sinks:
        return {
            "daily": create_upsert_sink(self._daily, self._days),
            "late": create_append_sink(f"{self.folder}/late", self._late),
        }

    def result(self) -> DataFrame:
        return self._daily.read()

    def late_messages(self) -> DataFrame:
        """Return the deduplicated messages published after the cutoff for their ``day``."""
        return self._appended("late", self._late.schema)


class SlidingMeans(StreamJob):
    """Computes mean and peak carbon per zone over sliding windows, upserting the windows updated by each batch."""

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        length: str = "24 hours",
        step: str = "6 hours",
    ):
        super().__init__(messages.sparkSession, folder)
        aggregates = {
            "n_messages": count("*"),
            "avg_carbon_intensity": avg("carbon"),
            "max_carbon_intensity": F.max("carbon"),
        }
        self._means = (
            deduplicate_messages(
                filter_carbon_reports(messages).select(
                    "message_id", "zone_id", "ts", "carbon"
                )
            )
            .groupBy("zone_id", window("ts", length, step))
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select("zone_id", col("window.start").alias("window_start"), *aggregates)
        )
        self._windows = self._table(
            "windows",
            self._means.schema,
            ["zone_id", "window_start"],
            timestamp_to_month_index("window_start"),
        )

    def _sinks(self) -> Sinks:
        return {"windows": create_upsert_sink(self._windows, self._means)}

    def result(self) -> DataFrame:
        return self._windows.read()


class HighCarbonEpisodes(StreamJob):
    """Sessionises each zone's high-carbon reports into episodes, with at most one hour between consecutive reports.

    Reports in the same clock hour always share an episode, so a batch is pre-aggregated to one interval per zone and
    hour. These are merged with nearby published episodes, which lets a late report join two episodes. An episode is
    stored in every month partition within an hour of its time range, so a batch only needs to read its own months.
    Spark's session window would require either a watermark or rewriting all sessions after every batch, and would
    process a skewed zone in a single task.
    """

    _TOTALS = {
        "first_ts": F.min,
        "last_ts": F.max,
        "n_messages": F.sum,
        "peak_carbon": F.max,
    }

    def __init__(self, messages: DataFrame, folder: str, threshold: float = 400.0):
        super().__init__(messages.sparkSession, folder)
        high_carbon_df = filter_carbon_reports(messages).where(
            col("carbon") >= threshold
        )
        interval_columns = dict(
            zip(
                self._TOTALS, (col("ts"), col("ts"), lit(1).cast("long"), col("carbon"))
            )
        )
        self._reports = key_by_zone_hour(
            deduplicate_messages(
                high_carbon_df.select("message_id", "zone_id", "ts", "carbon")
            )
        ).withColumns(interval_columns)
        schema_df = self._reports.select(
            timestamp_to_month_index("ts").alias("month_no"), "zone_id", *self._TOTALS
        )
        self._episodes = self._table(
            "episodes",
            schema_df.schema,
            ["month_no", "zone_id", "first_ts"],
            col("month_no"),
        )

    def _sinks(self) -> Sinks:
        return {"episodes": self._reports.writeStream.foreachBatch(self._publish)}

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        first_ts = col("first_ts")
        last_ts = col("last_ts")
        max_gap = expr("INTERVAL 1 HOUR")
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in self._TOTALS.items()
        ]
        hourly_df = self._saved(
            batch_df.groupBy(*ZONE_HOUR_KEYS)
            .agg(*aggregates)
            .withColumn("month_no", timestamp_to_month_index(first_ts))
        )
        stored_df = self._episodes.read(
            before=batch_id, parts=self._episodes.parts_of(hourly_df)
        )
        candidates_df = (
            stored_df.join(hourly_df, ["zone_id", "month_no"], "left_semi")
            .drop("month_no")
            .distinct()
        )
        intervals_df = hourly_df.select(*candidates_df.columns).unionByName(
            candidates_df.withColumn("published", struct(*self._TOTALS)),
            allowMissingColumns=True,
        )

        # Each zone has at most two intervals per clock hour in this window, regardless of its report volume.
        zone_window = Window.partitionBy("zone_id").orderBy(
            first_ts, last_ts, "published"
        )
        is_episode_start = (
            first_ts
            > F.max(last_ts).over(
                zone_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + max_gap
        )
        merged_df = (
            intervals_df.withColumn("begins", is_episode_start)
            .withColumn("chain_no", count_if("begins").over(zone_window))
            .groupBy("zone_id", "chain_no")
            .agg(
                struct(*aggregates).alias("whole"),
                collect_list("published").alias("joined"),
                count("*").alias("n"),
            )
            .where(col("n") > size("joined"))
        )
        superseded_episodes = F.filter(
            "joined", lambda episode: episode["first_ts"] != col("whole.first_ts")
        )
        changes_df = merged_df.select(
            "zone_id", "whole", inline(array_append(superseded_episodes, col("whole")))
        )
        changes_by_month_df = changes_df.withColumn(
            "month_no",
            explode(
                sequence(
                    timestamp_to_month_index(first_ts - max_gap),
                    timestamp_to_month_index(last_ts + max_gap),
                )
            ),
        )
        self._episodes.upsert(
            changes_by_month_df,
            batch_id,
            delete_where=first_ts != col("whole.first_ts"),
        )

    def result(self) -> DataFrame:
        return (
            self._episodes.read()
            .where(col("month_no") == timestamp_to_month_index("first_ts"))
            .drop("month_no")
        )
