"""Current values per zone and hour from a feed with duplicates, out-of-order messages, corrections and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, month, year

from gridlume.functions.clock import to_month_index, timestamp_to_month_index
from gridlume.operators.current import (
    VALUE_COLUMNS,
    hour_start_column,
    get_latest_messages,
    missing_key_reasons,
)
from gridlume.operators.statistics import compute_monthly_means_by_country
from gridlume.sources.quarantine import find_invalid_rows
from gridlume.streaming.job import (
    Sinks,
    StreamJob,
    create_append_sink,
    overwrite_partitions,
)

_KEY = ("zone_id", "hour")


def _latest_per_hour(messages: DataFrame) -> DataFrame:
    """Return the latest message per zone and hour.

    Withdrawals stay in state as tombstones, so an older message can never restore a withdrawn value.
    """
    return get_latest_messages(messages).select(
        "zone_id", hour_start_column(), "message_id", *VALUE_COLUMNS, "withdrawn"
    )


class FeedUpsert(StreamJob):
    """Applies each batch's upserts and deletes to a stored table. Messages without a key are quarantined."""

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages.sparkSession, folder)
        self._latest = _latest_per_hour(messages)
        self._unusable = find_invalid_rows(messages, missing_key_reasons())
        self._current = self._table(
            "current",
            self._latest.drop("withdrawn").schema,
            _KEY,
            timestamp_to_month_index("hour"),
        )

    def _sinks(self) -> Sinks:
        return {
            "current": self._latest.writeStream.outputMode("update").foreachBatch(
                self._apply
            ),
            "quarantine": create_append_sink(
                f"{self.folder}/quarantine", self._unusable
            ),
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.upsert(batch_df, batch_id, delete_where=col("withdrawn"))

    def result(self) -> DataFrame:
        return self._current.read()

    def quarantined(self) -> DataFrame:
        """Return the messages that are missing a zone or timestamp, with their ``reasons``."""
        return self._appended("quarantine", self._unusable.schema)


class CorrectedMeans(StreamJob):
    """Maintains monthly means per country, where a correction replaces the earlier value and a withdrawal removes it.

    The months affected by a batch are recomputed from the current values. Subtracting from stored sums would be
    cheaper, but a single extreme value that is later withdrawn would corrupt them permanently.
    """

    _GROUP = ("country", "year", "month")

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages.sparkSession, folder)
        calendar_columns = {"year": year("hour"), "month": month("hour")}
        self._latest = (
            _latest_per_hour(messages)
            .drop("message_id", "data_estimated")
            .withColumns(calendar_columns)
        )
        month_index = to_month_index(col("year"), col("month"))
        self._standing = self._table(
            "standing", self._latest.drop("withdrawn").schema, _KEY, month_index
        )
        self._monthly = self._table(
            "monthly", self._means(self._latest).schema, self._GROUP, month_index
        )

    @staticmethod
    def _means(current_df: DataFrame) -> DataFrame:
        return compute_monthly_means_by_country(
            current_df, count("*").alias("n_readings")
        )

    def _sinks(self) -> Sinks:
        return {
            "standing": self._latest.writeStream.outputMode("update").foreachBatch(
                self._apply
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_months = self._standing.upsert(
            batch_df, batch_id, delete_where=col("withdrawn")
        )
        overwrite_partitions(
            self._monthly,
            self._means(self._standing.read(parts=affected_months)),
            self._GROUP,
            affected_months,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._monthly.read()
