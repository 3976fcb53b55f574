"""Streaming versions of the standard reports. Their state holds one row per country-year or month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gridlume.defaults import FOCUS_COUNTRY, YEARLY_RESULT
from gridlume.jobs.publish import build_ranking_writers, read_rankings
from gridlume.operators.statistics import monthly_means, yearly_stats
from gridlume.runtime import run_concurrently
from gridlume.sources.upsert_table import UpsertTable
from gridlume.streaming.job import Sinks, StreamJob, create_upsert_sink


class LiveYearlyStats(StreamJob):
    """Upserts the yearly statistics updated by each batch into a collection of JSON documents."""

    def __init__(self, readings: DataFrame, folder: str):
        super().__init__(readings.sparkSession, folder)
        self._statistics = yearly_stats(readings, count("*").alias("n_rows"))
        path = f"{folder}/{YEARLY_RESULT}"
        self._collection = UpsertTable(
            self.spark, path, self._statistics.schema, ["country", "year"], "json"
        )

    def _sinks(self) -> Sinks:
        return {"yearly": create_upsert_sink(self._collection, self._statistics)}

    def result(self) -> DataFrame:
        return self._collection.read()


class LiveRankings(StreamJob):
    """Overwrites a country's four published rankings after each batch.

    All months are kept in state, not only the ranked ones, because a month that drops out of a ranking can re-enter it.
    """

    def __init__(self, readings: DataFrame, folder: str, country: str = FOCUS_COUNTRY):
        super().__init__(readings.sparkSession, folder)
        self._monthly = monthly_means(readings, country)

    def _sinks(self) -> Sinks:
        return {
            "monthly": self._monthly.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def _publish(self, monthly_df: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            monthly_df.sparkSession,
            build_ranking_writers(self._saved(monthly_df), self.folder),
        )

    def result(self) -> DataFrame:
        return read_rankings(self.spark, self.folder)
