"""Serve the two dashboards from the published collections, without scanning the raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlume.defaults import COMPARED_COUNTRIES, MONTHLY_RESULT, YEARLY_RESULT
from gridlume.jobs.analysis import MONTHLY_SCHEMA, YEARLY_SCHEMA
from gridlume.operators.dashboards import (
    TimeRange,
    in_time_range,
    build_monthly_panels,
    build_yearly_panels,
)
from gridlume.sources.documents import DocumentStore


def _filter_time_range(points: DataFrame, time_range: TimeRange | None) -> DataFrame:
    return (
        points
        if time_range is None
        else points.where(in_time_range(col("timestamp"), time_range))
    )


def yearly_dashboard(
    spark: SparkSession,
    document_store: DocumentStore,
    countries: Sequence[str] = COMPARED_COUNTRIES,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return yearly ``panel, label, timestamp, value`` rows for ``countries``, optionally within ``time_range``."""
    return _filter_time_range(
        build_yearly_panels(
            document_store.read(spark, YEARLY_RESULT, YEARLY_SCHEMA), countries
        ),
        time_range,
    )


def monthly_dashboard(
    spark: SparkSession,
    document_store: DocumentStore,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return the published monthly means as ``panel, label, timestamp, value``, optionally within ``time_range``."""
    return _filter_time_range(
        build_monthly_panels(
            document_store.read(spark, MONTHLY_RESULT, MONTHLY_SCHEMA)
        ),
        time_range,
    )
