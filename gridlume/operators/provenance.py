"""Provenance metrics: data quality by source, feed latency, and conflicts between downloaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    minute,
    second,
    when,
)

from gridlume.functions.clock import (
    MICROSECONDS_PER_HOUR,
    epoch_hour_to_date,
    to_epoch_micros,
)
from gridlume.functions.measures import is_complete, is_in_valid_range
from gridlume.operators.current import ZONE_HOUR_KEYS, key_by_zone_hour
from gridlume.schema import MEASURES


def score_sources(readings: DataFrame) -> DataFrame:
    """Return the row count, zone count and share of rows with each data quality issue per ``data_source``."""
    quality_issues = {
        "estimated": col("data_estimated"),
        "unlocated": col("zone_id").isNull() | col("ts").isNull(),
        "off_hour": (minute("ts") != 0) | (second("ts") != 0),
        "incomplete": ~is_complete(),
        "implausible": is_complete()
        & ~(is_in_valid_range("carbon") & is_in_valid_range("cfe")),
    }
    issue_counts = [
        count_if(condition).alias(name) for name, condition in quality_issues.items()
    ]
    zone_counts = readings.groupBy("data_source", "zone_id").agg(
        count("*").alias("n_rows"), *issue_counts
    )
    return zone_counts.groupBy("data_source").agg(
        F.sum("n_rows").alias("n_rows"),
        count("zone_id").alias("n_zones"),
        *(
            (F.sum(name) / F.sum("n_rows")).alias(f"{name}_share")
            for name in quality_issues
        ),
    )


def compute_publication_delays(messages: DataFrame) -> DataFrame:
    """Aggregate the delay to each zone-hour's first value and first metered value, per country and day.

    Delays are in hours from the end of the hour, and are negative for values published before it ended.
    Withdrawals contain no value and are excluded.
    """
    published_at = col("published_at")
    publish_times = {
        "first": published_at,
        "metered": when(~col("data_estimated"), published_at),
    }

    def min_delay_hours(ts: Column) -> Column:
        hour_end = (col("hour_no") + 1) * MICROSECONDS_PER_HOUR
        return (to_epoch_micros(F.min(ts)) - hour_end) / MICROSECONDS_PER_HOUR

    upserts = key_by_zone_hour(messages).where(~col("withdrawn"))
    delays = upserts.groupBy("country", *ZONE_HOUR_KEYS).agg(
        *(min_delay_hours(ts).alias(kind) for kind, ts in publish_times.items())
    )
    return delays.groupBy(
        "country", epoch_hour_to_date(col("hour_no")).alias("day")
    ).agg(
        count("*").alias("n_hours"),
        avg("first").alias("avg_first_delay"),
        count("metered").alias("n_metered"),
        avg("metered").alias("avg_metered_delay"),
        F.max("metered").alias("max_metered_delay"),
    )


def find_file_overlaps(lines: DataFrame) -> DataFrame:
    """Count the hours that appear in multiple files, and how many have conflicting measures, per dataset and zone."""
    by_hour = key_by_zone_hour(lines).groupBy("dataset", *ZONE_HOUR_KEYS)
    measure_ranges = [
        (F.max(name).cast("double") - F.min(name)).alias(f"{name}_gap")
        for name in MEASURES
    ]
    is_shared = col("shared")
    return (
        by_hour.agg(
            (F.min("file_id") < F.max("file_id")).alias("shared"), *measure_ranges
        )
        .groupBy("dataset", "zone_id")
        .agg(
            count("*").alias("n_hours"),
            count_if(is_shared).alias("n_shared"),
            count_if(is_shared & (greatest("carbon_gap", "cfe_gap") > 0)).alias(
                "n_conflicting"
            ),
            F.max(when(is_shared, col("carbon_gap"))).alias("max_carbon_gap"),
        )
    )
