"""Statistics by grid region and local time, using the country lookup table.

Readings are aggregated before the join, which avoids skew on country without requiring a broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    grouping,
    hour,
    lit,
    minute,
    pmod,
    weekday,
    when,
)

from gridlume.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, MINUTES_PER_DAY
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.operators.summaries import (
    merged_extremes_and_means,
    merged_means,
    summarise,
    total,
)

_HIERARCHY = {"region": "grid_region", "country": "country", "zone": "zone_id"}
_SATURDAY = 5


def roll_up_regions(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up yearly row counts, zone counts and means for ``countries`` at zone, country, region and world level."""
    keys = list(_HIERARCHY.values())
    levels_finest_first = [
        when(grouping(key) == 0, level) for level, key in reversed(_HIERARCHY.items())
    ]
    level = coalesce(*levels_finest_first, lit("world")).alias("level")
    return (
        summarise(drop_missing_country_or_time(readings), "year", "country", "zone_id")
        .join(countries.select("country", "grid_region"), "country")
        .groupingSets(
            [["year", *keys[:depth]] for depth in range(len(keys) + 1)], "year", *keys
        )
        .agg(
            level,
            total("n_rows"),
            count_distinct("zone_id").alias("n_zones"),
            *merged_means()
        )
        .select(
            "level",
            "year",
            *keys,
            "n_rows",
            "n_zones",
            "avg_carbon_intensity",
            "avg_cfe"
        )
    )


def compute_local_hour_stats(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute weekday and weekend statistics per country and local hour. UTC offsets need not be whole hours."""
    minute_of_week = weekday("ts") * MINUTES_PER_DAY + hour("ts") * 60 + minute("ts")
    offset = col("utc_offset_minutes")
    hour_of_week = pmod(
        floor((col("minute_of_week").cast("long") + offset) / 60), lit(HOURS_PER_WEEK)
    )
    return (
        summarise(
            drop_missing_country_or_time(readings),
            "country",
            minute_of_week.alias("minute_of_week"),
        )
        .join(countries.where(offset.isNotNull()), "country")
        .groupBy(
            "country",
            (hour_of_week >= _SATURDAY * HOURS_PER_DAY).alias("weekend"),
            (hour_of_week % HOURS_PER_DAY).cast("int").alias("local_hour"),
        )
        .agg(total("n_rows"), *merged_extremes_and_means())
    )
