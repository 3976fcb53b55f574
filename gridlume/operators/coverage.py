"""Hourly data coverage per zone. Each day's hours are aggregated into a bitmask before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    day,
    explode,
    expr,
    last_day,
    lit,
    make_date,
    make_timestamp_ntz,
    map_from_entries,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gridlume.defaults import REPORTED_YEARS
from gridlume.functions.clock import (
    HOURS_PER_DAY,
    date_to_epoch_hour,
    epoch_hour_to_timestamp,
    to_month_index,
)
from gridlume.functions.measures import is_complete
from gridlume.operators.current import drop_missing_keys
from gridlume.operators.timeline import with_previous_hour


def _build_daily_bitmasks(readings: DataFrame) -> DataFrame:
    """Return the row count and the bitmasks of ``present`` and ``usable`` hours per zone and day."""
    hour_bit = expr("shiftleft(1, hour(ts))")
    return (
        drop_missing_keys(readings)
        .groupBy("zone_id", col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            bit_or(hour_bit).alias("present"),
            bit_or(when(is_complete(), hour_bit).otherwise(0)).alias("usable"),
        )
    )


def compute_monthly_completeness(
    readings: DataFrame, years: range = REPORTED_YEARS
) -> DataFrame:
    """Count expected, present and usable hours per zone for every month of ``years``, including empty months."""
    # Fill null timestamps with a sentinel before the reported years, so zones with no timestamps are still listed.
    sentinel_ts = make_timestamp_ntz(*map(lit, (years.start - 1, 1, 1, 0, 0, 0)))
    days = _build_daily_bitmasks(readings.withColumn("ts", coalesce("ts", sentinel_ts)))
    month_no = when(
        F.year("day").between(years[0], years[-1]),
        to_month_index(F.year("day"), F.month("day")),
    )
    counts = struct(
        F.sum(bit_count("present")).alias("present"),
        F.sum(bit_count("usable")).alias("usable"),
        F.sum("n_rows").alias("n_rows"),
    )
    months = days.groupBy("zone_id", month_no.alias("month_no")).agg(
        counts.alias("counts")
    )
    entry = when(col("month_no").isNotNull(), struct("month_no", "counts"))
    zones = months.groupBy("zone_id").agg(
        map_from_entries(collect_list(entry)).alias("delivered")
    )

    year, month = col("year"), col("month")
    month_counts = col("delivered")[to_month_index(year, month)]
    present, usable, n_rows = (
        zeroifnull(month_counts[name]) for name in ("present", "usable", "n_rows")
    )
    expected = day(last_day(make_date(year, month, lit(1)))) * HOURS_PER_DAY
    return (
        zones.withColumn("year", explode(lit(list(years))))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(
            "zone_id",
            year,
            month,
            expected.alias("expected_hours"),
            present.alias("present_hours"),
            usable.alias("usable_hours"),
            (n_rows - present).alias("extra_rows"),
            (usable / expected).alias("completeness"),
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each gap of consecutive missing hours between two readings of a zone."""
    mask = col("present")
    hour = col("hour_of_day")
    run_starts = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    run_ends = mask.bitwiseAND(bitwise_not(shiftright(mask, 1)))
    # Only hours that start or end a run within their day can be adjacent to an outage. A complete day has just two.
    run_boundaries = (
        _build_daily_bitmasks(readings)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .where(bit_get(run_starts.bitwiseOR(run_ends), hour) == 1)
        .select(
            "zone_id",
            (date_to_epoch_hour(col("day")) + hour).alias("hour_no"),
            (bit_get(run_starts, hour) == 1).alias("starts_run"),
        )
    )
    n_hours = col("hour_no") - col("previous") - 1
    return (
        with_previous_hour(run_boundaries)
        .where(col("starts_run") & (n_hours > 0))
        .select(
            "zone_id",
            epoch_hour_to_timestamp(col("previous") + 1).alias("gap_start"),
            epoch_hour_to_timestamp(col("hour_no") - 1).alias("gap_end"),
            n_hours.alias("n_hours"),
        )
    )
