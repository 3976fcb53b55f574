"""Smoothing, interpolation and downsampling of each zone's hourly carbon series for charts and models."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    expr,
    first,
    get,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from gridlume.functions.clock import HOURS_PER_DAY, epoch_hour_to_timestamp
from gridlume.functions.days import shift_mask_to_slot, build_bitmask, sum_non_null
from gridlume.functions.measures import is_finite, is_missing
from gridlume.functions.rows import concat_matching_labels
from gridlume.operators.current import (
    get_current_daily_arrays,
    get_finite_hours,
    hour_start_column,
    explode_hours,
    same_day_value_at,
)
from gridlume.operators.timeline import (
    zone_block_window,
    trailing_days_window,
    with_daily_block_overlap,
    with_block_overlap,
)

TRAILING_DAYS = {"day": 1, "week": 7}


def _trailing_window_parts(n_days: int) -> Column:
    """Build the partial aggregates for all trailing windows of ``n_days`` that end on a row's day.

    These windows share the full days in the middle. ``ends`` holds the 48 hourly slots of the first and last day,
    of which each window covers 24 consecutive slots.
    """
    first_day_window = trailing_days_window(n_days, n_days)
    zeros = array_repeat(lit(0.0), HOURS_PER_DAY)

    def sum_middle_days(metric: Column) -> Column:
        return (
            zeroifnull(F.sum(metric).over(trailing_days_window(n_days - 1, 1)))
            if n_days > 1
            else lit(0)
        )

    return struct(
        concat(coalesce(first("terms").over(first_day_window), zeros), "terms").alias(
            "ends"
        ),
        (
            zeroifnull(first("mask").over(first_day_window))
            + shiftleft("mask", HOURS_PER_DAY)
        ).alias("ends_mask"),
        sum_middle_days(col("total")).alias("middle_total"),
        sum_middle_days(bit_count("mask")).cast("long").alias("middle_count"),
    )


def compute_trailing_means(
    readings: DataFrame, spans: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Compute the count and mean of finite carbon values over trailing windows ending at each reading.

    ``spans`` maps window names to lengths in days. Spark recomputes a sliding frame for every row, so the window
    functions run over days instead of hours. Values are never subtracted from a running sum, so an extreme outlier
    affects only the windows that contain it.
    """
    zero_filled = transform(
        "values", lambda carbon: when(is_finite(carbon), carbon).otherwise(0.0)
    )
    days = (
        with_daily_block_overlap(
            get_current_daily_arrays(readings, "carbon"), before=max(spans.values())
        )
        .withColumns({"terms": zero_filled, "mask": build_bitmask("values", is_finite)})
        .withColumn("total", sum_non_null("terms"))
        .withColumns(
            {
                f"{span}_parts": _trailing_window_parts(n_days)
                for span, n_days in spans.items()
            }
        )
        .where("own")
    )

    def build_window_stats(span: str) -> tuple[Column, Column]:
        parts = col(f"{span}_parts")
        start = col("hour_of_day") + 1
        sum_sql = " + ".join(
            f"get({span}_parts.ends, hour_of_day + {slot + 1})"
            for slot in range(HOURS_PER_DAY)
        )
        count = parts["middle_count"] + bit_count(
            shift_mask_to_slot(parts["ends_mask"], start) % 2**HOURS_PER_DAY
        )
        return count.alias(f"n_{span}"), try_divide(
            parts["middle_total"] + expr(sum_sql), count
        ).alias(f"avg_{span}")

    return explode_hours(days, "carbon").select(
        "zone_id",
        hour_start_column(),
        *chain.from_iterable(map(build_window_stats, spans)),
    )


def interpolate_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate carbon for each hour in gaps of at most ``max_gap_hours`` between two finite values.

    Only hours adjacent to a missing value or to midnight can bound a gap, so only those are sorted.
    """
    finite_hours = get_finite_hours(readings, "carbon").withColumn(
        "may_end_hole", is_missing(same_day_value_at(-1))
    )
    boundaries = with_block_overlap(
        finite_hours.where(col("may_end_hole") | is_missing(same_day_value_at(1))),
        before=max_gap_hours + 1,
    )
    carbon = col("carbon").cast("double")
    gap_hours = col("gap_hours")
    step = col("step")
    lag_cols = {
        "from_hour": lag("hour_no").over(zone_block_window()),
        "from": lag(carbon).over(zone_block_window()),
    }
    gaps = (
        boundaries.withColumns(lag_cols)
        .withColumn("gap_hours", (col("hour_no") - col("from_hour") - 1).cast("int"))
        .where(col("own") & col("may_end_hole") & gap_hours.between(1, max_gap_hours))
    )
    return gaps.withColumn("step", explode(sequence(lit(1), gap_hours))).select(
        "zone_id",
        epoch_hour_to_timestamp(col("from_hour") + step).alias("hour"),
        (col("from") + (carbon - col("from")) * step / (gap_hours + 1)).alias("carbon"),
        gap_hours,
    )


def downsample_weekly(readings: DataFrame) -> DataFrame:
    """Keep each week's first, last, minimum and maximum carbon reading for line charts (M4 downsampling)."""
    hour_no = col("hour_no")
    carbon = col("carbon")
    point = struct(hour_no, carbon)
    role_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "min": min_by(point, struct(carbon, hour_no)),
        "max": min_by(point, struct(-carbon, hour_no)),
    }
    # A weekly first, last, min or max is also a daily one, which leaves about four candidate hours per day.
    finite_values = col("known")
    daily_candidates = array(
        get(finite_values, 0),
        get(finite_values, size(finite_values) - 1),
        array_min(finite_values),
        array_max(finite_values),
    )
    days = get_current_daily_arrays(readings, "carbon").withColumn(
        "known", F.filter("values", is_finite)
    )
    candidates = explode_hours(days.withColumn("landmarks", daily_candidates), "carbon")
    week_start = date_sub("day", weekday("day")).alias("week_start")
    weeks = candidates.where(array_contains("landmarks", carbon)).groupBy(
        "zone_id", week_start
    )
    weekly_points = weeks.agg(*(agg.alias(role) for role, agg in role_aggs.items()))
    return weekly_points.select("*", inline(array_distinct(array(*role_aggs)))).select(
        "zone_id",
        "week_start",
        hour_start_column(),
        carbon,
        concat_matching_labels(
            {role: col(role)["hour_no"] == hour_no for role in role_aggs}
        ).alias("roles"),
    )
