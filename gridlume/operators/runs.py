"""Gaps-and-islands detection of consecutive hours with a stuck carbon value or a high carbon-free share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_get, col, lit

from gridlume.defaults import CLEAN_CFE_THRESHOLD
from gridlume.functions.clock import HOURS_PER_DAY, epoch_hour_to_timestamp
from gridlume.functions.days import shift_mask_to_slot, build_bitmask
from gridlume.functions.measures import is_finite
from gridlume.operators.current import (
    get_current_daily_arrays,
    get_finite_hours,
    explode_hours,
    same_day_value_at,
)
from gridlume.operators.timeline import merge_spans


def _merge_into_runs(
    spans: DataFrame, alike: tuple[str, ...] = (), **agg_funcs
) -> DataFrame:
    """Merge adjacent ``spans`` of hours into maximal runs, adding ``first_hour``, ``last_hour`` and ``n_hours``."""
    first, last = col("first"), col("last")
    run_cols = {
        "first_hour": epoch_hour_to_timestamp(first),
        "last_hour": epoch_hour_to_timestamp(last),
        "n_hours": last - first + 1,
    }
    return merge_spans(spans, lit(1), agg_funcs, alike=alike).withColumns(run_cols)


def find_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of constant carbon lasting at least ``min_hours``. Zero is excluded, as it is normal on clean grids."""
    carbon = col("carbon")
    hours = get_finite_hours(readings, "carbon").where(carbon != 0)
    if min_hours > 1:
        is_day_boundary = col("hour_of_day").isin(0, HOURS_PER_DAY - 1)
        hours = hours.where(
            (carbon == same_day_value_at(-1))
            | (carbon == same_day_value_at(1))
            | is_day_boundary
        )
    runs = _merge_into_runs(
        hours.withColumns({"first": col("hour_no"), "last": col("hour_no")}),
        alike=("carbon",),
    )
    return runs.where(col("n_hours") >= min_hours).select(
        "zone_id", "first_hour", "last_hour", "n_hours", carbon
    )


def find_clean_energy_runs(
    readings: DataFrame, threshold: float = CLEAN_CFE_THRESHOLD
) -> DataFrame:
    """Find runs with a carbon-free share of at least ``threshold``, with each run's minimum and mean share.

    The hour of day plus the count of the day's clean hours from that hour onward is constant within a run. Grouping
    by this key reduces each day to a few spans before the next shuffle.
    """
    hour, mask = col("hour_of_day"), col("clean")
    clean_mask_expr = build_bitmask(
        "values", lambda cfe: is_finite(cfe) & (cfe >= threshold)
    )
    spans = (
        explode_hours(
            get_current_daily_arrays(readings, "cfe").withColumn(
                "clean", clean_mask_expr
            ),
            "cfe",
        )
        .where(bit_get(mask, hour) == 1)
        .groupBy("zone_id", "day", hour + bit_count(shift_mask_to_slot(mask, hour)))
        .agg(
            F.min("hour_no").alias("first"),
            F.max("hour_no").alias("last"),
            F.min("cfe").alias("min_cfe"),
            F.sum("cfe").alias("sum_cfe"),
        )
    )
    runs = _merge_into_runs(spans, min_cfe=F.min, sum_cfe=F.sum).withColumn(
        "avg_cfe", col("sum_cfe") / col("n_hours")
    )
    return runs.select(
        "zone_id", "first_hour", "last_hour", "n_hours", "min_cfe", "avg_cfe"
    )
