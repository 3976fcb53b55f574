"""Window operations on hourly time series that avoid loading a zone's full history into one task.

The time axis is partitioned into blocks of about three months. For a fixed lookback or lookahead, rows near a
boundary are replicated to the adjacent block. Runs have unbounded length, so they are detected per block, and only
the partial runs at block boundaries are merged in a second pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from gridlume.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour_to_block,
    date_to_epoch_hour,
)
from gridlume.operators.current import key_by_zone_hour, get_latest_per_key

ZONE_BLOCK_KEYS = ["zone_id", "block"]


def zone_block_window() -> WindowSpec:
    """Return a window partitioned by zone and block and ordered by hour, for use with ``with_block_overlap``."""
    return Window.partitionBy(*ZONE_BLOCK_KEYS).orderBy("hour_no")


def trailing_days_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` days earlier, for use with ``with_daily_block_overlap``."""
    return (
        Window.partitionBy(*ZONE_BLOCK_KEYS)
        .orderBy("day_no")
        .rangeBetween(-max_lag, -min_lag)
    )


def _replicate_to_blocks(
    df: DataFrame, hour_no: Column, before: int, after: int
) -> DataFrame:
    target_blocks = sequence(
        epoch_hour_to_block(hour_no - after), epoch_hour_to_block(hour_no + before)
    )
    return df.withColumn("block", explode(target_blocks)).withColumn(
        "own", col("block") == epoch_hour_to_block(hour_no)
    )


def with_block_overlap(hours: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Assign rows to overlapping blocks so ``zone_block_window`` covers ``before`` hours back and ``after`` ahead.

    Rows near a boundary are replicated to the adjacent block. Filter on ``own`` after computing the windows.
    """
    return _replicate_to_blocks(hours, col("hour_no"), before, after)


def get_current_with_overlap(
    readings: DataFrame, before: int, after: int = 0
) -> DataFrame:
    """Apply ``with_block_overlap`` and keep each block's latest readings, sharing a sort with ``zone_block_window``."""
    versions = with_block_overlap(key_by_zone_hour(readings), before, after)
    return get_latest_per_key(
        versions, [*ZONE_BLOCK_KEYS, "hour_no"], "record_id", together=ZONE_BLOCK_KEYS
    )


def with_daily_block_overlap(days: DataFrame, before: int) -> DataFrame:
    """Assign rows (one per zone and ``day``) to blocks overlapping by ``before`` days, for ``trailing_days_window``."""
    replicated = _replicate_to_blocks(
        days, date_to_epoch_hour(col("day")), before * HOURS_PER_DAY, 0
    )
    return replicated.repartition(*ZONE_BLOCK_KEYS).withColumn(
        "day_no", unix_date("day")
    )


def merge_spans(
    spans: DataFrame,
    max_gap: Column,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    alike: Sequence[str] = (),
) -> DataFrame:
    """Merge a zone's disjoint spans wherever ``first`` is within ``max_gap`` of the previous span's ``last``.

    ``agg_funcs`` maps each additional column to an aggregate function, which must be valid to reapply to its own
    partial results. Spans that differ in any ``alike`` column are not merged.
    """
    first, last = col("first"), col("last")
    window = Window.partitionBy(*ZONE_BLOCK_KEYS).orderBy("first")
    extends_previous = first <= lag(last).over(window) + max_gap
    for name in alike:
        extends_previous &= col(name) == lag(name).over(window)
    aggs = [
        agg_func(name).alias(name)
        for name, agg_func in {"first": F.min, "last": F.max, **agg_funcs}.items()
    ]

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("begins", ~coalesce(extends_previous, lit(False)))
        span_no = count_if("begins").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            flagged.withColumn("span_no", span_no)
            .groupBy(*ZONE_BLOCK_KEYS, "span_no", *alike)
            .agg(*aggs)
        )

    block_spans = merge_within_blocks(
        spans.withColumn("block", epoch_hour_to_block(first))
    )
    # Spans within max_gap of a boundary (at most two per block) are merged in the zone's null block. Others are final.
    is_final = epoch_hour_to_block(first - max_gap) == epoch_hour_to_block(
        last + max_gap
    )
    return merge_within_blocks(
        block_spans.withColumn("block", when(is_final, col("block")))
    ).drop("block", "span_no")


def with_previous_hour(hours: DataFrame) -> DataFrame:
    """Add ``previous``, the zone's preceding ``hour_no``, regardless of the size of the gap."""
    window = zone_block_window()
    prev_hour = lag("hour_no").over(window)
    next_hour = lead("hour_no").over(window)
    within_blocks = hours.withColumn(
        "block", epoch_hour_to_block(col("hour_no"))
    ).withColumns(
        {
            "previous": prev_hour,
            "is_inner": prev_hour.isNotNull() & next_hour.isNotNull(),
        }
    )
    # Move each block's first and last hour to the zone's null block to compute the lag across boundaries.
    across_blocks = within_blocks.withColumn(
        "block", when(col("is_inner"), col("block"))
    )
    return across_blocks.withColumn("previous", coalesce("previous", prev_hour)).drop(
        "block", "is_inner"
    )
