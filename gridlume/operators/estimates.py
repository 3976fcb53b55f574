"""Match estimates to the metered values published after them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when
from pyspark.sql.types import StructType

from gridlume.functions.clock import MICROSECONDS_PER_HOUR, to_epoch_micros
from gridlume.functions.rows import explode_variants
from gridlume.operators.skew import OrderedGroups

MATCH_SCHEMA = (
    StructType()
    .add("estimate_id", "long")
    .add("zone_id", "string")
    .add("ts", "timestamp_ntz")
    .add("metered_id", "long")
    .add("carbon_error", "double")
)


def match_estimates(messages: DataFrame, within_hours: int = 48) -> DataFrame:
    """Match each estimate to the lowest metered ``message_id`` for its zone and timestamp.

    The metered message must be published at most ``within_hours`` after the estimate. To avoid a range join,
    publication time is bucketed into periods of ``within_hours``, so an estimate's match window covers the rest of
    its own period and the start of the next. A running minimum, backwards over the first and forwards over the
    second, finds the match in linear time. The input must not contain duplicate messages.
    """
    period_length = within_hours * MICROSECONDS_PER_HOUR
    published_micros = to_epoch_micros(col("published_at"))
    is_estimate = col("data_estimated")
    offset = pmod(published_micros, lit(period_length))
    period = published_micros - offset
    scan_variants = explode_variants(
        [
            {"forwards": False, "period": period, "position": -offset},
            {
                "forwards": True,
                "period": period + is_estimate.cast("long") * period_length,
                "position": offset,
            },
        ]
    )
    events = messages.select(
        "message_id", "zone_id", "ts", "carbon", is_estimate, scan_variants
    )
    # Metered messages sort first on ties, which makes both bounds of the match window inclusive.
    keys = ["zone_id", "ts", "forwards", "period"]
    order = ["position", "data_estimated", "message_id"]
    metered = when(~is_estimate, struct("message_id", "carbon"))
    scanned = OrderedGroups.of(events, keys, order).with_running_min("metered", metered)

    match = F.min("metered")
    return (
        scanned.rows.where(is_estimate)
        .groupBy(col("message_id").alias("estimate_id"), "zone_id", "ts")
        .agg(
            match["message_id"].alias("metered_id"),
            (F.min("carbon").cast("double") - match["carbon"]).alias("carbon_error"),
        )
    )
