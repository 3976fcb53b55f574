"""Version history, point-in-time comparison and reconciliation of feed corrections and withdrawals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    max_by,
    month,
    struct,
    when,
    year,
)

from gridlume.functions.clock import epoch_hour_to_block, epoch_hour_to_date, instant
from gridlume.functions.measures import finite_or_null
from gridlume.functions.rows import explode_variants
from gridlume.operators.current import (
    ZONE_HOUR_KEYS,
    key_by_zone_hour,
    get_latest_per_split,
    hour_start_column,
)
from gridlume.operators.skew import OrderedGroups
from gridlume.operators.timeline import ZONE_BLOCK_KEYS


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each zone-hour, with 1-based version numbers and validity intervals.

    Messages that do not change the state, including duplicate deliveries, do not create a version.
    """
    is_active = ~col("withdrawn")
    state = struct(
        "withdrawn",
        *(
            when(is_active, finite_or_null(name)).alias(name)
            for name in ("carbon", "cfe")
        ),
    )
    states = key_by_zone_hour(messages).select(
        *ZONE_HOUR_KEYS, "published_at", "message_id", state.alias("state")
    )
    versions = (
        OrderedGroups.of(states, ZONE_HOUR_KEYS, ["published_at", "message_id"])
        .with_previous("state_before", col("state"))
        .where(~col("state").eqNullSafe(col("state_before")))
        .with_position("version")
        .with_next("valid_to", col("published_at"))
    )
    valid_from = col("published_at").alias("valid_from")
    return versions.rows.select(
        "zone_id",
        hour_start_column(),
        "version",
        "message_id",
        "state.*",
        valid_from,
        "valid_to",
    )


def compare_monthly_means_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Compare monthly carbon means from messages published up to ``as_of`` with those from all messages."""
    message_id = col("message_id")
    value = struct("withdrawn", "country", finite_or_null("carbon").alias("carbon"))
    sequence_by_view = {
        "then": when(col("published_at") <= instant(as_of), message_id),
        "final": message_id,
    }
    latest_aggs = [
        max_by(value, sequence).alias(view)
        for view, sequence in sequence_by_view.items()
    ]
    views = explode_variants(
        {"view": view, "value": col(view)} for view in sequence_by_view
    )
    latest_values = (
        key_by_zone_hour(messages)
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(*latest_aggs)
        .select("hour_no", views)
    )

    def build_view_aggs(view: str) -> tuple[Column, Column]:
        in_view = col("view") == view
        mean = avg(when(in_view, col("value.carbon")))
        return count_if(in_view).alias(f"n_{view}"), mean.alias(f"avg_carbon_{view}")

    day = epoch_hour_to_date(col("hour_no"))
    return (
        latest_values.where(~col("value.withdrawn"))
        .groupBy(
            col("value.country").alias("country"),
            year(day).alias("year"),
            month(day).alias("month"),
        )
        .agg(*build_view_aggs("then"), *build_view_aggs("final"))
    )


def reconcile(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each zone's hours that are withdrawn, only in the store, only in the feed, equal or different.

    A single aggregation resolves both sides to their latest row, replacing a full outer join. It keeps an entry for
    every hour in its task, so it runs on the output of ``get_latest_per_split``, a few zone blocks at a time.
    """
    measures = [finite_or_null(name).alias(name) for name in ("carbon", "cfe")]
    store_df = key_by_zone_hour(readings).select(
        *ZONE_HOUR_KEYS, "record_id", *measures
    )
    feed_df = key_by_zone_hour(messages).select(
        *ZONE_HOUR_KEYS, "message_id", "withdrawn", *measures
    )
    versions = store_df.unionByName(feed_df, allowMissingColumns=True).withColumns(
        {
            "block": epoch_hour_to_block(col("hour_no")),
            "is_fed": col("message_id").isNotNull(),
            "sequence": coalesce("message_id", "record_id"),
        }
    )
    hour_keys = ["hour_no", *ZONE_BLOCK_KEYS]

    def get_latest_values(measure: str) -> tuple[Column, Column]:
        return max_by(measure, "record_id"), max_by(measure, "message_id")

    (store_carbon, feed_carbon), (store_cfe, feed_cfe) = get_latest_values(
        "carbon"
    ), get_latest_values("cfe")
    status = (
        when(max_by("withdrawn", "message_id"), "withdrawn")
        .when(F.max("message_id").isNull(), "store_only")
        .when(F.max("record_id").isNull(), "feed_only")
        .when(
            store_carbon.eqNullSafe(feed_carbon) & store_cfe.eqNullSafe(feed_cfe),
            "equal",
        )
        .otherwise("different")
    )
    reconciled_hours = (
        get_latest_per_split(
            versions, [*hour_keys, "is_fed"], "sequence", together=ZONE_BLOCK_KEYS
        )
        .groupBy(*hour_keys)
        .agg(
            status.alias("finding"),
            F.abs(store_carbon.cast("double") - feed_carbon).alias("gap"),
        )
    )
    statuses = ("withdrawn", "store_only", "feed_only", "equal", "different")
    return reconciled_hours.groupBy("zone_id").agg(
        *(count_if(col("finding") == name).alias(f"n_{name}") for name in statuses),
        F.max(when(col("finding") == "different", col("gap"))).alias("max_carbon_gap"),
    )
