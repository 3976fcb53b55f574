"""Detection of zones whose series duplicate one another and so are not independent observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    forall,
    lit,
    transform,
)

from gridlume.functions.measures import is_finite
from gridlume.operators.components import find_connected_components
from gridlume.operators.current import get_current_daily_arrays, drop_missing_keys
from gridlume.operators.skew import with_group_aggregates


def find_duplicate_zone_groups(readings: DataFrame) -> DataFrame:
    """Label every zone with the ID (minimum ``zone_id``) and size of its duplicate group.

    Two zones are linked if, on some day, all 24 carbon values are finite, equal hour by hour and not constant. Zones
    sharing such a day are each linked to their minimum ``zone_id``, which connects them without generating all pairs.
    """
    is_complete = forall("values", is_finite)
    eligible_days = get_current_daily_arrays(readings, "carbon").where(
        is_complete & (array_min("values") < array_max("values"))
    )
    # A string key is as exact as the floats and sorts much faster. Adding zero normalises -0.0 to 0.0.
    series_key = transform("values", lambda carbon: carbon + lit(0).cast("float")).cast(
        "string"
    )
    days = eligible_days.select("zone_id", "day", series_key.alias("series"))
    aggregates = {"origin": F.min("zone_id"), "n_zones": count("*")}
    duplicate_days = with_group_aggregates(
        days, ["series", "day"], aggregates, "zone_id", having=col("n_zones") > 1
    )
    roots = find_connected_components(
        duplicate_days.select("zone_id", "origin")
    ).withColumnRenamed("node", "zone_id")

    zones = drop_missing_keys(readings).select("zone_id").distinct()
    labelled = zones.join(roots, "zone_id", "left").select(
        "zone_id", coalesce("root", "zone_id").alias("group_id")
    )
    with_group_size = with_group_aggregates(
        labelled, ["group_id"], {"group_size": count("*")}, "zone_id"
    )
    return with_group_size.select("zone_id", "group_id", "group_size")
