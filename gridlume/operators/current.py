"""Deduplicate readings and messages to the latest version for each zone and hour.

A higher ``record_id`` or ``message_id`` is newer, and rows with the same id are duplicates. Each key is first
reduced to one row per input split, so a heavily duplicated or corrected hour cannot overload a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    max_by,
    posexplode_outer,
    spark_partition_id,
    struct,
)

from gridlume.functions.clock import (
    HOURS_PER_DAY,
    date_to_epoch_hour,
    to_epoch_hour,
    epoch_hour_to_timestamp,
)
from gridlume.functions.measures import is_finite
from gridlume.functions.rows import concat_matching_labels
from gridlume.runtime import estimate_num_partitions

ZONE_HOUR_KEYS = ["zone_id", "hour_no"]
VALUE_COLUMNS = ("country", "carbon", "cfe", "data_estimated")


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``zone_id`` or ``ts``."""
    return df.where(col("zone_id").isNotNull() & col("ts").isNotNull())


def missing_key_reasons() -> Column:
    """Return the quarantine reasons for rows that ``drop_missing_keys`` removes."""
    return concat_matching_labels(
        {"no_zone": col("zone_id").isNull(), "no_ts": col("ts").isNull()}
    )


def key_by_zone_hour(df: DataFrame) -> DataFrame:
    """Drop rows with missing keys and add the epoch hour as ``hour_no``."""
    return drop_missing_keys(df).withColumn("hour_no", to_epoch_hour(col("ts")))


def hour_start_column() -> Column:
    """Convert ``hour_no`` to the ``hour`` output column, the timestamp at the start of the hour."""
    return epoch_hour_to_timestamp(col("hour_no")).alias("hour")


def _keep_top_row_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc(sequence_col))
    )
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def get_latest_per_split(
    df: DataFrame, keys: Sequence[str], sequence_col: str, together: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key and input split, keeping partition sizes bounded.

    Splits are too large to sort, so they are repartitioned first. The split id acts as a salt that spreads hot keys.
    The result is partitioned by ``together``, a subset of ``keys``, so windows and aggregations whose keys include
    those columns need no further shuffle.
    """
    n_partitions = estimate_num_partitions(df)
    salted = df.withColumn("split", spark_partition_id()).repartition(
        n_partitions, *together, "split"
    )
    return (
        _keep_top_row_per_key(salted, [*keys, "split"], sequence_col)
        .drop("split")
        .repartition(n_partitions, *together)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str, together: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key. Streaming queries keep that row as state.

    In batch, filtering on ``row_number`` takes half the time of ``max_by``, which cannot hash-aggregate strings.
    ``together`` is passed to ``get_latest_per_split`` and defaults to all keys.
    """
    if df.isStreaming:
        values = struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(max_by(values, sequence_col).alias("newest"))
            .select(*keys, "newest.*")
        )
    return _keep_top_row_per_key(
        get_latest_per_split(df, keys, sequence_col, together or keys),
        keys,
        sequence_col,
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest ``record_id`` per zone and hour."""
    return get_latest_per_key(key_by_zone_hour(readings), ZONE_HOUR_KEYS, "record_id")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message by ``message_id`` per zone and hour, including withdrawals. Supports streaming."""
    keyed = key_by_zone_hour(messages).select(
        *ZONE_HOUR_KEYS, "message_id", *VALUE_COLUMNS, "withdrawn"
    )
    return get_latest_per_key(keyed, ZONE_HOUR_KEYS, "message_id")


def get_current_readings_with_counts(readings: DataFrame) -> DataFrame:
    """Return ``current_readings`` with each key's row count (``n_rows``) and distinct id count (``n_versions``)."""
    value_cols = ["record_id", "country", "carbon", "cfe"]
    versions = key_by_zone_hour(readings).groupBy(*ZONE_HOUR_KEYS, *value_cols).count()
    counts = {"n_rows": F.sum("count"), "n_versions": F.count("*")}
    latest = versions.groupBy(*ZONE_HOUR_KEYS).agg(
        max_by(struct(*value_cols), "record_id").alias("newest"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return latest.select(*ZONE_HOUR_KEYS, "newest.*", *counts)


def get_current_daily_arrays(readings: DataFrame, measure: str) -> DataFrame:
    """Collect a measure's latest hourly values into a 24-element ``values`` array per zone and UTC ``day``.

    An element is null if the hour has no reading, and NaN if the reading's measure is null. A day's readings arrive
    together, so partial aggregation reduces the shuffle to about one row per day.
    """
    hours = drop_missing_keys(readings).select(
        "zone_id",
        "record_id",
        col("ts").cast("date").alias("day"),
        F.hour("ts").alias("hour_of_day"),
        coalesce(measure, lit(float("nan")).cast("float")).alias("value"),
    )
    slots_sql = ", ".join(
        f"max_by(value, if(hour_of_day = {hour}, record_id, null))"
        for hour in range(HOURS_PER_DAY)
    )
    return hours.groupBy("zone_id", "day").agg(
        expr(f"array({slots_sql})").alias("values")
    )


def explode_hours(days: DataFrame, value_col: str) -> DataFrame:
    """Explode daily arrays into one row per non-null hour, with ``hour_of_day``, ``hour_no`` and ``value_col``."""
    hours = days.select(
        "*", posexplode_outer("values").alias("hour_of_day", value_col)
    ).where(col(value_col).isNotNull())
    return hours.withColumn(
        "hour_no", date_to_epoch_hour(col("day")) + col("hour_of_day")
    )


def get_finite_hours(readings: DataFrame, measure: str) -> DataFrame:
    """Explode ``get_current_daily_arrays`` into hourly rows and keep those where the measure is finite."""
    return explode_hours(get_current_daily_arrays(readings, measure), measure).where(
        is_finite(measure)
    )


def same_day_value_at(offset: int) -> Column:
    """Return the value ``offset`` hours after an ``explode_hours`` row, or null if that falls outside its day."""
    return get("values", col("hour_of_day") + offset)
