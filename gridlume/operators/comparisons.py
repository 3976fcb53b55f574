"""Hour-for-hour comparisons of carbon intensity, which differing coverage cannot bias."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    collect_list,
    count,
    floor,
    log2,
    month,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from gridlume.functions.clock import (
    epoch_hour_to_block,
    epoch_hour_to_date,
    to_epoch_hour,
)
from gridlume.functions.days import sum_non_null
from gridlume.functions.measures import is_finite
from gridlume.operators.current import current_readings
from gridlume.operators.skew import join_salted, salt_bitmask_agg, with_salt
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_MOMENTS = (
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def _hourly_carbon(readings: DataFrame) -> DataFrame:
    return (
        drop_missing_country_or_time(readings)
        .where(is_finite("carbon"))
        .withColumn("hour_no", to_epoch_hour(col("ts")))
    )


def compute_monthly_carbon_difference(
    readings: DataFrame, first_country: str, second_country: str
) -> DataFrame:
    """Aggregate the hourly carbon difference (first country minus second) by month, over the hours both have."""
    country = col("country")
    sides = {"first": first_country, "second": second_country}
    hourly_differences = (
        _hourly_carbon(readings.where(country.isin(first_country, second_country)))
        .groupBy("hour_no")
        .agg(
            *(
                avg(when(country == name, col("carbon"))).alias(side)
                for side, name in sides.items()
            )
        )
        .withColumns(
            {
                "gap": col("first") - col("second"),
                "day": epoch_hour_to_date(col("hour_no")),
            }
        )
        .where(col("gap").isNotNull())
    )
    return hourly_differences.groupBy(
        year("day").alias("year"), month("day").alias("month")
    ).agg(
        count("*").alias("n_hours"),
        *(avg(side).alias(f"avg_{side}") for side in sides),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        avg("gap").alias("avg_gap"),
    )


def compare_zones_to_peers(readings: DataFrame) -> DataFrame:
    """Compare each zone's carbon with the mean of its country's other zones in the same hours, per year.

    The leave-one-out mean is derived from the hourly total minus the zone's own value, which avoids a pairwise
    self-join. Subtracting a dominant value from a total would cause catastrophic cancellation, so the values with the
    hour's largest binary exponent, whose sum is exact, are summed separately from the rest.
    """
    group_keys = ["country", "hour_no"]
    carbon = col("carbon")
    exponent = floor(log2(F.abs("carbon")))
    valid_readings = current_readings(readings).where(
        is_finite(carbon) & col("country").isNotNull()
    )
    salted_readings = with_salt(
        materialized(valid_readings.select(*group_keys, "zone_id", carbon)), "zone_id"
    )
    by_exponent = salted_readings.groupBy(*group_keys, exponent.alias("exponent")).agg(
        salt_bitmask_agg(), count("*").alias("n_zones"), F.sum(carbon).alias("total")
    )
    hourly_sums = by_exponent.groupBy(*group_keys).agg(
        bit_or("salts").alias("salts"),
        F.sum("n_zones").alias("n_zones"),
        sort_array(collect_list(struct("exponent", "total")), asc=False).alias("sums"),
    )
    remainder = sum_non_null(F.slice("sums.total", 2, size("sums"))).alias("rest")
    totals = hourly_sums.where(col("n_zones") > 1).select(
        *group_keys, "salts", "n_zones", col("sums")[0].alias("top"), remainder
    )
    with_totals = join_salted(salted_readings, totals, group_keys)
    dominant_part = when(exponent == col("top.exponent"), carbon).otherwise(0.0)
    peer_mean = (
        (col("top.total") - dominant_part) + (col("rest") - (carbon - dominant_part))
    ) / (col("n_zones") - 1)
    return with_totals.groupBy(
        "country", "zone_id", year(epoch_hour_to_date(col("hour_no"))).alias("year")
    ).agg(
        count("*").alias("n_hours"),
        avg(carbon).alias("avg_own"),
        avg(peer_mean).alias("avg_peers"),
        avg(F.abs(carbon - peer_mean)).alias("avg_abs_gap"),
    )


def _compute_pairwise_moments(block: pd.DataFrame) -> pd.DataFrame:
    """Compute the central moments of each country pair over its shared hours within one time block."""
    pivoted = block.pivot(
        index="hour_no", columns="country", values="carbon"
    ).sort_index(axis="columns")
    countries = pivoted.columns
    values = pivoted.to_numpy()
    frames = []
    for index, country in enumerate(countries):
        a, b = values[:, [index]], values[:, index + 1 :]
        both_present = ~np.isnan(a) & ~np.isnan(b)
        n = both_present.sum(axis=0)
        moments = {"country_a": country, "country_b": countries[index + 1 :], "n": n}
        centred = {}
        for side, series in (("a", a), ("b", b)):
            mean = np.where(both_present, series, 0).sum(axis=0) / np.maximum(n, 1)
            centred[side] = np.where(both_present, series - mean, 0)
            moments[f"mean_{side}"] = mean
            moments[f"squares_{side}"] = (centred[side] ** 2).sum(axis=0)
            moments[f"min_{side}"] = np.where(both_present, series, np.inf).min(axis=0)
            moments[f"max_{side}"] = np.where(both_present, series, -np.inf).max(axis=0)
        moments["products"] = (centred["a"] * centred["b"]).sum(axis=0)
        frames.append(pd.DataFrame(moments)[n > 0])
    return pd.concat(frames)


def compute_correlations(
    readings: DataFrame, countries: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly carbon between listed countries sharing at least ``min_hours`` hours.

    To avoid a row per pair and hour, each time block is pivoted to a small matrix (at most its hours by the listed
    countries) that yields the moments of every pair. The moments are then pooled around each pair's overall means.
    """
    hourly = (
        _hourly_carbon(readings)
        .groupBy("country", "hour_no")
        .agg(avg("carbon").alias("carbon"))
    )
    schema = "country_a string, country_b string, n long, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    block_moments = (
        hourly.join(countries, "country", "left_semi")
        .withColumn("block", epoch_hour_to_block(col("hour_no")))
        .groupBy("block")
        .applyInPandas(_compute_pairwise_moments, schema)
    )
    pair_window = Window.partitionBy("country_a", "country_b")
    n = col("n")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + n * col(f"offset_{left}") * col(f"offset_{right}"))

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    correlation = when(
        both_vary, try_divide(pool_moment("products", "a", "b"), denominator)
    )
    return (
        block_moments.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum(n).alias("n_hours"), correlation.alias("correlation"))
        .where(col("n_hours") >= min_hours)
    )
