"""Exact distribution statistics for each measure by country and year."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from gridlume.functions.measures import (
    VALID_RANGES,
    finite_or_null,
    is_complete,
    is_finite,
    is_in_valid_range,
)
from gridlume.functions.rows import explode_variants
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.runtime import materialized
from gridlume.schema import MEASURES

COUNTRY_YEAR_KEYS = ["country", "year"]
DEFAULT_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_BUCKETS_PER_DOUBLING = 32
_SMALLEST_FLOAT_EXPONENT = -149


def _log_bucket(value: Column) -> Column:
    """Map ``value`` to an order-preserving log-scale bucket of fewer than 400,000 distinct 32-bit floats."""
    magnitude = floor(
        (log2(F.abs(value)) - (_SMALLEST_FLOAT_EXPONENT - 1)) * _BUCKETS_PER_DOUBLING
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def compute_exact_percentiles(
    readings: DataFrame, fractions: Mapping[str, float] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute interpolated percentiles and the standard deviation of each measure per country and year.

    Spark's built-in exact percentile collects each group in a single task. To avoid that, a first pass counts values
    per bucket to locate the target ranks, and a second pass sorts the distinct values of only those buckets.
    """
    keys = [*COUNTRY_YEAR_KEYS, "measure"]
    value = col("value")
    n = col("n")
    n_below = col("below")
    n_values = col("n_values")
    values = (
        drop_missing_country_or_time(readings)
        .unpivot(COUNTRY_YEAR_KEYS, list(MEASURES), "measure", "value")
        .where(is_finite(value))
    )
    values = values.withColumn("bucket", _log_bucket(value))
    ranks = {name: (n_values - 1) * fraction for name, fraction in fractions.items()}

    group_window = Window.partitionBy(*keys)
    sum_of_squares = n * (col("variance") + (col("mean") - col("overall_mean")) ** 2)
    target_buckets = materialized(
        values.groupBy(*keys, "bucket")
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        )
        .withColumns(
            {
                "n_values": F.sum(n).over(group_window),
                "overall_mean": F.sum(n * col("mean")).over(group_window)
                / F.sum(n).over(group_window),
                "below": F.sum(n).over(group_window.orderBy("bucket")) - n,
            }
        )
        .withColumn(
            "std_dev",
            sqrt(try_divide(F.sum(sum_of_squares).over(group_window), n_values - 1)),
        )
        .where(
            reduce(
                or_,
                (
                    (ceil(rank) >= n_below) & (floor(rank) < n_below + n)
                    for rank in ranks.values()
                ),
            )
        )
        .select(*keys, "bucket", "n_values", "std_dev", "below")
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.min(when(col("up_to") > idx, value)).cast("double")
            for idx in (floor(rank), ceil(rank))
        )
        return low + (high - low) * (rank - floor(rank))

    return (
        values.join(target_buckets, [*keys, "bucket"])
        .groupBy(*target_buckets.columns, value)
        .count()
        .withColumn(
            "up_to",
            n_below
            + F.sum("count").over(Window.partitionBy(*keys, "bucket").orderBy(value)),
        )
        .groupBy(*keys, n_values)
        .agg(
            *(interpolate(rank).alias(name) for name, rank in ranks.items()),
            F.max("std_dev").alias("std_dev"),
        )
    )


def find_extreme_readings(readings: DataFrame) -> DataFrame:
    """Find the earliest reading and the number of readings at each yearly minimum and maximum.

    The extremes are computed first, so the second pass shuffles only the matching readings.
    """
    valid = drop_missing_country_or_time(readings)
    agg_funcs = {"min": F.min, "max": F.max}
    agg_specs = {
        f"{stat}_{measure}": (func, measure)
        for measure in MEASURES
        for stat, func in agg_funcs.items()
    }
    extremes = valid.groupBy(*COUNTRY_YEAR_KEYS).agg(
        *(
            func(finite_or_null(measure)).alias(name)
            for name, (func, measure) in agg_specs.items()
        )
    )
    candidates = explode_variants(
        {"extreme": name, "value": col(name), "reached": col(measure) == col(name)}
        for name, (_, measure) in agg_specs.items()
    )
    keys = [*COUNTRY_YEAR_KEYS, "extreme", "value"]
    earliest = F.min(struct("ts", "record_id", "zone_id"))
    return (
        valid.join(materialized(extremes), COUNTRY_YEAR_KEYS)
        .where(
            reduce(
                or_,
                (col(measure) == col(name) for name, (_, measure) in agg_specs.items()),
            )
        )
        .select(*COUNTRY_YEAR_KEYS, "ts", "record_id", "zone_id", candidates)
        .where("reached")
        .distinct()
        .groupBy(*keys)
        .agg(
            *(earliest[name].alias(name) for name in ("record_id", "ts", "zone_id")),
            count("*").alias("n_reached"),
        )
    )


def compute_duration_curve(
    readings: DataFrame, band_width: float = 25.0, max_band: int = 60
) -> DataFrame:
    """Compute a carbon histogram with the share of values in or above each band. Negative values go in band -1."""
    # Clamp before flooring, which would overflow on very large values.
    band = floor(
        least(greatest(col("carbon") / band_width, lit(-1)), lit(max_band))
    ).cast("int")
    group_window = Window.partitionBy(*COUNTRY_YEAR_KEYS)
    share = F.sum("n_values").over(group_window.orderBy(desc("band"))) / F.sum(
        "n_values"
    ).over(group_window)
    return (
        drop_missing_country_or_time(readings)
        .where(is_finite("carbon"))
        .groupBy(*COUNTRY_YEAR_KEYS, band.alias("band"))
        .agg(count("*").alias("n_values"))
        .withColumn("share_at_or_above", share)
    )


def fit_carbon_to_cfe(readings: DataFrame) -> DataFrame:
    """The least-squares line from carbon-free share to carbon intensity, per country and year."""
    cfe_varies, carbon_varies = (
        F.min(measure) < F.max(measure) for measure in ("cfe", "carbon")
    )
    covariance = covar_pop("carbon", "cfe")
    slope = when(cfe_varies, try_divide(covariance, var_pop("cfe")))
    return (
        drop_missing_country_or_time(readings)
        .where(is_complete())
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(
            count("*").alias("n_readings"),
            slope.alias("slope"),
            (avg("carbon") - slope * avg("cfe")).alias("intercept"),
            when(
                carbon_varies, slope * try_divide(covariance, var_pop("carbon"))
            ).alias("r_squared"),
        )
    )


def split_carbon_free_share(readings: DataFrame) -> DataFrame:
    """Compute the mean renewable, other carbon-free and fossil shares per country and year. The shares sum to 100.

    Readings whose renewable share exceeds their carbon-free share are inconsistent, and are counted but not averaged.
    """
    cfe = col("cfe").cast("double")
    renewable = col("renewable_percentage")
    is_consistent = renewable <= cfe
    shares = {
        "renewable": renewable,
        "other_carbon_free": cfe - renewable,
        "fossil": 100 - cfe,
    }
    return (
        drop_missing_country_or_time(readings)
        .where(is_in_valid_range("cfe") & renewable.between(*VALID_RANGES["cfe"]))
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(
            count_if(is_consistent).alias("n_readings"),
            count_if(~is_consistent).alias("n_contradictory"),
            *(
                avg(when(is_consistent, share)).alias(f"avg_{name}")
                for name, share in shares.items()
            ),
        )
    )
