"""Imputation of carbon intensity from the carbon-free share.

Carbon intensity per point of fossil share depends on a zone's power plants and drifts as they change, so each
zone-month gets its own linear regression. A few pseudo-observations shrink it towards the zone's moments, which are
in turn shrunk towards the global ones. Sparse or empty months therefore fall back smoothly to these priors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, trunc, try_divide, when, zeroifnull

from gridlume.functions.measures import clamp_to_valid_range, is_in_valid_range
from gridlume.operators.current import current_readings, hour_start_column
from gridlume.runtime import materialized

HELD_OUT_HOURS = (0, 6, 12, 18)

_ZONE_MONTH = ["zone_id", "month"]
_GLOBAL_PRIOR_WEIGHT = 1.0
_ZONE_PRIOR_WEIGHT = 12.0
_RIDGE_PENALTY = 1e-6


def fit_zone_month_regressions(hours: DataFrame, is_train: Column) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` per zone and month on the rows where ``is_train`` is true."""
    x = col("cfe").cast("double")
    y = col("carbon").cast("double")
    terms = {"n": lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = [
        F.sum(when(is_train, term).otherwise(0.0)).alias(name)
        for name, term in terms.items()
    ]
    monthly_sums = materialized(hours.groupBy(*_ZONE_MONTH).agg(*sums))
    global_means = monthly_sums.agg(
        *(zeroifnull(try_divide(F.sum(name), F.sum("n"))).alias(name) for name in terms)
    ).first()
    zone_window = Window.partitionBy("zone_id")

    def smoothed_mean(name: str) -> Column:
        zone_mean = (
            F.sum(name).over(zone_window) + _GLOBAL_PRIOR_WEIGHT * global_means[name]
        ) / (F.sum("n").over(zone_window) + _GLOBAL_PRIOR_WEIGHT)
        return (col(name) + _ZONE_PRIOR_WEIGHT * zone_mean) / (
            col("n") + _ZONE_PRIOR_WEIGHT
        )

    slope = (smoothed_mean("xy") - smoothed_mean("x") * smoothed_mean("y")) / (
        smoothed_mean("xx") - smoothed_mean("x") ** 2 + _RIDGE_PENALTY
    )
    intercept = smoothed_mean("y") - slope * smoothed_mean("x")
    return monthly_sums.select(
        *_ZONE_MONTH,
        F.round(slope, 5).alias("slope"),
        F.round(intercept, 3).alias("intercept")
    )


def impute_carbon(readings: DataFrame) -> DataFrame:
    """Predict carbon for current readings without a valid value (``filled``) and for held-out hours (``test``)."""
    has_valid_carbon = is_in_valid_range("carbon")
    role = (
        when(~has_valid_carbon, "filled")
        .when(hour("hour").isin(*HELD_OUT_HOURS), "test")
        .otherwise("train")
    )
    hours = materialized(
        current_readings(readings)
        .where(is_in_valid_range("cfe"))
        .select(
            "zone_id",
            hour_start_column(),
            when(has_valid_carbon, col("carbon")).alias("carbon"),
            "cfe",
        )
    ).withColumns({"role": role, "month": trunc(col("hour").cast("date"), "month")})
    is_train = col("role") == "train"
    predicted = clamp_to_valid_range(
        "carbon", col("intercept") + col("slope") * col("cfe")
    )
    return (
        hours.where(~is_train)
        .join(fit_zone_month_regressions(hours, is_train), _ZONE_MONTH)
        .select(
            "zone_id",
            "hour",
            "role",
            col("carbon").alias("actual"),
            predicted.alias("predicted"),
        )
    )
