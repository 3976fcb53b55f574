"""A day-ahead forecast of each zone's hourly carbon intensity.

The model starts from the value of the same hour yesterday and learns, over all zones, how far to move from it
towards steadier guides. With nothing to learn from, it is exactly that baseline.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    first,
    get,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gridlume.functions.clock import instant
from gridlume.functions.days import count_non_null, null_unless, sum_non_null
from gridlume.functions.measures import VALID_RANGES
from gridlume.models.linear import LinearModel, fit_least_squares
from gridlume.operators.current import (
    get_current_daily_arrays,
    hour_start_column,
    explode_hours,
)
from gridlume.operators.timeline import trailing_days_window, with_daily_block_overlap

_HISTORY_DAYS = 8
_FEATURES = (
    "hour_before_baseline",
    "two_days_before",
    "three_days_before",
    "recent_level",
    "weekly_level",
)
_PRIOR_WEIGHT_ROWS = 100


def build_day_ahead_examples(readings: DataFrame) -> DataFrame:
    """Build an example for each valid current reading that has a valid reading exactly one day earlier.

    ``actual`` is the carbon value and ``baseline`` the previous day's. Each feature is expressed as its difference
    from the baseline, or zero if missing. To avoid leakage, features only use readings that are at least a day old.
    """
    valid_values = null_unless(
        "values", lambda carbon: carbon.between(*VALID_RANGES["carbon"])
    )
    days = with_daily_block_overlap(
        get_current_daily_arrays(readings, "carbon"), before=_HISTORY_DAYS
    ).withColumn("values", valid_values)

    def rolling_mean(lookback_days: int) -> Column:
        window = trailing_days_window(lookback_days, 2)
        return try_divide(F.sum("total").over(window), F.sum("n").over(window))

    daily_lags = {
        f"back_{n_days}": first("values").over(trailing_days_window(n_days, n_days))
        for n_days in (1, 2, 3)
    }
    days = days.withColumns(
        {"total": sum_non_null("values"), "n": count_non_null("values")}
    )
    days = days.withColumns(
        {
            **daily_lags,
            "recent_level": rolling_mean(2),
            "weekly_level": rolling_mean(_HISTORY_DAYS),
        }
    )

    hour = col("hour_of_day")
    baseline = col("baseline")
    hourly_lags = {
        "baseline": get("back_1", hour),
        "hour_before_baseline": when(hour > 0, get("back_1", hour - 1)).otherwise(
            element_at("back_2", -1)
        ),
        "two_days_before": get("back_2", hour),
        "three_days_before": get("back_3", hour),
    }
    hours = (
        explode_hours(days.where("own"), "actual")
        .withColumns(hourly_lags)
        .where(baseline.isNotNull())
    )
    feature_deltas = [
        zeroifnull(col(feature).cast("double") - baseline).alias(feature)
        for feature in _FEATURES
    ]
    return hours.select(
        "zone_id", hour_start_column(), "actual", baseline, *feature_deltas
    )


def build_examples_before_year(readings: DataFrame, year: int) -> DataFrame:
    """Build training examples from the readings before ``year``, without scanning later ones."""
    return build_day_ahead_examples(
        readings.where(col("ts") < instant(datetime(year, 1, 1)))
    )


def build_examples_for_year(readings: DataFrame, year: int) -> DataFrame:
    """Build the examples for ``year``, scanning only that year and its lookback period."""
    start = datetime(year, 1, 1)
    end = datetime(year + 1, 1, 1)
    in_scan_range = (col("ts") >= instant(start - timedelta(days=_HISTORY_DAYS))) & (
        col("ts") < instant(end)
    )
    return build_day_ahead_examples(readings.where(in_scan_range)).where(
        col("hour") >= instant(start)
    )


def train_forecast(examples: DataFrame) -> LinearModel:
    """Fit a linear model that predicts the baseline's residual from the features."""
    residual = col("actual").cast("double") - col("baseline")
    return fit_least_squares(examples, _FEATURES, residual, _PRIOR_WEIGHT_ROWS)


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``predicted`` carbon intensity for each example."""
    predicted = greatest(col("baseline") + model.output(), lit(0.0))
    return examples.select(
        "zone_id", "hour", "actual", "baseline", predicted.alias("predicted")
    )
