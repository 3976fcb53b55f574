"""Level shift detection and robust trend fitting for each zone's daily carbon series.

Spark aggregates the readings to daily means for the reported years. Each zone then has at most one row per calendar day
(1,461 for four years) regardless of the number of readings, so it is fitted within a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, date_diff, lit, make_date

from gridlume.defaults import REPORTED_YEARS
from gridlume.functions.clock import in_years
from gridlume.functions.measures import is_in_valid_range
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

DAYS_PER_YEAR = 365.25

_ROUNDING = 1e-12
_MAX_STEPS = 10_000


def compute_daily_carbon(
    readings: DataFrame, years: range = REPORTED_YEARS
) -> DataFrame:
    """Compute the mean of the in-range carbon values per zone and UTC day."""
    valid_readings = readings.where(
        col("zone_id").isNotNull()
        & in_years(col("ts"), years)
        & is_in_valid_range("carbon")
    )
    return valid_readings.groupBy("zone_id", col("ts").cast("date").alias("day")).agg(
        avg("carbon").alias("carbon")
    )


def _binary_segmentation(
    values: np.ndarray, min_days: int, min_relative_gain: float, min_gain: float
) -> list[tuple[int, int]]:
    """Repeatedly split ``values`` at the point that most reduces squared error, while the gain exceeds both minimums."""
    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        centred = values[start:stop] - values[start:stop].mean()
        n = stop - start
        left_sizes = np.arange(min_days, n - min_days + 1)
        gains = (
            np.cumsum(centred)[left_sizes - 1] ** 2
            * n
            / (left_sizes * (n - left_sizes))
        )
        best_gain = gains.max(initial=0.0)
        if best_gain > max(min_relative_gain * (centred @ centred), min_gain) * (
            1 + _ROUNDING
        ):
            change_point = start + int(
                left_sizes[np.argmax(gains >= best_gain * (1 - _ROUNDING))]
            )
            pending += [(start, change_point), (change_point, stop)]
        else:
            segments.append((start, stop))
    return segments


def detect_level_segments(
    daily: DataFrame,
    min_days: int = 5,
    min_relative_gain: float = 0.25,
    min_gain: float = 1.0,
) -> DataFrame:
    """Split each zone's daily series into segments at sustained level shifts.

    A split must leave at least ``min_days`` on each side, and must reduce the segment's squared error both by more than
    the fraction ``min_relative_gain`` and by more than the absolute amount ``min_gain``.
    """

    def segment_zone(zone_pdf: pd.DataFrame) -> pd.DataFrame:
        zone_pdf = zone_pdf.sort_values("day")
        days = zone_pdf["day"].to_numpy()
        carbon = zone_pdf["carbon"].to_numpy()
        return pd.DataFrame(
            (
                zone_pdf["zone_id"].iat[0],
                days[start],
                days[stop - 1],
                stop - start,
                carbon[start:stop].mean(),
            )
            for start, stop in _binary_segmentation(
                carbon, min_days, min_relative_gain, min_gain
            )
        )

    schema = "zone_id string, first_day date, last_day date, n_days long, avg_carbon_intensity double"
    return daily.groupBy("zone_id").applyInPandas(segment_zone, schema)


def _fit_huber_line(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Fit a line by minimising the Huber loss, and return its slope, intercept and loss.

    Each iteration takes the better of an iteratively reweighted least squares (IRLS) step, which always reduces the
    loss, and a Newton step, which reaches the minimum once the correct set of residuals lies within the threshold.
    """
    design = np.column_stack([x - x.mean(), np.ones_like(x)])

    def compute_loss(coefs: np.ndarray) -> float:
        abs_residuals = np.abs(y - design @ coefs)
        clipped = np.minimum(abs_residuals, threshold)
        return float(clipped @ (abs_residuals - clipped / 2))

    coefs = np.linalg.lstsq(design, y, rcond=None)[0]
    for _ in range(_MAX_STEPS):
        residuals = y - design @ coefs
        neg_gradient = design.T @ np.clip(residuals, -threshold, threshold)
        weightings = (
            threshold / np.maximum(np.abs(residuals), threshold),
            np.abs(residuals) <= threshold,
        )
        candidates = [
            coefs
            + np.linalg.lstsq((design.T * weights) @ design, neg_gradient, rcond=None)[
                0
            ]
            for weights in weightings
        ]
        best_coefs = min(candidates, key=compute_loss)
        if compute_loss(best_coefs) >= compute_loss(coefs):
            return (
                float(coefs[0]),
                float(coefs[1] - coefs[0] * x.mean()),
                compute_loss(coefs),
            )
        coefs = best_coefs
    raise RuntimeError(f"the loss of a robust line still fell after {_MAX_STEPS} steps")


def fit_robust_trends(
    daily: DataFrame,
    first_year: int = REPORTED_YEARS.start,
    threshold: float = 30.0,
    min_days: int = 10,
) -> DataFrame:
    """Fit a linear carbon trend per zone, with time measured in years since 1 January of ``first_year``.

    Uses the Huber loss, so a day whose residual exceeds ``threshold`` has no more influence than one at the threshold.
    """

    def fit_zone(zone_pdf: pd.DataFrame) -> pd.DataFrame:
        zone_pdf = zone_pdf.sort_values("years")
        fit_result = _fit_huber_line(
            zone_pdf["years"].to_numpy(), zone_pdf["carbon"].to_numpy(), threshold
        )
        return pd.DataFrame([(zone_pdf["zone_id"].iat[0], len(zone_pdf), *fit_result)])

    elapsed_years = (
        date_diff("day", make_date(lit(first_year), lit(1), lit(1))) / DAYS_PER_YEAR
    )
    return (
        daily.select("zone_id", elapsed_years.alias("years"), "carbon")
        .groupBy("zone_id")
        .applyInPandas(
            fit_zone,
            "zone_id string, n_days long, slope double, intercept double, loss double",
        )
        .where(col("n_days") >= min_days)
    )
