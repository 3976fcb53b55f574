"""Classify readings as estimated or metered.

Estimated values tend to be round numbers, follow smooth curves and replace meter data for several consecutive hours.
The features capture this for each reading and its surrounding window. They are deliberately coarse: a single pass
aggregates any number of readings into a few thousand feature combinations with counts, and the logistic regression
iterates over those only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    log2,
    rint,
    when,
    year,
)

from gridlume.functions.measures import is_complete
from gridlume.models.linear import fit_logistic
from gridlume.operators.current import hour_start_column
from gridlume.operators.timeline import zone_block_window, get_current_with_overlap
from gridlume.runtime import materialise, materialized

_WINDOW_RADIUS_HOURS = 3
_FEATURES = ("round_carbon", "round_cfe", "saturated", "round_nearby", "roughness")


def _is_whole_number(measure: str) -> Column:
    return col(measure) == rint(measure)


def build_reading_features(readings: DataFrame) -> DataFrame:
    """Return complete current readings with their ``data_estimated`` label and features. No feature uses a label."""
    series = get_current_with_overlap(
        readings, before=_WINDOW_RADIUS_HOURS + 1, after=_WINDOW_RADIUS_HOURS + 1
    ).where(is_complete())
    window = zone_block_window()
    cfe = col("cfe").cast("double")
    has_both_neighbours = (
        lead("hour_no").over(window) - lag("hour_no").over(window) == 2
    )
    # A fully carbon-free grid reads carbon 0 and CFE 100 even when metered, so these values do not indicate an estimate.
    is_saturated = (col("carbon") == 0) | (cfe == 100)
    row_features = series.withColumns(
        {
            "saturated": is_saturated.cast("int"),
            "round_carbon": (_is_whole_number("carbon") & ~is_saturated).cast("int"),
            "round_cfe": (_is_whole_number("cfe") & ~is_saturated).cast("int"),
            "bend": when(
                has_both_neighbours,
                F.abs(lag(cfe).over(window) - 2 * cfe + lead(cfe).over(window)),
            ),
        }
    )
    rolling_window = window.rangeBetween(-_WINDOW_RADIUS_HOURS, _WINDOW_RADIUS_HOURS)
    avg_curvature = least(
        coalesce(avg("bend").over(rolling_window), lit(1.0)), lit(100.0)
    )
    rolling_cols = {
        "round_nearby": rint(
            4 * avg(col("round_carbon") + col("round_cfe")).over(rolling_window)
        ).cast("int"),
        "roughness": rint(2 * log2(avg_curvature + 0.01)).cast("int"),
    }
    return (
        row_features.withColumns(rolling_cols)
        .where("own")
        .select("zone_id", hour_start_column(), "data_estimated", *_FEATURES)
    )


def score_estimated(readings: DataFrame, train_before_year: int) -> DataFrame:
    """Train on labelled readings before ``train_before_year``; score the rest by probability of being estimated."""
    features = materialized(build_reading_features(readings))
    label = col("data_estimated")
    is_training_row = label.isNotNull() & (year("hour") < train_before_year)
    feature_counts = features.where(is_training_row).groupBy(label, *_FEATURES).count()
    training_data = materialise(
        feature_counts.repartition(1).sortWithinPartitions(label, *_FEATURES)
    )
    model = fit_logistic(
        training_data, _FEATURES, label, weight=col("count"), ridge=1e-3
    )
    return features.where(~is_training_row).select(
        "zone_id", "hour", label, model.probability().alias("score")
    )
