"""Daily shapes of the carbon-free share, and anomaly detection by PCA reconstruction error."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, forall, pandas_udf, transform

from gridlume.functions.clock import HOURS_PER_DAY
from gridlume.functions.days import sum_non_null
from gridlume.functions.measures import VALID_RANGES
from gridlume.operators.current import get_current_daily_arrays
from gridlume.runtime import materialise, pickle_module_by_value

pickle_module_by_value(__name__)

# Reconstruction errors below this many percentage points are floating-point noise and must score zero.
_ROUNDING_TOLERANCE = 1e-9


def compute_day_shapes(readings: DataFrame) -> DataFrame:
    """Compute the mean ``avg_cfe`` and mean-centred ``shape`` of each zone-day with 24 valid carbon-free values."""
    shape = transform("values", lambda value: value - col("avg_cfe"))
    return (
        get_current_daily_arrays(readings, "cfe")
        .where(forall("values", lambda value: value.between(*VALID_RANGES["cfe"])))
        .withColumn("avg_cfe", sum_non_null("values") / HOURS_PER_DAY)
        .select("zone_id", "day", "avg_cfe", shape.alias("shape"))
    )


def _compute_partial_gram_matrix(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Compute the Gram matrix of one partition's shapes. A leading column of ones adds the count and column sums."""
    gram = np.zeros((HOURS_PER_DAY + 1, HOURS_PER_DAY + 1))
    for batch in batches:
        rows = np.column_stack([np.ones(len(batch)), np.stack(batch["shape"])])
        gram += rows.T @ rows
    yield pd.DataFrame({"cell": np.arange(gram.size), "total": gram.ravel()})


def _fit_pca(shapes: DataFrame, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean shape and top principal components (as columns), using one pass and a 25 by 25 Gram matrix."""
    gram = np.zeros((HOURS_PER_DAY + 1, HOURS_PER_DAY + 1))
    partial_grams = shapes.select("shape").mapInPandas(
        _compute_partial_gram_matrix, "cell long, total double"
    )
    for flat_index, total in partial_grams.groupBy("cell").sum("total").collect():
        gram.flat[flat_index] = total
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    return mean, eigenvectors[:, -n_components:]


def detect_anomalous_days(
    readings: DataFrame, n_components: int = 3, factor: float = 3.0
) -> DataFrame:
    """Score each complete day by the PCA reconstruction error (L2 norm) of its centred shape.

    A day is flagged as ``unusual`` if its score is more than ``factor`` times the mean score.
    """
    shapes = materialise(compute_day_shapes(readings).drop("avg_cfe"))
    mean, components = _fit_pca(shapes, n_components)

    @pandas_udf("double")
    def reconstruction_error(shape: pd.Series) -> pd.Series:
        centred = np.stack(shape) - mean
        errors = np.linalg.norm(centred - centred @ components @ components.T, axis=1)
        return pd.Series(np.where(errors < _ROUNDING_TOLERANCE, 0.0, errors))

    scored = materialise(
        shapes.select("zone_id", "day", reconstruction_error("shape").alias("score"))
    )
    return scored.withColumn(
        "unusual", col("score") > factor * scored.agg(avg("score")).scalar()
    )
