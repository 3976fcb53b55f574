"""Linear models, fitted on the cluster and then applied as plain column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit

from gridlume.functions.rows import explode_variants
from gridlume.models import ConvergenceError
from gridlume.sources.formats import write_files

_INTERCEPT = "(intercept)"
_MAX_STEPS = 500

# Task completion order is non-deterministic and affects a fit's last digits. Rounding makes reruns reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def output(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        return sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert ``output`` from log odds to a probability."""
        return 1 / (1 + exp(-self.output()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with a Parquet table containing one row per term."""
        terms = {**self.weights, _INTERCEPT: self.intercept}
        rows = explode_variants(
            {"term": term, "weight": weight} for term, weight in terms.items()
        )
        write_files(spark.range(1, numPartitions=1).select(rows), path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        terms = {row.term: row.weight for row in spark.read.parquet(path).collect()}
        intercept = terms.pop(_INTERCEPT)
        return cls(terms, intercept)


def _build_rounded_model(
    features: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> LinearModel:
    rounded_weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, weights, strict=True)
    }
    return LinearModel(rounded_weights, round(intercept, _DECIMALS))


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: Column, prior_weight_rows: int
) -> LinearModel:
    """Fit a ridge regression without an intercept.

    The penalty is equivalent to ``prior_weight_rows`` pseudo-observations in which no feature has an effect.
    A single aggregation yields the normal equations. MLlib would make two passes over the rows as vector objects,
    which is several times slower. For empty input, the model predicts zero.
    """
    terms = [*map(col, features), label]
    normal_equations = array(
        *(array(*(F.sum(col(name) * term) for term in terms)) for name in features)
    )
    n_rows, sums = rows.agg(count("*"), normal_equations).first()
    if n_rows == 0:
        return LinearModel({})
    xtx = np.array(sums)[:, :-1]
    xty = np.array(sums)[:, -1]
    penalty = np.diag(xtx.diagonal()) * prior_weight_rows / n_rows
    return _build_rounded_model(
        features, np.linalg.lstsq(xtx + penalty, xty, rcond=None)[0]
    )


def fit_logistic(
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
    ridge: float,
) -> LinearModel:
    """Fit a weighted logistic regression, raising ``ConvergenceError`` if it reaches the iteration limit.

    For empty input, the model predicts a probability of 0.5.
    """
    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    examples = rows.select(
        vector.alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    if examples.isEmpty():
        return LinearModel({})
    model = LogisticRegression(
        weightCol="weight", regParam=ridge, maxIter=_MAX_STEPS, tol=1e-4
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_STEPS:
        raise ConvergenceError(f"the logistic loss still fell after {_MAX_STEPS} steps")
    return _build_rounded_model(features, model.coefficients, model.intercept)
