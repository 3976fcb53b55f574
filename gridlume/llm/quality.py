"""Quality filtering: two fixed rules, then an isolation forest on the rule statistics.

The forest is unsupervised: it detects outliers relative to the corpus. Labelled documents are only used to calibrate
the anomaly score threshold for dropping a document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor, when, xxhash64

from gridlume.llm.corpus import DOCUMENT_KEY, seeded_sample
from gridlume.llm.isolation_forest import IsolationForest
from gridlume.llm.rule_statistics import compute_rule_statistics
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

# (numerator, denominator) for each feature. Document length is excluded because it does not indicate quality.
_RATE_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_stuttered_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
# Added to every denominator so that one unusual word or line does not make a short text an outlier.
_SMOOTHING = 10
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the fixed rules and hyperparameters for the isolation forest.

    Each of the ``n_trees`` is fitted on ``points_per_tree`` documents from a sample of ``sample_size``. Small
    subsamples reduce masking, where clusters of similar low-quality documents look normal. The score threshold
    minimises the error cost over all labelled rows: dropping a good document costs ``false_drop_cost`` times as much as
    keeping a bad one.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    n_trees: int = 200
    points_per_tree: int = 16
    sample_size: int = 20_000
    false_drop_cost: float = 1.0
    seed: int = 0


def _build_features() -> Column:
    return array(
        *(
            col(numerator) / (col(denominator) + _SMOOTHING)
            for numerator, denominator in _RATE_FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_RATE_FEATURES))


def calibrate_threshold(
    scored: DataFrame, labels: DataFrame, false_drop_cost: float = 1.0
) -> float:
    """Return the ``anomaly_score`` threshold that minimises error cost over all rows with ``quality`` 0 or 1.

    Scores are aggregated into a fixed number of buckets, and ties resolve to the middle threshold. Returns infinity if
    dropping documents never lowers the cost, for example when there are no bad examples.
    """
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    bucket = floor(col("anomaly_score") * _SCORE_STEPS).alias("step")
    gain_expr = F.sum(when(col("quality") == 0, 1.0).otherwise(-false_drop_cost))
    bucket_gains = np.zeros(_SCORE_STEPS + 1)
    for bucket_idx, gain in (
        scored.join(doc_labels, "doc_id").groupBy(bucket).agg(gain_expr).collect()
    ):
        bucket_gains[bucket_idx] = gain
    total_gains = np.cumsum(bucket_gains[::-1])[::-1]
    best_buckets = np.flatnonzero(total_gains == total_gains.max())
    return (
        float(best_buckets[len(best_buckets) // 2] / _SCORE_STEPS)
        if total_gains.max() > 0
        else float("inf")
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the output of ``compute_rule_statistics`` plus ``base_failed``, ``anomaly_score`` and a ``kept`` flag.

    A document fails the fixed rules if it has too few words (as null and empty texts do) or too many words in repeated
    n-grams. Otherwise it is kept if its score is below the threshold calibrated on ``labels`` (``doc_id``,
    ``quality``). Null labels are ignored, and a document with conflicting labels is treated as bad. The decision
    depends only on the text, so duplicate rows, ties and rows with a null ``doc_id`` need no special handling. Other
    columns are ignored, and empty input returns an empty result.
    """
    n_words = col("n_words")
    score = col("anomaly_score")
    failed = (n_words < settings.min_words) | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    statistics = materialized(compute_rule_statistics(docs)).withColumn(
        "base_failed", failed
    )
    sample = seeded_sample(
        statistics.where(~col("base_failed")),
        DOCUMENT_KEY,
        settings.sample_size,
        settings.seed,
    )
    points = _to_feature_matrix(
        sample.select(_build_features().alias("features"))
        .toArrow()["features"]
        .combine_chunks()
    )
    forest = IsolationForest.fit(
        points, settings.n_trees, settings.points_per_tree, settings.seed
    )

    @arrow_udf("double")
    def score_anomalies(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(features)))

    scored = materialized(
        statistics.withColumn("anomaly_score", score_anomalies(_build_features()))
    )
    threshold = calibrate_threshold(
        scored.where(~col("base_failed")), labels, settings.false_drop_cost
    )
    return scored.withColumn("kept", ~col("base_failed") & (score < threshold))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected = (
        evaluate_quality(docs, labels, settings)
        .where(~col("kept"))
        .select(*DOCUMENT_KEY)
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        xxhash64(docs["text"]) == rejected["text_hash"]
    )
    return docs.join(rejected, join_condition, "left_anti")
