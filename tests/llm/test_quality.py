"""Quality filtering tests. The low-quality text in this file is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from gridlume.llm import queries
from gridlume.llm.isolation_forest import IsolationForest
from gridlume.llm.quality import calibrate_threshold, drop_low_quality, evaluate_quality
from gridlume.sources.tables import scan_table
from tests.llm.corpora import (
    make_documents,
    sorted_rows,
    random_sentence,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_sample_metrics_match_reference_implementation(spark, sample_dir):
    expected = [
        compute_expected_metrics(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert to_sorted_tuples(
        queries.quality_rules(spark, sample_dir), *BASE_COLUMNS
    ) == sorted(expected)


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = scan_table(spark, sample_dir, "labels")
    is_held_out = col("doc_id") % 2 == 1
    evaluated_df = evaluate_quality(
        scan_table(spark, sample_dir, "documents"), labels_df.where(~is_held_out)
    )
    held_out_df = evaluated_df.where(~col("base_failed")).join(
        labels_df.where(is_held_out), "doc_id"
    )
    retention_by_label = dict(
        to_sorted_tuples(
            held_out_df.groupBy("quality").agg(
                avg(col("kept").cast("int")).alias("share")
            )
        )
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.05


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(1000, 3)), [[8, 0, 0], [0, -8, 8]]]
    )
    scores = IsolationForest.fit(
        points, n_trees=200, points_per_tree=256, seed=0
    ).scores(points)
    assert set(np.argsort(scores)[-2:]) == {1000, 1001} and np.median(scores) < 0.5


def test_isolation_forest_detects_anomalies_in_zero_variance_features():
    training_points = np.random.default_rng(0).normal(size=(1000, 2)) * [1, 0]
    test_points = np.array([[0, 0], [0, 0.01], [0, 30]])
    inlier_score, near_inlier_score, outlier_score = IsolationForest.fit(
        training_points, 100, 64, seed=0
    ).scores(test_points)
    assert inlier_score < near_inlier_score < 0.5 and outlier_score > 0.8
    identical_score, perturbed_score, _ = IsolationForest.fit(
        np.zeros((50, 2)), 5, 16, seed=0
    ).scores(test_points)
    assert identical_score == pytest.approx(0.5) and perturbed_score > 0.8


def test_threshold_balances_false_drop_and_false_keep_costs(spark):
    scored_df = spark.createDataFrame(
        list(enumerate([0.4, 0.5, 0.5, 0.6, 0.8, 0.9])),
        "doc_id long, anomaly_score double",
    )
    labels_df = spark.createDataFrame(
        [*enumerate([1, 0, 0, 1, 0, None]), (4, 1), (None, 0)], LABELS_SCHEMA
    )
    assert 0.4 < calibrate_threshold(scored_df, labels_df) < 0.5
    assert 0.6 < calibrate_threshold(scored_df, labels_df, false_drop_cost=3) < 0.8
    assert calibrate_threshold(scored_df, labels_df.where("quality = 1")) == float(
        "inf"
    )


def test_rules_handle_edge_case_rows_and_boundary_values(spark):
    rng = random.Random(0)
    phrase = random_sentence(rng, 9)
    long_text = random_sentence(rng, 400_000)
    texts = [
        None,
        "",
        " \n\n ",
        "a\xa0b \x1c #<é>",
        "x\n \nx\n \nx \nx",
        "a " * 8,
        "a " * 9,
    ]
    texts += [random_sentence(rng, 19), random_sentence(rng, 20)]
    texts += [
        f"{phrase} {random_sentence(rng, n_words)} {phrase}" for n_words in (41, 42)
    ] + [f"{long_text} {long_text[:200]}"]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[8]), (None, None)]
    docs_df = with_clashing_columns(make_documents(spark, rows).coalesce(1))
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    expected = [compute_expected_metrics(*row) for row in rows]
    assert [row[-1] for row in expected[7:11]] == [True, False, True, False]
    assert sorted_rows(
        evaluate_quality(docs_df, empty_labels_df).select(BASE_COLUMNS)
    ) == sorted_rows(expected)
    filtered_df = drop_low_quality(docs_df, empty_labels_df)
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(None,), (8,), (8,), (10,), (11,)]


def test_handles_inputs_without_training_data(spark):
    labels_df = spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    assert evaluate_quality(make_documents(spark, []), labels_df).count() == 0
    assert to_sorted_tuples(
        evaluate_quality(make_documents(spark, [(1, None)]), labels_df),
        "n_words",
        "kept",
    ) == [(0, False)]
