import math

import numpy as np
import pyarrow as pa
import pytest

from gridlume.llm.binary_codes import Quantiser
from gridlume.llm.embeddings import (
    EmbeddingSettings,
    find_cliques,
    find_near_duplicate_vectors,
)
from gridlume.llm.neighbourhoods import batch_tiles
from tests.llm.corpora import sorted_rows, brute_force_components, with_clashing_columns
from tests.rows import INF, NAN, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_search_and_brute_force(
    spark, vectors: np.ndarray, labels: np.ndarray
) -> tuple[list[tuple], list[tuple]]:
    vectors_f32 = vectors.astype(np.float32)
    df = spark.createDataFrame(
        list(zip(range(len(vectors_f32)), vectors_f32.tolist(), labels.tolist())),
        SCHEMA,
    )
    unit_vectors = l2_normalise(vectors_f32.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(
        range(len(vectors_f32)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    return (
        to_sorted_tuples(
            find_near_duplicate_vectors(df, EmbeddingSettings(block_vectors=32))
        ),
        expected,
    )


def test_matches_brute_force_on_duplicates_pairs_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalise(rng.normal(size=(300, 64)))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(300, size=700)])
    vectors = centres[cluster_ids] + rng.normal(0, 0.018, (1000, 64))
    vectors[900:] = vectors[rng.integers(350, size=100)]
    actual, expected = run_search_and_brute_force(
        spark, vectors, rng.integers(2, size=1000)
    )
    assert sum(row[1] for row in expected) > 10_000
    assert actual == expected


def test_matches_brute_force_on_cluster_with_varying_density(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalise(rng.normal(size=(1, 64))) + rng.normal(
        size=(600, 64)
    ) * rng.uniform(0, 0.025, (600, 1))
    vectors[550:] = vectors[rng.integers(550, size=50)]
    actual, expected = run_search_and_brute_force(spark, vectors, np.zeros(600, int))
    assert actual == expected


def test_only_cluster_core_is_counted_without_pairwise_comparison(spark):
    angles = [0.0, 0.09, -0.09, 0.11, -0.11]
    rows = [
        (0, item, "scope", 10, [math.cos(angle), math.sin(angle)])
        for item, angle in enumerate(angles)
    ]
    df = spark.createDataFrame(
        rows,
        "anchor long, item long, scope string, n_copies long, embedding array<double>",
    )
    cliques = find_cliques(
        df.select("anchor", "item"),
        df.drop("anchor"),
        EmbeddingSettings(block_vectors=4),
    )
    assert to_sorted_tuples(cliques) == [(0, 0, 20), (1, 0, 20), (2, 0, 20)]


@pytest.mark.parametrize("batch_rows", [1, 5, 100])
def test_batching_keeps_tiles_intact_for_any_input_batch_size(batch_rows):
    anchors = [1, 1, 2, 2, *[3] * 9, 4, 4]
    table = pa.table(
        {"anchor": anchors, "low_block": [0] * 15, "high_block": [0] * 10 + [1] * 5}
    )
    batches = list(batch_tiles(table.to_batches(batch_rows), n_rows=4))
    assert list(map(len, batches)) == [4, 6, 5] and pa.concat_tables(batches) == table


@pytest.mark.parametrize(("dimension", "shift"), [(3, 0), (64, 0.25)])
def test_recall_is_high_for_low_dimensional_and_uncentred_vectors(
    spark, dimension, shift
):
    rng = np.random.default_rng(1)
    vectors = l2_normalise(l2_normalise(rng.normal(size=(200, dimension))) + shift)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    neighbours = 0.981 * vectors + np.sqrt(1 - 0.981**2) * orthogonal
    actual, expected = run_search_and_brute_force(
        spark, np.vstack([vectors, neighbours]), np.zeros(400, int)
    )
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)


def test_fitted_rotation_is_orthogonal_balances_bits_and_reduces_quantisation_error():
    sample = np.random.default_rng(0).normal(0.3, 1, (2000, 32)) * np.linspace(
        0.2, 2, 32
    )
    baseline, fitted = (
        Quantiser.fit(sample, 0.98, 1e-3, 16, n_steps, seed=0) for n_steps in (0, 15)
    )
    np.testing.assert_allclose(
        fitted.rotation @ fitted.rotation.T, np.eye(32), atol=1e-9
    )
    assert np.abs((fitted.project(sample) > 0).mean(axis=0) - 0.5).max() < 0.06
    assert np.abs(fitted.project(sample)).sum() > np.abs(baseline.project(sample)).sum()


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    singletons = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (10, [1.0, 2.0], None),
        (11, [1.0, 2.0], None),
        (12, [1.0, 2.0], 2),
        (13, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(14, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]
    duplicates += [(3, [1e38, 2e38], 1), (4, [1e-40, 2.1e-40], 1)]
    result = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(singletons + duplicates, SCHEMA))
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert sorted_rows(result) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_input_without_valid_vectors(spark, rows):
    assert to_sorted_tuples(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    ) == [(1, 0, 1, True)] * len(rows)
