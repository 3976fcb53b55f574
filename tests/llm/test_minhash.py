import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridlume.llm import queries
from gridlume.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_documents,
    compute_sketches,
    prune_candidates,
)
from gridlume.llm.neighbourhoods import TILE_KEY, assign_tiles
from tests.llm.corpora import (
    make_documents,
    sorted_rows,
    brute_force_components,
    read_stored_rows,
    with_clashing_columns,
    random_words,
)
from tests.rows import to_sorted_tuples


def brute_force_near_duplicates(
    rows: list[tuple[int, str]], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    roots = brute_force_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert to_sorted_tuples(queries.minhash_dedup(spark, sample_dir)) == expected


def test_matches_brute_force_on_near_threshold_cluster_with_small_blocks(spark):
    rng = random.Random(0)
    texts = [random_words(rng, 80)]
    for _ in range(150):
        variant = list(rng.choice(texts[:20]))
        for _ in range(rng.choice([0, 1, 2, 3])):
            variant[rng.randrange(80)] = random_words(rng, 1)[0]
        texts.append(variant)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 140
    assert (
        to_sorted_tuples(
            find_near_duplicate_documents(
                make_documents(spark, rows), MinHashSettings(block_documents=8)
            )
        )
        == expected
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    vocabulary = [f"w{i}" for i in range(40)]
    long_doc_words = random_words(random.Random(0), 200_000)
    cases = [
        ((1, None), (0, 1)),
        ((2, " \t\n"), (0, 2)),
        ((3, "Two words"), (1, 3)),
        ((4, "two\x0bWORDS "), (1, 3)),
        ((4, "two\x0bWORDS "), (1, 3)),
        ((None, "two words"), (1, None)),
        ((5, "É"), (1, 5)),
        ((6, "é"), (1, 6)),
        ((7, " ".join(vocabulary[:22])), (20, 7)),
        ((8, " ".join(vocabulary[:19])), (17, 7)),
        ((9, " ".join(vocabulary[4:22])), (16, 9)),
        ((10, " ".join(long_doc_words)), (199_998, 10)),
        ((11, " ".join(long_doc_words[1000:])), (198_998, 10)),
        ((12, " ".join(long_doc_words[:150_000])), (149_998, 12)),
    ]
    docs = with_clashing_columns(make_documents(spark, [row for row, _ in cases]))
    result = find_near_duplicate_documents(
        docs, MinHashSettings(shingle_words=3, threshold=0.85)
    )
    expected = [
        (doc_id, n_shingles, root, doc_id == root)
        for (doc_id, _), (n_shingles, root) in cases
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_empty_input_preserves_columns(spark):
    docs = with_clashing_columns(make_documents(spark, []))
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, deduplicated.count()) == (docs.columns, 0)


def test_signature_match_counts_have_binomial_mean_and_variance(spark):
    rng = random.Random(0)
    texts = [
        " ".join(words[:size])
        for words in (random_words(rng, 104) for _ in range(500))
        for size in (104, 84)
    ]
    signatures = to_sorted_tuples(
        compute_sketches(make_documents(spark, enumerate(texts)), MinHashSettings()),
        "doc_id",
        "signature",
    )
    hash_values = np.array(
        [np.frombuffer(signature, "<u2") for _, signature in signatures]
    )
    match_counts = (hash_values[::2] == hash_values[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(256 * 0.8, rel=0.01)
    assert match_counts.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.2)


@pytest.mark.parametrize(("similarity", "surviving_share"), [(0.8, 1), (0.5, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, surviving_share
):
    signatures = (np.random.default_rng(0).random((20_001, 256)) > similarity).astype(
        np.uint16
    )
    signatures[0] = 0
    candidates = prune_candidates(
        signatures, 0, np.arange(1, 20_001), MinHashSettings().pruning_steps()
    )
    assert len(candidates) == 20_000 * surviving_share


def test_tiles_have_bounded_size_and_cover_each_unresolved_pair_once(spark):
    members = spark.range(200).selectExpr("0 AS anchor", "id AS item", "0.05d AS load")
    items_by_tile = defaultdict(lambda: ([], []))
    for *tile_key, is_low, item in to_sorted_tuples(
        assign_tiles(members, settled=col("item") >= 60), *TILE_KEY, "is_low", "item"
    ):
        items_by_tile[tuple(tile_key)][is_low].append(item)
    pairs = []
    for (_, low_block, high_block), (high, low) in items_by_tile.items():
        assert len(low) + len(high) < 70
        pairs += (
            combinations(low, 2)
            if low_block == high_block
            else [tuple(sorted((a, b))) for a in low for b in high]
        )
    assert sorted(pairs) == [
        pair for pair in combinations(range(200), 2) if pair[0] < 60
    ]
