import random
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import length

from gridlume.llm.mixing import MixtureRecipe, allocate_leaf_budgets, build_mixture
from tests.llm.corpora import sorted_rows, with_clashing_columns
from tests.rows import to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
AVAILABLE_BY_SOURCE = {
    "web en big": 1000,
    "web en small": 10,
    "web fr big": 1000,
    "books en library": 100,
}


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (MixtureRecipe(total_tokens=80), [10, 10, 20, 40]),
        # The small source's shortfall is reallocated to its sibling; the French budget is unaffected.
        (MixtureRecipe(total_tokens=160), [30, 10, 40, 80]),
        # The whole books domain is exhausted, so its shortfall is reallocated to the web domain.
        (MixtureRecipe(total_tokens=500), [190, 10, 200, 100]),
        (MixtureRecipe(total_tokens=500, max_epochs=2.5), [100, 25, 125, 250]),
        (MixtureRecipe(total_tokens=10**6), [1000, 10, 1000, 100]),
        (
            MixtureRecipe(
                total_tokens=100,
                weights={("books",): 0, ("web", "en"): 3, ("web", "en", "big"): 14},
            ),
            [70, 5, 25, 0],
        ),
    ],
)
def test_leaf_budgets_match_hand_computed_values(spark, recipe, expected):
    leaves = [
        (path.split(), n_tokens) for path, n_tokens in AVAILABLE_BY_SOURCE.items()
    ]
    sizes_df = spark.createDataFrame(leaves, "leaf array<string>, leaf_tokens long")
    budgets = {
        " ".join(leaf): budget
        for leaf, budget in allocate_leaf_budgets(sizes_df, recipe).collect()
    }
    assert [budgets.get(path, 0) for path in AVAILABLE_BY_SOURCE] == expected


def test_each_leaf_samples_prefix_of_seeded_epochs(spark):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randint(1, 19), "en", "rare" if n < 200 else "hot")
        for n in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    recipe = MixtureRecipe(
        {"rare": "books", "hot": "web"},
        {("web",): 3},
        total_tokens=20_000,
        max_epochs=4,
    )

    def collect_mixture(df, mixture_recipe: MixtureRecipe) -> list[tuple]:
        return to_sorted_tuples(
            build_mixture(df, mixture_recipe, length("text")),
            "domain",
            "token_offset",
            "n_tokens",
            "epoch",
            "doc_id",
        )

    mixture = collect_mixture(docs_df, recipe)
    ids_by_epoch = defaultdict(list)
    for domain, *_, epoch, doc_id in mixture:
        ids_by_epoch[domain, epoch].append(doc_id)
    assert list(ids_by_epoch) == [("books", 0), ("books", 1), ("books", 2), ("web", 0)]
    assert (
        sorted(ids_by_epoch["books", 0])
        == sorted(ids_by_epoch["books", 1])
        == list(range(200))
    )
    assert ids_by_epoch["books", 0] != ids_by_epoch["books", 1]
    for domain, budget in (("books", 5000), ("web", 15_000)):
        offsets, token_counts = zip(*(row[1:3] for row in mixture if row[0] == domain))
        assert list(offsets) == list(accumulate(token_counts[:-1], initial=0))
        assert offsets[-1] < budget <= sum(token_counts)
    assert (
        collect_mixture(docs_df.repartition(5), recipe)
        == mixture
        != collect_mixture(docs_df, replace(recipe, seed=1))
    )


def test_mixture_handles_edge_case_rows(spark):
    valid_rows = [
        (1, "a", None, None),
        (None, "a b", "en", None),
        (2, "a", None, "s"),
        (2, "b", None, "s"),
    ]
    valid_rows += [(3, "word " * 300_000, "en", "s")]
    rows = [*valid_rows, valid_rows[0], (4, None, "en", "s"), (5, " ", "fr", "s")]
    mixture_df = build_mixture(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        MixtureRecipe(),
    )
    actual_df = mixture_df.select(
        "doc_id", "text", "lang", "source", "n_tokens", "epoch", "leaf"
    )
    assert sorted_rows(actual_df) == sorted_rows(
        (*row, len(row[1].split()), 0, "other") for row in valid_rows
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        build_mixture(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), MixtureRecipe(total_tokens=10)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "weights", [{("web",): -1}, {"web": 1}, {("web",): float("nan")}]
)
def test_recipe_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureRecipe(weights=weights)
