"""Mix sources to target weights by hierarchical token budgeting.

Documents are grouped into a tree by domain, language and source. The token budget is allocated top-down and split
among siblings by weight. Budget that a node cannot fill is redistributed to its siblings, and to other branches only
once the whole parent is exhausted. Each leaf then samples its documents in epochs, each with a new seeded random
order, until its budget is met.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    to_json,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from gridlume.llm.corpus import deduplicate_by_key, pack_other_columns, unpack_columns
from gridlume.llm.tokens import make_token_count_udf
from gridlume.operators.skew import join_salted, salt_bitmask_agg, with_salt
from gridlume.runtime import materialized

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a target data mixture.

    ``domains`` maps sources to their domain; unmapped sources use ``default_domain``. ``weights`` maps a node's path,
    such as ``("web",)``, ``("web", "en")`` or ``("web", "en", "forum")``, to its weight relative to its siblings.
    Unlisted nodes use ``default_weight``, and a weight of 0 excludes a branch. The budget is ``total_tokens`` if set,
    otherwise ``corpus_share`` of the corpus's tokens. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_domain: str = "other"
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        numeric_settings = (
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        )
        if not all(
            0 <= value < float("inf")
            for value in (*numeric_settings, *self.weights.values())
        ):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(
                f"a path is a tuple of the first one, two or three of {LEVELS}"
            )

    def leaf(self) -> Column:
        """Return a document's leaf path as an array column. A null language or source forms its own node."""
        source = col("source").cast("string")
        domain = _lookup_or_default(
            [(lit(name), value) for name, value in self.domains.items()],
            source,
            self.default_domain,
        )
        return array(domain, col("lang").cast("string"), source)

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        entries = [
            (lit(list(key)), float(weight)) for key, weight in self.weights.items()
        ]
        return _lookup_or_default(entries, path, float(self.default_weight))


def _lookup_or_default(
    entries: list[tuple[Column, object]], key: Column, default: object
) -> Column:
    if not entries:
        return lit(default)
    lookup_map = create_map(
        *(expr for entry_key, value in entries for expr in (entry_key, lit(value)))
    )
    return coalesce(try_element_at(lookup_map, key), lit(default))


def allocate_leaf_budgets(leaf_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Allocate a token ``budget`` to each ``leaf`` that has positive ``leaf_tokens`` and weight.

    Uses weighted water-filling: siblings get ``min(capacity, level * weight)``, at the level that exhausts their
    parent's budget. With siblings sorted by capacity per unit weight, that level is the maximum, over all positions,
    of the budget remaining after the earlier siblings divided by the remaining weight.
    """
    depths = range(1, len(LEVELS) + 1)
    capacity = col("capacity")
    weight = col("weight")
    has_weight = (
        least(*(recipe.weight(F.slice("leaf", 1, depth)) for depth in depths)) > 0
    )
    eligible_leaves = leaf_sizes.where(has_weight & (col("leaf_tokens") > 0))
    total_budget = coalesce(
        lit(recipe.total_tokens).cast("double"),
        F.sum("leaf_tokens") * recipe.corpus_share,
    )
    budgets = leaf_sizes.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )

    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "node")
    remaining_budget = col("budget") - zeroifnull(
        F.sum(capacity).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy(desc(capacity / weight), desc("node"))
    )
    for depth in depths:
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            (F.sum("leaf_tokens") * float(recipe.max_epochs)).alias("capacity")
        )
        budgets = (
            nodes.withColumns(
                {
                    "weight": recipe.weight(col("node")),
                    "parent": F.slice("node", 1, depth - 1),
                }
            )
            .join(budgets.withColumnRenamed("node", "parent"), "parent")
            .withColumn("level", remaining_budget / remaining_weight)
            .select(
                "node",
                least(capacity, F.max("level").over(sibling_window) * weight).alias(
                    "budget"
                ),
            )
        )
    return budgets.select(
        col("node").alias("leaf"), F.round("budget").cast("long").alias("budget")
    )


def _select_within_budget(
    token_counts: DataFrame, leaf_budgets: DataFrame, seed: int
) -> DataFrame:
    """Return one row per ``key`` and ``epoch`` whose starting ``token_offset`` is within the leaf's budget.

    Each epoch is split by hash range into about sqrt(n) slices, for a leaf of n documents. Running totals are computed
    within each slice and then across slices, so a window partition holds only about sqrt(n) rows.
    """
    epoch = col("epoch")
    n_tokens = col("n_tokens")
    partition_cols = ["leaf", "epoch", "slice"]
    last_epoch = ceil(col("budget") / col("leaf_tokens")).cast("int") - 1
    draws = materialized(
        join_salted(token_counts, leaf_budgets, ["leaf"])
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), epoch, "key"), 11))
        .withColumn("slice", floor(col("draw") / 2**53 * ceil(sqrt("n_documents"))))
    )

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return (
            F.sum(n_tokens).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - n_tokens
        )

    slice_offset = sum_preceding_tokens(
        Window.partitionBy("leaf", "epoch").orderBy("slice")
    ).alias("slice_offset")
    slices = (
        draws.groupBy(*partition_cols)
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(*partition_cols, slice_offset)
    )
    offset_in_slice = sum_preceding_tokens(
        Window.partitionBy(*partition_cols).orderBy("draw", "key")
    )
    offset = epoch * col("leaf_tokens") + col("slice_offset") + offset_in_slice
    return (
        draws.join(slices, partition_cols)
        .withColumn("token_offset", offset)
        .where(col("token_offset") < col("budget"))
        .select("key", "leaf", "epoch", "n_tokens", "token_offset")
    )


def build_mixture(
    docs: DataFrame, recipe: MixtureRecipe, n_tokens: Column | None = None
) -> DataFrame:
    """Sample ``docs`` according to ``recipe``, returning each selected row once per epoch in which it is sampled.

    Adds ``domain``, a zero-based ``epoch``, ``n_tokens`` and ``token_offset`` (the number of tokens sampled earlier
    from the same leaf), overwriting input columns with those names. Documents are never split, so a leaf can exceed
    its budget by less than one document. If the corpus cannot fill the budget, everything the recipe allows is
    returned. ``n_tokens`` defaults to the default tokenizer's count.

    Documents without tokens, such as null or empty texts, are excluded; long documents are counted in full. Null ids,
    languages and sources are treated as ordinary values. Rows are deduplicated on id, text, language and source, and
    those values also break ties in the random order. The result is deterministic for the same rows and seed,
    regardless of partitioning, and empty input gives empty output.
    """
    if n_tokens is None:
        n_tokens = make_token_count_udf(docs.sparkSession)(col("text"))
    key = concat_ws(" ", "doc_id", xxhash64("text", to_json(recipe.leaf()))).alias(
        "key"
    )
    token_counts = docs.select(
        key, recipe.leaf().alias("leaf"), n_tokens.cast("long").alias("n_tokens")
    )
    token_counts = with_salt(
        materialized(token_counts.where(col("n_tokens") > 0).distinct()), "key"
    )
    aggregates = (
        F.sum("n_tokens").alias("leaf_tokens"),
        count("*").alias("n_documents"),
        salt_bitmask_agg(),
    )
    leaf_sizes = materialized(token_counts.groupBy("leaf").agg(*aggregates))
    leaf_budgets = leaf_sizes.join(
        allocate_leaf_budgets(leaf_sizes, recipe), "leaf"
    ).where(col("budget") > 0)

    unique_docs = deduplicate_by_key(
        docs.select(key, pack_other_columns(docs).alias("row")), ["key"]
    )
    added_cols = {
        "domain": col("leaf")[0],
        **{name: col(name) for name in ("epoch", "n_tokens", "token_offset")},
    }
    return unique_docs.join(
        _select_within_budget(token_counts, leaf_budgets, recipe.seed), "key"
    ).select(unpack_columns(docs, "row", added_cols))
