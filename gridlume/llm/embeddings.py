"""Near-duplicate vector detection using multi-index hashing (Norouzi et al., 2012) of learned binary codes.

Each substring of a code is the key for one hash table. Codes whose Hamming distance is less than the number of tables
must share a substring, and near duplicates almost always do. Candidates that share a key are reranked by the cosine
similarity of the original vectors. Each pair is counted within a task, in the first table where it collides, so the
full list of pairs is never materialized. In dense clusters, vectors close enough to the centroid are linked without
pairwise comparison.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    forall,
    hypot,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridlume.llm.binary_codes import Quantiser, to_padded_matrix, rescale_rows
from gridlume.llm.corpus import deduplicate_by_key, seeded_sample
from gridlume.llm.neighbourhoods import (
    assign_bucket_anchors,
    map_tile_batches,
    build_index_entries,
    tile_numbers,
    union_components,
    assign_unresolved_tiles,
)
from gridlume.operators.components import find_connected_components
from gridlume.operators.skew import (
    join_salted,
    with_all_salts,
    with_group_aggregates,
    with_salt,
)
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_BATCH_ROWS = 2048
_MIN_KEY_BITS = 16
_EXTRA_KEY_BITS = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    The rotation is fitted in ``n_steps`` iterations on at most ``sample_size`` vectors; all vectors are indexed.
    ``miss_probability`` is the approximate false negative rate at a cosine similarity of exactly ``threshold``; the
    rate is lower for more similar pairs. ``block_vectors`` sets the block size for a task and does not affect results.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-5
    sample_size: int = 4096
    n_steps: int = 15
    block_vectors: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")


def _filter_comparable_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to valid vectors and add ``scope``, a blocking key built from the dimension and label."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    scope = concat_ws(" ", size("embedding"), col("label").cast("string"))
    return vectors.where(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), scope.alias("scope"), "embedding"
    )


def _fit_quantiser(
    valid_vectors: DataFrame, settings: EmbeddingSettings
) -> Quantiser | None:
    """Fit a quantiser on a sample of the vectors, or return None if there are none.

    Key length grows logarithmically with the row count to keep random bucket collisions rare at any scale.
    """
    n_vectors, dimension = valid_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    if not n_vectors:
        return None
    sample = seeded_sample(
        valid_vectors, ["vec_id"], settings.sample_size, settings.seed
    ).toArrow()["embedding"]
    key_bits = max(_MIN_KEY_BITS, n_vectors.bit_length() + _EXTRA_KEY_BITS)
    matrix = to_padded_matrix(sample, dimension) if len(sample) else np.eye(dimension)
    return Quantiser.fit(
        matrix,
        settings.threshold,
        settings.miss_probability,
        key_bits,
        settings.n_steps,
        settings.seed,
    )


def _encode_vectors(valid_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _BATCH_ROWS):
                batch = input_batch.slice(start, _BATCH_ROWS)
                matrix = to_padded_matrix(batch["embedding"], len(quantiser.centre))
                digests = pa.array(
                    [hashlib.sha256(row).digest()[:16] for row in matrix]
                )
                codes = pa.array([row.tobytes() for row in quantiser.encode(matrix)])
                yield batch.append_column("digest", digests).append_column(
                    "code", codes
                )

    return valid_vectors.mapInArrow(
        encode_batches,
        f"{valid_vectors.schema.toNullable().toDDL()}, digest binary, code binary",
    )


def _candidate_pair_mask(
    batch: pa.Table, low_rows: np.ndarray, high_rows: np.ndarray, key_bytes: int
) -> np.ndarray:
    """Return a ``low_rows`` by ``high_rows`` mask of the pairs that are in the tile of their first matching key."""
    codes = pa.py_buffer(b"".join(batch["code"].to_pylist()))
    substrings = pa.Array.from_buffers(
        pa.binary(key_bytes), len(codes) // key_bytes, [None, codes]
    )
    keys = substrings.dictionary_encode().indices.to_numpy().reshape(len(batch), -1)
    tables = batch["tables"].combine_chunks()
    is_assigned_table = np.zeros(keys.shape, bool)
    is_assigned_table[
        tables.value_parent_indices().to_numpy(), tables.flatten().to_numpy()
    ] = True
    scopes = batch["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    tile_ids = tile_numbers(batch)
    same_tile_and_scope = (tile_ids[low_rows, None] == tile_ids[high_rows]) & (
        scopes[low_rows, None] == scopes[high_rows]
    )
    key_matches = keys[low_rows, None] == keys[None, high_rows]
    return (
        same_tile_and_scope
        & key_matches.any(axis=2)
        & is_assigned_table[low_rows[:, None], key_matches.argmax(axis=2)]
    )


def _normalise_vector(vector: Column) -> Column:
    return aggregate(
        vector,
        lit(0.0),
        hypot,
        lambda norm: transform(vector, lambda x: try_divide(x, norm)),
    )


def find_cliques(
    members: DataFrame, points: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return each ``item`` in a large neighbourhood's core, with its ``root`` and ``n_links`` within that core.

    A core contains the vectors within half the threshold angle of the centroid, and its root is the minimum item.
    By the triangle inequality, these vectors form a clique. An item in multiple cores is assigned to the core of the
    largest neighbourhood.
    """
    group_keys = ["anchor", "scope"]
    is_oversized = col("n_members") > settings.block_vectors
    oversized = with_group_aggregates(
        members, ["anchor"], {"n_members": count("*")}, "item", having=is_oversized
    )
    directions = materialized(
        materialized(oversized.select("anchor", "n_members", "item"))
        .join(points, "item")
        .select(
            *group_keys,
            "n_members",
            "item",
            "n_copies",
            _normalise_vector(col("embedding")).alias("direction"),
        )
    )
    sums = (
        directions.select(*group_keys, posexplode("direction"))
        .groupBy(*group_keys, "pos")
        .agg(F.sum("col").alias("sum"))
    )
    means = sums.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("mean")
    )
    centroids = with_all_salts(
        means.select(*group_keys, _normalise_vector(col("mean")).alias("centre"))
    )

    cosine = aggregate(
        zip_with("direction", "centre", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    cores = (
        join_salted(with_salt(directions, "item"), centroids, group_keys)
        .where(cosine >= math.cos(math.acos(settings.threshold) / 2) + _ROUNDING_MARGIN)
        .groupBy("item", "n_copies")
        .agg(F.max(struct("n_members", *group_keys)).alias("core"))
    )
    core_stats = with_group_aggregates(
        cores, ["core"], {"root": F.min("item"), "n_vectors": F.sum("n_copies")}, "item"
    )
    return core_stats.select(
        "item", "root", (col("n_vectors") - col("n_copies")).alias("n_links")
    )


def _rerank_candidates(
    points: DataFrame, quantiser: Quantiser, settings: EmbeddingSettings
) -> DataFrame:
    """Return the link count and minimum reachable item for each ``item``, per clique or tile."""

    def rerank_batch(batch: pa.Table) -> pa.Table:
        items, clique_ids, n_copies = (
            batch[name].to_numpy() for name in ("item", "component", "n_copies")
        )
        is_low = batch["is_low"].to_numpy()
        is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        low_rows = np.flatnonzero(is_low)
        high_rows = np.flatnonzero(is_diagonal | ~is_low)
        vectors = rescale_rows(
            to_padded_matrix(batch["embedding"], len(quantiser.centre))
        )
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[low_rows]
            @ vectors[high_rows].T
            / np.outer(norms[low_rows], norms[high_rows])
        )
        linked = _candidate_pair_mask(
            batch, low_rows, high_rows, quantiser.key_bytes
        ) & (cosines >= settings.threshold)
        linked &= (clique_ids[low_rows, None] != clique_ids[high_rows]) & (
            ~is_diagonal[high_rows] | (low_rows[:, None] < high_rows)
        )

        n_links = np.zeros(len(batch), np.int64)
        roots = items.copy()
        n_links[low_rows] += linked @ n_copies[high_rows]
        n_links[high_rows] += n_copies[low_rows] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            union_components(roots, np.append(high_rows[linked[row]], low_rows[row]))
        return pa.table({"item": items, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    entries = build_index_entries(
        points, "code", quantiser.n_tables, quantiser.key_bytes, "scope"
    )
    members = materialized(
        assign_bucket_anchors(entries)
        .groupBy("anchor", "item")
        .agg(collect_list("table_no").alias("tables"))
    )
    cliques = materialized(find_cliques(members, points, settings))
    tiling_cols = {
        "component": coalesce("root", "item"),
        "load": lit(1 / settings.block_vectors),
    }
    labelled_members = (
        members.join(cliques, "item", "left")
        .withColumns(tiling_cols)
        .select(*members.columns, *tiling_cols)
    )
    tiled_points = assign_unresolved_tiles(labelled_members).join(points, "item")
    return map_tile_batches(
        tiled_points, rerank_batch, "item long, root long, n_links long"
    ).unionByName(cliques)


def _find_components(
    valid_vectors: DataFrame, quantiser: Quantiser, settings: EmbeddingSettings
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id``. Exact duplicates are searched as one weighted point."""
    deduplicated = deduplicate_by_key(
        valid_vectors, ["vec_id"], xxhash64("scope", "embedding")
    )
    encoded = materialized(_encode_vectors(deduplicated, quantiser))
    duplicate_aggs = {"item": F.min("vec_id"), "n_copies": count("*")}
    vectors = materialized(
        with_group_aggregates(
            encoded, ["scope", "digest"], duplicate_aggs, "vec_id"
        ).select("vec_id", *duplicate_aggs)
    )
    points = (
        vectors.where(col("vec_id") == col("item"))
        .join(encoded, "vec_id")
        .drop("vec_id", "digest")
    )
    matches = materialized(_rerank_candidates(points, quantiser, settings))
    roots = find_connected_components(matches.select("item", "root")).withColumnRenamed(
        "node", "item"
    )
    item_results = materialized(
        matches.groupBy("item")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "item", "left")
    )
    return vectors.join(item_results, "item", "left").select(
        "vec_id",
        (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        coalesce("root", "item").alias("component_id"),
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two ``embedding`` values are linked if they have the same ``label`` and dimension and their double-precision
    cosine similarity is at least the threshold. ``n_links`` counts direct neighbours, including exact duplicates.
    ``component_id`` is the minimum ID in the connected component, and only that vector is marked ``kept``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    element. Rows with a null ``vec_id`` are kept, with a null ``component_id``. Rows that share an ID, identical or
    not, are represented by one vector chosen by content hash, and all receive its result. Other columns are ignored.
    Empty input produces an empty result.
    """
    valid_vectors = _filter_comparable_vectors(vectors)
    quantiser = _fit_quantiser(valid_vectors, settings)
    result = vectors.select(col("vec_id").cast("long").alias("vec_id"))
    if quantiser is None:
        result = result.withColumns(
            {"n_links": lit(0).cast("long"), "component_id": col("vec_id")}
        )
    else:
        result = result.join(
            _find_components(valid_vectors, quantiser, settings), "vec_id", "left"
        )
    component_id = coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
