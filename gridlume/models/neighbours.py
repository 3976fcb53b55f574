"""Exact k-nearest-neighbour search over zones' daily carbon-free profiles, without an all-pairs comparison.

A k-d tree built from a bounded sample partitions the profiles into cells with roughly equal counts. Each query first
searches its home cell, which gives an upper bound on the distance to its true neighbours, and then searches only the
cells within that radius. The sample affects how balanced the cells are, never the result.
"""

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    hour,
    inline,
    lit,
    pandas_udf,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from gridlume.functions.clock import HOURS_PER_DAY
from gridlume.functions.measures import is_in_valid_range
from gridlume.operators.current import drop_missing_keys
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_SAMPLES_PER_CELL = 8
# At most 2 ** 15 cells: a sample of 50 MB and a broadcast tree of half a megabyte.
_MAX_DEPTH = 15
_HOME_CELLS_PER_QUERY_GROUP = 32
_ROUNDING_TOLERANCE = 1e-9


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each zone's ``profile`` of mean valid carbon-free share by hour of day, for zones with all 24 hours."""
    by_zone_hour = (
        drop_missing_keys(readings)
        .where(is_in_valid_range("cfe"))
        .groupBy("zone_id", hour("ts").alias("hour_of_day"))
    )
    cfe_by_hour = sort_array(collect_list(struct("hour_of_day", "cfe")))["cfe"]
    profiles = (
        by_zone_hour.agg(avg("cfe").alias("cfe"))
        .groupBy("zone_id")
        .agg(cfe_by_hour.alias("profile"))
    )
    return profiles.where(size("profile") == HOURS_PER_DAY)


def _build_kd_tree(
    sample: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a k-d tree, returning the sample's principal axes and the axis and threshold of each median split.

    Node n has children 2n and 2n + 1.
    """
    axes = np.zeros(2**depth, int)
    thresholds = np.zeros(2**depth)
    if len(sample) < 2:
        return np.eye(HOURS_PER_DAY), axes, thresholds
    rotation = np.linalg.eigh(np.cov(sample.T))[1]
    points_by_node = {1: sample @ rotation}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        if len(points):
            axes[node] = points.var(axis=0).argmax()
            thresholds[node] = np.median(points[:, axes[node]])
        is_above = points[:, axes[node]] > thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return rotation, axes, thresholds


def _find_cells_within_radius(
    tree: tuple, profiles: np.ndarray, radius: np.ndarray
) -> list[np.ndarray]:
    """Return each profile's home cell, followed by all other cells within its radius."""
    rotation, axes, thresholds = tree
    points = profiles @ rotation
    row = np.arange(len(points))
    node = np.ones(len(points), int)
    axis_distances = np.zeros_like(points)
    for _ in range(len(axes).bit_length() - 1):
        offset = points[row, axes[node]] - thresholds[node]
        near_child = 2 * node + (offset > 0)
        far_axis_distances = axis_distances.copy()
        far_axis_distances[np.arange(len(row)), axes[node]] = np.abs(offset)
        far_in_radius = np.linalg.norm(far_axis_distances, axis=1) <= radius[row]
        row = np.concatenate([row, row[far_in_radius]])
        node = np.concatenate([near_child, (near_child ^ 1)[far_in_radius]])
        axis_distances = np.concatenate(
            [axis_distances, far_axis_distances[far_in_radius]]
        )
    order = np.argsort(row, kind="stable")
    return np.split(node[order], np.flatnonzero(np.diff(row[order])) + 1)


def _broadcast_tree(candidates: DataFrame, cell_size: int) -> Broadcast:
    n_candidates = candidates.count()
    depth = min((max(n_candidates - 1, 0) // cell_size).bit_length(), _MAX_DEPTH)
    sample = []
    if depth > 0:
        sample_size = _SAMPLES_PER_CELL * 2**depth
        sampled_profiles = (
            candidates.select("profile")
            .sample(min(sample_size / n_candidates, 1.0), seed=0)
            .limit(sample_size)
        )
        sample = [row.profile for row in sampled_profiles.collect()]
    return candidates.sparkSession.sparkContext.broadcast(
        _build_kd_tree(np.array(sample), depth)
    )


def _candidate_cells(tree: Broadcast, radius: Column) -> Column:
    """Return the cells within ``radius`` of a row's ``profile``, starting with its home cell."""

    @pandas_udf("array<long>")
    def find_cells(profiles: pd.Series, radii: pd.Series) -> pd.Series:
        return pd.Series(
            _find_cells_within_radius(
                tree.value, np.stack(profiles), radii.to_numpy() + _ROUNDING_TOLERANCE
            )
        )

    return find_cells("profile", radius)


def _find_nearest_in_cell(
    queries: DataFrame, candidates: DataFrame, n_neighbours: int
) -> DataFrame:
    """Find each query's ``nearest`` candidates within its ``radius`` in the given cell, sorted by distance.

    Each cogroup holds one cell's candidates and one query group (``party``), which spans a bounded number of home
    cells. This limits skew by spreading the search of a hot cell across many tasks.
    """

    def search_cell(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        candidate_pdf = candidate_pdf.sort_values("zone_id")
        zone_ids = candidate_pdf["zone_id"].to_numpy()
        points = np.array(list(candidate_pdf["profile"])).reshape(-1, HOURS_PER_DAY)

        def find_nearest(profile: np.ndarray, radius: float) -> list[dict]:
            distances = np.linalg.norm(points - profile, axis=1)
            in_radius = np.flatnonzero(distances <= radius + _ROUNDING_TOLERANCE)
            order = in_radius[distances[in_radius].argsort(kind="stable")]
            return [
                {"distance": distances[index], "neighbour_id": zone_ids[index]}
                for index in order[:n_neighbours]
            ]

        nearest = pd.Series(
            map(find_nearest, query_pdf["profile"], query_pdf["radius"]),
            query_pdf.index,
            dtype=object,
        )
        return query_pdf.drop(columns="radius").assign(nearest=nearest)[
            nearest.map(len) > 0
        ]

    queries = queries.select("cell", "party", "profile_id", "profile", "radius")
    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides derive from the same DataFrame.
    grouped_candidates = candidates.toDF(*candidates.columns).groupBy("cell", "party")
    nearest_schema = StructType.fromDDL(
        "nearest array<struct<distance double, neighbour_id string>>"
    )
    schema = StructType([*queries.drop("radius").schema, *nearest_schema])
    return (
        queries.groupBy("cell", "party")
        .cogroup(grouped_candidates)
        .applyInPandas(search_cell, schema)
    )


def find_nearest_zones(
    profiles: DataFrame, k: int = 5, cell_size: int = 512
) -> DataFrame:
    """Find each zone's ``k`` nearest other zones by Euclidean distance, breaking ties by ``neighbour_id``.

    Zones with identical profiles share a single query. Since ties are broken by ID, only the ``k + 1`` with the
    lowest IDs need to be candidates. The extra one allows for a zone matching itself.
    """
    # Spark is slow at sorting by arrays of doubles, so use a hash of the profile as the window and join key.
    profiles = materialized(
        profiles.withColumn(
            "profile_id", unhex(sha2(col("profile").cast("string"), 256))
        )
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("profile_id").orderBy("zone_id")
    )
    candidates = profiles.withColumn("twin_no", duplicate_rank).where(
        col("twin_no") <= k + 1
    )
    tree = _broadcast_tree(candidates, cell_size)
    indexed_candidates = materialized(
        candidates.withColumn("cell", _candidate_cells(tree, lit(-1.0))[0])
    )

    home_candidates = indexed_candidates.withColumn(
        "party", floor(col("cell") / _HOME_CELLS_PER_QUERY_GROUP)
    )
    home_queries = home_candidates.where(col("twin_no") == 1).withColumn(
        "radius", lit(np.inf)
    )
    home_matches = materialized(
        _find_nearest_in_cell(home_queries, home_candidates, k + 1)
    )

    radius = coalesce(get("nearest", k)["distance"], lit(np.inf))
    bounded_queries = home_matches.select(
        col("cell").alias("home"),
        "party",
        "profile_id",
        "profile",
        radius.alias("radius"),
    )
    cell_queries = bounded_queries.withColumn(
        "cell", explode(_candidate_cells(tree, col("radius")))
    )
    cross_cell_queries = materialized(cell_queries.where(col("cell") != col("home")))
    cross_cell_matches = _find_nearest_in_cell(
        cross_cell_queries,
        indexed_candidates.join(
            cross_cell_queries.select("cell", "party").distinct(), "cell"
        ),
        k + 1,
    )

    matches = home_matches.unionByName(cross_cell_matches).select(
        "profile_id", inline("nearest")
    )
    rank = row_number().over(
        Window.partitionBy("profile_id").orderBy("distance", "neighbour_id")
    )
    top_matches = materialized(
        matches.withColumn("rank", rank).where(col("rank") <= k + 1)
    )
    neighbours = profiles.join(top_matches, "profile_id").where(
        col("neighbour_id") != col("zone_id")
    )
    position = (
        row_number()
        .over(Window.partitionBy("zone_id").orderBy("rank"))
        .alias("position")
    )
    return neighbours.select("zone_id", position, "neighbour_id", "distance").where(
        col("position") <= k
    )
