"""K-means clusters of zone-years by their means and of zone-days by their shape."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
)

from gridlume.functions.measures import is_in_valid_range, mean_aggregates
from gridlume.models import ConvergenceError
from gridlume.models.shapes import compute_day_shapes
from gridlume.operators.current import drop_missing_keys
from gridlume.runtime import materialise

_SMALL_PARTITION = 25_000
_LARGE_PARTITION = 1_000_000
_ENOUGH_PARTITIONS = 500
_MAX_STARTS = 5
_MAX_STEPS = 500


class ClusteringResult(NamedTuple):
    """The rows with their ``cluster_no``, and what each cluster looks like."""

    labelled: DataFrame
    centres: DataFrame


def _choose_partition_count(n_points: int) -> int:
    """Small partitions while that adds parallelism; then larger ones, as every iteration starts a task for each."""
    small = min(math.ceil(n_points / _SMALL_PARTITION), _ENOUGH_PARTITIONS)
    return max(small, math.ceil(n_points / _LARGE_PARTITION))


def assign_clusters(
    points: DataFrame,
    keys: list[str],
    features: str,
    k: int,
    seed: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``cluster_no``, counted from 0 without holes: ``k`` clusters, or fewer if fewer points are distinct.

    The fit ends when no centre moves by more than ``tolerance``. Raises ``NotConverged`` if it does not, or if every
    start leaves a cluster empty.

    MLlib draws its starting centres partition by partition. The points are first laid out by their keys alone, so
    that the result depends on neither the order of the input nor the size of the cluster.
    """
    points = materialise(points)
    n_points = points.count()
    if n_points == 0:
        return points.withColumn("cluster_no", lit(0))
    laid_out = points.repartition(
        _choose_partition_count(n_points), *keys
    ).sortWithinPartitions(*keys)

    def vectors(rows: DataFrame) -> DataFrame:
        return rows.withColumn("features", array_to_vector(features))

    for start in range(_MAX_STARTS):
        k_means = KMeans(
            k=k,
            seed=seed + start,
            maxIter=_MAX_STEPS,
            tol=tolerance,
            predictionCol="cluster_no",
        )
        model = k_means.fit(vectors(laid_out))
        if model.summary.numIter >= _MAX_STEPS:
            raise ConvergenceError(f"the centres still moved after {_MAX_STEPS} steps")
        used = [
            number for number, size in enumerate(model.summary.clusterSizes) if size > 0
        ]
        if (
            len(used) == k
            or len(used) == points.select(features).distinct().limit(k).count()
        ):
            break
    else:
        raise ConvergenceError(
            f"each of {_MAX_STARTS} starts gave fewer than {k} clusters"
        )
    renumbered = (array_position(lit(used), col("cluster_no")) - 1).cast("int")
    return (
        model.transform(vectors(points))
        .withColumn("cluster_no", renumbered)
        .drop("features")
    )


def cluster_zone_years(
    readings: DataFrame, tiers: int = 4, min_rows: int = 24, seed: int = 0
) -> ClusteringResult:
    """Sort zone-years into tiers, numbered from the cleanest, by their standardised means of both measures.

    The centres are given in the measures' own units, each beside the mean and standard deviation used for scaling.
    """
    keys = ["zone_id", "year"]
    columns = ["avg_carbon_intensity", "avg_cfe"]
    zone_years = materialise(
        drop_missing_keys(readings)
        .where(is_in_valid_range("carbon") & is_in_valid_range("cfe"))
        .groupBy(*keys)
        .agg(*mean_aggregates(), count("*").alias("n_rows"))
        .where(col("n_rows") >= min_rows)
    )
    scaling = zone_years.agg(
        *(F.round(avg(name), 9).alias(f"mean_{name}") for name in columns),
        *(F.round(stddev_pop(name), 9).alias(f"std_{name}") for name in columns),
    ).first()
    scaled = [
        (
            (col(name) - scaling[f"mean_{name}"]) / scaling[f"std_{name}"]
            if scaling[f"std_{name}"]
            else lit(0.0)
        )
        for name in columns
    ]
    clustered = assign_clusters(
        zone_years.withColumn("point", array(*scaled)), keys, "point", tiers, seed
    )

    centre = [avg(name).alias(name) for name in columns]
    centres = clustered.groupBy("cluster_no").agg(*centre)
    cleanest_first = [row.cluster_no for row in centres.orderBy(*columns).head(tiers)]
    tier = array_position(lit(cleanest_first).cast("array<int>"), col("cluster_no")) - 1
    labelled = clustered.select(*keys, *columns, tier.cast("int").alias("cluster_no"))
    scales = {
        name: lit(value).cast("double") for name, value in scaling.asDict().items()
    }
    return ClusteringResult(
        labelled, labelled.groupBy("cluster_no").agg(*centre).withColumns(scales)
    )


def cluster_day_shapes(
    readings: DataFrame, kinds: int = 6, seed: int = 0
) -> ClusteringResult:
    """Label each complete zone-day with the kind of its carbon-free shape; the centres are the mean shapes."""
    clustered = assign_clusters(
        compute_day_shapes(readings),
        ["zone_id", "day"],
        "shape",
        kinds,
        seed,
        tolerance=0.1,
    )
    hours = clustered.select(
        "cluster_no", posexplode("shape").alias("hour_of_day", "deviation")
    )
    centres = hours.groupBy("cluster_no", "hour_of_day").agg(
        avg("deviation").alias("deviation")
    )
    return ClusteringResult(
        clustered.select("zone_id", "day", "avg_cfe", "cluster_no"), centres
    )
