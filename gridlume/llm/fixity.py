"""Fixity audit of replicated web archives using Merkle trees.

Each file has one tree per replica, with records as leaves. A level 1 node hashes, in order, the records that start in
one offset range, and each higher node hashes a fixed number of adjacent ranges. Nodes are keyed by byte offset rather
than record index, so a missing or corrupt record changes only its ancestors. The audit compares roots and descends
only into mismatched branches, so shuffle volume below the roots is proportional to the amount of damage.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from gridlume.llm.warc import read_warc
from gridlume.runtime import materialized

_MAX_FILE_BYTES = 2**31


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for all files in a set of replicas, stored as one DataFrame per level.

    Each level has ``replica``, ``file``, ``offset`` and ``digest`` columns. Level 0 holds the records and the last
    level holds the roots. A node at level ``n`` covers ``spans[n]`` bytes starting at its offset.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]
    spans: tuple[int, ...]


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fan_out: int = 32,
) -> MerkleTrees:
    """Build one Merkle tree per file and replica from a single full scan of each replica directory."""
    if not replicas or range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a tree needs a replica, a positive range_bytes and a fan_out of at least 2"
        )
    scans = (
        read_warc(spark, path, payloads=False).withColumn("replica", lit(name))
        for name, path in replicas.items()
    )
    records = (
        reduce(DataFrame.unionByName, scans)
        .withColumnRenamed("sha256", "digest")
        .drop("payload", "record_type")
    )
    levels, spans = [materialized(records)], [1]
    while spans[-1] < _MAX_FILE_BYTES:
        spans.append(range_bytes if len(spans) == 1 else spans[-1] * fan_out)
        child_entry = concat_ws(":", "offset", F.hex("digest"))
        children = sort_array(
            collect_list(struct("offset", child_entry.alias("line")))
        )["line"]
        parents = (
            levels[-1]
            .groupBy("replica", "file", _start_of_range(spans[-1]).alias("start"))
            .agg(
                unhex(
                    sha2(concat_ws("\n", lit(f"level {len(levels)}"), children), 256)
                ).alias("digest"),
                bool_and("intact").alias("intact"),
            )
        )
        levels.append(materialized(parents.withColumnRenamed("start", "offset")))
    return MerkleTrees(tuple(replicas), tuple(levels), tuple(spans))


def _start_of_range(span: int) -> Column:
    return col("offset") - col("offset") % span


def _find_suspect_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return locations where a node is missing from a replica, differs across replicas or is corrupt in all of them."""
    is_healthy = (
        (count("*") == n_replicas)
        & (F.min("digest") == F.max("digest"))
        & bool_and("intact")
    )
    suspects = (
        nodes.groupBy("file", "offset")
        .agg(is_healthy.alias("agreed"))
        .where(~col("agreed"))
    )
    return suspects.select("file", col("offset").alias("start"))


def find_suspect_records(trees: MerkleTrees) -> DataFrame:
    """Return the records reached by descending from the roots through mismatched or corrupt nodes only."""
    nodes = trees.levels[-1]
    for children, span in zip(trees.levels[-2::-1], trees.spans[:0:-1]):
        suspects = materialized(_find_suspect_nodes(nodes, len(trees.replicas)))
        nodes = children.withColumn("start", _start_of_range(span)).join(
            suspects, ["file", "start"], "left_semi"
        )
    return nodes.drop("start")


def audit_replicas(trees: MerkleTrees) -> DataFrame:
    """Return ``replica``, ``file``, ``offset``, ``problem`` and repair details for each damaged record of a replica.

    At each offset, the consensus version is the intact version held by a strict plurality of replicas. ``length`` and
    ``url`` describe that version, and ``repair_from`` names a replica that holds it. ``problem`` is one of:

    - ``corrupt``: the record fails its own checksums. Without a consensus, ``length`` is that of the corrupt region.
    - ``missing``: no record starts at the offset, e.g. because of truncation, a missing file or shifted bytes.
    - ``altered``: the record is intact, but more replicas hold a different version.
    - ``disputed``: intact versions are tied, so there is no consensus.

    Healthy or empty replicas produce no rows. A single replica is checked only against its own checksums. Records are
    keyed by file and offset alone, so duplicate, empty and very long pages are audited like any other.
    """
    record_key = ["file", "offset"]
    is_intact = col("intact")
    votes = count_if("intact").over(Window.partitionBy(*record_key, "digest"))
    version = struct("votes", "digest", "replica", "length", "url")
    record_versions = (
        find_suspect_records(trees)
        .repartition(*record_key)
        .withColumn("votes", votes)
        .groupBy(*record_key)
        .agg(
            F.max(version).alias("best"),
            collect_list(version.withField("intact", is_intact)).alias("versions"),
        )
    )
    top_version = col("best")
    replica = col("replica")
    replica_version = col("own")
    is_tied = exists(
        "versions",
        lambda other: (other["votes"] == top_version["votes"])
        & (other["digest"] != top_version["digest"]),
    )
    consensus = when((top_version["votes"] > 0) & ~is_tied, top_version)
    problem = (
        when(replica_version.isNull(), when(top_version["votes"] > 0, "missing"))
        .when(~replica_version["intact"], "corrupt")
        .when(replica_version["votes"] < top_version["votes"], "altered")
        .when(is_tied, "disputed")
    )
    return (
        record_versions.withColumn("replica", explode(lit(list(trees.replicas))))
        .withColumn(
            "own",
            get(
                F.filter("versions", lambda candidate: candidate["replica"] == replica),
                0,
            ),
        )
        .select(
            replica,
            *record_key,
            problem.alias("problem"),
            coalesce(consensus["length"], replica_version["length"]).alias("length"),
            coalesce(consensus["url"], replica_version["url"]).alias("url"),
            consensus["replica"].alias("repair_from"),
        )
        .where(col("problem").isNotNull())
    )
