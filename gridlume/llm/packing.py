"""Pack tokenised documents into training sequences, and report a lower bound to measure the optimality gap.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit decreasing. A partition
whose sequence count equals its lower bound is optimal and final. The others are paired; each pair repacks the pieces of
its partially filled sequences together and splits the result, if that saves a sequence. Packing uses only the lengths,
so the tokens themselves are shuffled at most once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lag,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gridlume.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from gridlume.llm.corpus import pack_other_columns, unpack_columns
from gridlume.llm.tokens import TOKEN_BYTES, token_ids
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_PLACEMENT_SCHEMA = "piece_key long, length long, partition long, bin long, offset long, n_bins long, lower_bound long"
_PAIRING_GROUP_SIZE = 4096


@dataclass(frozen=True)
class PackingSettings:
    """Sequence ``capacity`` in tokens, target number of pieces per partition, and maximum repacking rounds."""

    capacity: int = 4096
    partition_pieces: int = 16_384
    n_exchanges: int = 2
    seed: int = 0


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, and ``certificates`` with each ``partition``'s ``n_sequences`` and ``lower_bound``."""

    pieces: DataFrame
    certificates: DataFrame


def split_token_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of ``capacity`` tokens if it is longer.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``token_ids`` as little-endian 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Every row is processed, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    tokenize = token_ids(docs.sparkSession, tokenizer_file)
    ids = concat(tokenize(col("text")), lit(end_id.to_bytes(TOKEN_BYTES, "little")))
    piece_bytes = capacity * TOKEN_BYTES
    starts = sequence(lit(1), length("ids"), lit(piece_bytes))
    exploded_pieces = posexplode(
        transform(starts, lambda start: substring("ids", start, piece_bytes))
    )
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", exploded_pieces.alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (length("token_ids") / TOKEN_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )


def _build_placements(
    pieces: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build the placement table for one partition, renumbering its bins consecutively."""
    lengths = pieces["length"].to_numpy()
    bins = np.unique(bins, return_inverse=True)[1]
    order = np.argsort(bins, kind="stable")
    lengths, bins = lengths[order], bins[order]
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "piece_key": pieces["piece_key"].to_numpy()[order],
            "length": lengths,
            "partition": np.full(len(bins), partition),
            "bin": bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
            "n_bins": np.full(len(bins), bins.max(initial=-1) + 1),
            "lower_bound": np.full(len(bins), bin_count_lower_bound(lengths, capacity)),
        }
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    sorted_pieces = pieces.sort_by("piece_key")
    bins = best_fit_decreasing(sorted_pieces["length"].to_numpy(), capacity)
    return _build_placements(
        sorted_pieces, sorted_pieces["partition"][0].as_py(), bins, capacity
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack the partially filled bins of two partitions together. The first gets the fuller half of the new bins."""
    pieces = pair.drop_columns("pair").sort_by("piece_key")
    lengths = pieces["length"].to_numpy()
    partitions = pieces["partition"].to_numpy()
    is_second = partitions != partitions.min()
    bins = 2 * pieces["bin"].to_numpy() + is_second
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins = best_fit_decreasing(lengths[in_partial_bin], capacity)
    bin_loads = np.bincount(new_bins, lengths[in_partial_bin])
    if len(bin_loads) >= len(np.unique(bins[in_partial_bin])):
        return pieces
    ranks = np.argsort(np.argsort(-bin_loads, kind="stable"))
    is_second[in_partial_bin] = 2 * ranks[new_bins] >= len(bin_loads)
    bins[in_partial_bin] = bins.max() + 1 + new_bins
    splits = (partitions.min(), ~is_second), (partitions.max(), is_second)
    return pa.concat_tables(
        _build_placements(pieces.filter(mask), part, bins[mask], capacity)
        for part, mask in splits
    )


def _pair_partitions(
    placements: DataFrame, round_idx: int, n_partitions: int, seed: int
) -> DataFrame:
    """Randomly pair the partitions that exceed their lower bound, using a different hash in each round.

    Returns each ``partition`` and its ``pair`` id. Unpaired partitions are omitted.
    """
    random_key = xxhash64(lit(seed), lit(round_idx), "partition")
    bucket = pmod(random_key, lit(math.ceil(n_partitions / _PAIRING_GROUP_SIZE)))
    candidates = (
        placements.where(col("n_bins") > col("lower_bound"))
        .select("partition")
        .distinct()
    )
    window = Window.partitionBy(bucket).orderBy(random_key)
    partner = when(row_number().over(window) % 2 == 1, lead("partition").over(window))
    paired = candidates.withColumn(
        "partner", partner.otherwise(lag("partition").over(window))
    ).dropna()
    return paired.select("partition", least("partition", "partner").alias("pair"))


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> PackingResult:
    """Bin-pack ``pieces`` by ``length``, assigning each row a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces in a sequence are contiguous from offset 0. Every row is placed once, including duplicates, and ties are
    broken by input order. Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    Both are null if the length is null or not between 1 and the capacity. Empty input returns empty results.
    """
    capacity = settings.capacity
    # Materialize the rows so that a task retry cannot assign them different keys.
    keyed_pieces = materialized(
        pieces.select(
            monotonically_increasing_id().alias("piece_key"),
            pack_other_columns(pieces).alias("row"),
        )
    )
    n_partitions = max(1, math.ceil(keyed_pieces.count() / settings.partition_pieces))
    lengths = keyed_pieces.select(
        "piece_key", col("row.length").cast("long").alias("length")
    )
    partitioned = lengths.where(col("length").between(1, capacity)).withColumn(
        "partition", pmod(xxhash64(lit(settings.seed), "piece_key"), lit(n_partitions))
    )
    partitions = partitioned.groupBy("partition")
    placements = materialized(
        partitions.applyInArrow(
            lambda rows: _pack_partition(rows, capacity), _PLACEMENT_SCHEMA
        )
    )

    for round_idx in range(settings.n_exchanges):
        pairs = materialized(
            _pair_partitions(placements, round_idx, n_partitions, settings.seed)
        )
        if pairs.isEmpty():
            break
        pair_groups = (
            placements.join(pairs, "partition")
            .select(*placements.columns, "pair")
            .groupBy("pair")
        )
        repacked = pair_groups.applyInArrow(
            lambda rows: _repack_partition_pair(rows, capacity), _PLACEMENT_SCHEMA
        )
        placements = materialized(
            repacked.unionByName(placements.join(pairs, "partition", "left_anti"))
        )

    placement_cols = {
        "sequence_id": col("bin") * n_partitions + col("partition"),
        "offset": col("offset"),
    }
    return PackingResult(
        keyed_pieces.join(placements, "piece_key", "left").select(
            unpack_columns(pieces, "row", placement_cols)
        ),
        placements.select(
            "partition", col("n_bins").alias("n_sequences"), "lower_bound"
        ).distinct(),
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
