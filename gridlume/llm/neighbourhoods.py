"""Partition the buckets of a similarity index into bounded units of work, without enumerating candidate pairs.

Similar items share many buckets, so all buckets with the same minimum item, their *anchor*, are merged into one
*neighbourhood*. An item's payload is then shuffled once per neighbourhood instead of once per bucket. A neighbourhood
is split into *blocks*, and one task compares a *tile*: one block with itself, or two blocks with each other.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from gridlume.llm.batches import find_run_starts
from gridlume.operators.skew import (
    join_salted,
    salt_bitmask_agg,
    with_group_aggregates,
    with_salt,
)
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

TILE_KEY = ["anchor", "low_block", "high_block"]

_TILE_BATCH_ROWS = 128


def build_index_entries(
    items: DataFrame, code_col: str, n_tables: int, key_bytes: int, *scope_cols: str
) -> DataFrame:
    """Assign each ``item`` a ``bucket`` per ``table_no`` by hashing a slice of binary ``code_col`` with ``scope_cols``."""
    table_no = col("table_no")
    bucket = xxhash64(
        table_no, substring(code_col, table_no * key_bytes + 1, key_bytes), *scope_cols
    )
    exploded = items.withColumn(
        "table_no", explode(sequence(lit(0), lit(n_tables - 1)))
    )
    return exploded.select("item", "table_no", bucket.alias("bucket"))


def assign_bucket_anchors(entries: DataFrame) -> DataFrame:
    """Drop single-item buckets and add each remaining bucket's minimum item to its entries as ``anchor``."""
    item_bounds = {"anchor": F.min("item"), "last_item": F.max("item")}
    colliding_entries = with_group_aggregates(
        entries,
        ["bucket"],
        item_bounds,
        "item",
        having=col("anchor") < col("last_item"),
    )
    return colliding_entries.drop("last_item")


def _required_block_count(load: Column) -> Column:
    """Round the total load up to whole blocks. Decimal sums are order-independent, so task retries get the same split."""
    return ceil(F.sum(load.cast("decimal(8,7)"))).cast("long")


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("item"), n_blocks)


def assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` out of its neighbourhood's ``n_blocks``, replicating the anchor to every block.

    ``load`` is the fraction of a block's capacity that a member uses.
    """
    n_blocks = col("n_blocks")
    with_counts = with_group_aggregates(
        members, ["anchor"], {"n_blocks": _required_block_count(col("load"))}, "item"
    )
    all_blocks = sequence(lit(0), n_blocks - 1)
    hashed_block = array(_hash_to_block(n_blocks))
    return with_counts.withColumn(
        "block",
        explode(when(col("item") == col("anchor"), all_blocks).otherwise(hashed_block)),
    )


def assign_tiles(members: DataFrame, settled: Column) -> DataFrame:
    """Replicate members into tiles so that each pair in a neighbourhood is compared exactly once.

    Pairs in which both members are ``settled`` are skipped. Two members are compared if they share a single-block
    tile, or have different ``is_low`` values in a two-block tile.
    """
    load = col("load")
    block = col("block")
    n_open = col("n_open")
    n_settled = col("n_settled")
    block_counts = {
        "n_open": _required_block_count(when(settled, 0).otherwise(load)),
        "n_settled": _required_block_count(when(settled, load).otherwise(0)),
    }
    with_counts = with_group_aggregates(
        members, ["anchor"], block_counts, "item", having=n_open > 0
    )
    hashed_block = when(settled, n_open + _hash_to_block(n_settled)).otherwise(
        _hash_to_block(n_open)
    )
    n_partners = when(settled, n_open).otherwise(n_open + n_settled)
    paired = with_counts.withColumn("block", hashed_block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return paired.select(
        *members.columns,
        least(block, "partner").alias("low_block"),
        greatest(block, "partner").alias("high_block"),
        (block <= col("partner")).alias("is_low"),
    )


def assign_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Apply ``assign_tiles``, skipping pairs within each neighbourhood's largest known ``component``."""
    salted = with_salt(members, "item")
    largest_components = (
        salted.groupBy("anchor", "component")
        .agg(count("*").alias("size"), salt_bitmask_agg())
        .groupBy("anchor")
        .agg(
            F.max(struct("size", "component")).alias("largest"),
            bit_or("salts").alias("salts"),
        )
        .where(col("largest.size") > 1)
        .withColumn("largest", col("largest.component"))
    )
    return assign_tiles(
        join_salted(salted, largest_components, ["anchor"], "left"),
        col("component").eqNullSafe(col("largest")),
    )


def tile_numbers(table: pa.Table) -> np.ndarray:
    """Return each row's zero-based tile index. Rows must be sorted by tile."""
    keys = np.column_stack([table[name].to_numpy() for name in TILE_KEY])
    return np.cumsum(np.diff(keys, axis=0, prepend=keys[:1]).any(axis=1))


def batch_tiles(
    batches: Iterable[pa.RecordBatch], n_rows: int = _TILE_BATCH_ROWS
) -> Iterator[pa.Table]:
    """Regroup tile-sorted rows into batches of whole tiles, flushing each once it has at least ``n_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        start = 0
        for end in find_run_starts(tile_numbers(table)).tolist():
            if end - start >= n_rows:
                yield table.slice(start, end - start)
                start = end
        pending = table.slice(start).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def map_tile_batches(
    tile_members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to batches of whole tiles. Most tiles have two or three rows, too few to justify a call each."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_batch in batch_tiles(batches):
            yield from compare(tile_batch).to_batches()

    return (
        tile_members.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(compare_partition, schema)
    )


def union_components(labels: np.ndarray, rows: np.ndarray) -> None:
    """Merge the components containing ``rows`` under their smallest label, updating ``labels`` in place."""
    labels_to_merge = labels[rows]
    if labels_to_merge.min() != labels_to_merge.max():
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
