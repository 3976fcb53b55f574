"""Test helpers for building small synthetic corpora of random words."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMN_NAMES = (
    "text_hash item node root anchor salt key row leaf draw offset kept component_id n_words n_lines spans epoch place "
    "problems json bucket others a.b"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("other").alias(name) for name in CLASHING_COLUMN_NAMES))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
