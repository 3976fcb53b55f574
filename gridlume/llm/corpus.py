"""Shared helpers for keying, deduplicating, sampling and rewriting corpus rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64

# Composite key: the text hash distinguishes documents that share an ID.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SAMPLE_HASH_RANGE = 2**48


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``text`` for each row."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Return one row per key, partitioned by ``keys``. Each task deduplicates locally before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(
        col(keys[0]) if order_by is None else order_by
    )
    return (
        df.withColumn("repeat_no", row_number().over(window))
        .where(col("repeat_no") == 1)
        .drop("repeat_no")
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``select_keyed_texts``, excluding rows with a null ``doc_id``."""
    return deduplicate_by_key(
        select_keyed_texts(docs).where(col("doc_id").isNotNull()), DOCUMENT_KEY
    )


def seeded_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``keys``, independently of input order and partitioning.

    The scan prefilters to about twice ``size`` rows, which bounds the cost of the final sort.
    """
    sample_hash = pmod(xxhash64(lit(seed), *keys), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    return (
        df.where(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash)
        .limit(size)
    )


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct to avoid name collisions with operator columns."""
    return struct(
        *(
            col(_quote_identifier(name))
            for name in df.columns
            if name not in excluded_cols
        )
    )


def unpack_columns(
    df: DataFrame, struct_col: str, results: Mapping[str, Column]
) -> list[Column]:
    """Unpack the columns of ``df`` from ``struct_col``; ``results`` replace same-named columns or are appended."""
    columns = {name.lower(): col(struct_col)[name].alias(name) for name in df.columns}
    return list(
        (
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
