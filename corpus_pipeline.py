"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. Each result is materialized as Parquet in the session's shared
directory, so losing an executor never recomputes an earlier stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gridlume.llm.line_chunks import remove_repeated_chunks
from gridlume.llm.minhash import drop_near_duplicates
from gridlume.llm.mixing import build_mixture
from gridlume.llm.packing import pack_pieces, build_sequences, split_token_pieces
from gridlume.llm.quality import drop_low_quality
from gridlume.llm.queries import STANDARD_RECIPE
from gridlume.runtime import materialized, temporary_work
from gridlume.sources.filesystem import exists
from gridlume.sources.tables import scan_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (e.g. null or empty text) or are anomalous based on ``labels``.

    Nulls in other columns have no effect, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs.select(DOCUMENT_COLUMNS), scan_table(spark, sf_dir, "labels")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen multi-line chunks, and drop documents that become blank as a result.

    Rows with an initially null or empty text, or a null id, pass through unchanged. Duplicate rows are preserved.
    """
    cleaned_df = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text").cast("long")).otherwise(col("n_chars"))
    return (
        cleaned_df.where(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are never clustered or dropped. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard data mixture. A document sampled in two epochs appears twice.

    Texts with no tokens are dropped, duplicate rows count once, and a null language or source forms its own group.
    """
    return build_mixture(docs.select(DOCUMENT_COLUMNS), STANDARD_RECIPE).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and sequence positions. Null text is treated as empty."""
    return pack_pieces(split_token_pieces(docs)).pieces


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mixture", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns are ignored, and empty input yields empty output."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write one row per training sequence, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="the data folder with the tables documents and labels",
    )
    parser.add_argument(
        "--destination",
        required=True,
        help="a new folder for the sequences, as Parquet",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    if exists(spark, args.destination):
        parser.error(f"{args.destination} already exists")
    with temporary_work(spark):
        build_sequences(run(spark, args.source)).write.parquet(args.destination)


if __name__ == "__main__":
    main()
