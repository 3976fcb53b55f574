"""Queries that run the operators with production parameters on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, crc32, length, lit, sha2, size

from gridlume.llm.embeddings import find_near_duplicate_vectors
from gridlume.llm.line_chunks import remove_repeated_chunks
from gridlume.llm.main_text import extract_main_text, fit_block_classifier
from gridlume.llm.minhash import MinHashSettings, find_near_duplicate_documents
from gridlume.llm.mixing import MixtureRecipe, build_mixture
from gridlume.llm.packing import pack_pieces, split_token_pieces
from gridlume.llm.quality import evaluate_quality
from gridlume.llm.substrings import remove_repeated_substrings
from gridlume.sources.tables import scan_table

# The standard mixture downweights the bulk crawl, upweights curated sources, and gives English half of each domain.
STANDARD_RECIPE = MixtureRecipe(
    domains={"src0": "crawl", "src1": "curated", "src2": "curated", "src3": "curated"},
    default_domain="general",
    weights={
        ("crawl",): 0.2,
        ("curated",): 0.2,
        ("general",): 0.6,
        ("crawl", "en"): 3,
        ("curated", "en"): 3,
        ("general", "en"): 3,
    },
    corpus_share=0.8,
    max_epochs=2,
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate multi-line chunks removed, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(scan_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    settings = MinHashSettings(shingle_words=3, threshold=0.85)
    return find_near_duplicate_documents(
        scan_table(spark, data_dir, "documents"), settings
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, using a cosine threshold of 0.98."""
    return find_near_duplicate_vectors(scan_table(spark, data_dir, "embeddings"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = scan_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard mixture, with one row for each epoch in which a document is sampled."""
    return build_mixture(scan_table(spark, data_dir, "documents"), STANDARD_RECIPE)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return counts and a hash of each remaining text."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(scan_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a 4096-token sequence."""
    pieces = split_token_pieces(scan_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    ).pieces


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, filter decision and anomaly score."""
    evaluated = evaluate_quality(
        scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )
