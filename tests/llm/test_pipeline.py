"""Corpus pipeline tests. All documents, including low-quality and duplicate ones, are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from gridlume.runtime import materialized
from gridlume.sources.tables import scan_table
from tests.llm.corpora import random_sentence, with_clashing_columns
from tests.rows import to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: "\n".join(random_sentence(rng, 400) for _ in range(1 + doc_id % 4))
        for doc_id in range(100)
    }
    texts[99] = random_sentence(rng, 20_000)
    clean_ids = set(texts)
    texts |= {100: None, 101: "", 102: "spam " * 50}
    texts |= {
        doc_id: random_sentence(rng, 60).replace(" ", "### ")
        for doc_id in (103, 104, 105)
    }
    texts |= {200: texts[3], 300: texts[4].replace(".", " indeed.")}
    langs = ["en", "fr", None]
    sources = ["src0", "src0", "src5", None]
    rows = [
        (doc_id, text, langs[doc_id % 3], sources[doc_id % 4], None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, random_sentence(rng, 40), "en", "src1", 1)]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(103, 0), *((doc_id, 1) for doc_id in range(50))]
    )

    docs_df, stage_outputs = scan_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialized(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df)
    filtered, substring_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs[:4]
    )
    assert set(filtered) == clean_ids | {None, 200, 300}
    assert set(substring_deduped) == clean_ids | {None, 300}
    assert set(near_deduped) == clean_ids | {None}
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    assert all(
        df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_outputs[:4]
    )
    assert all(
        texts[doc_id] == text
        for doc_id, text in to_sorted_tuples(
            stage_outputs[2].dropna(subset="doc_id"), "doc_id", "text"
        )
    )
    assert Counter(row.doc_id for row in docs_df.where("piece = 0").collect()) == mixed


def test_cli_writes_sequences_and_refuses_to_overwrite(spark, tmp_path):
    rng = random.Random(0)
    destination = str(tmp_path / "sequences")
    rows = [
        (doc_id, random_sentence(rng, 400), "en", "src0", None) for doc_id in range(20)
    ]
    argv = [
        "--source",
        write_corpus(spark, tmp_path, rows, []),
        "--destination",
        destination,
    ]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    sequences = spark.read.parquet(destination).collect()
    assert len({doc_id for sequence in sequences for doc_id in sequence.doc_ids}) in (
        16,
        17,
    )
    assert all(0 < len(sequence.token_ids) <= 4 * 4096 for sequence in sequences)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
