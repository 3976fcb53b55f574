"""WARC read/write and fixity tests. All pages and archive corruption are synthetic."""

import gzip
import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from gridlume.llm.fixity import audit_replicas, build_merkle_trees, find_suspect_records
from gridlume.llm.warc import read_warc, write_warc
from tests.llm.corpora import sorted_rows, random_sentence, with_clashing_columns
from tests.rows import to_sorted_tuples

CAPTURE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
PAGES_SCHEMA = "url string, html string"
FIRST_FILE = "pages-00000-0000.warc.gz"
SECOND_FILE = "pages-00000-0001.warc.gz"
GZIP_MTIME_OFFSET = 4


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list[tuple]]:
    """Write a multi-file archive and return its directory and each record's (file, offset, length, url)."""
    rng = random.Random(0)
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = spark.createDataFrame(
        [(f"https://example.org/{n}", random_sentence(rng, 50)) for n in range(400)],
        PAGES_SCHEMA,
    )
    write_warc(pages_df.coalesce(1), str(archive_dir), CAPTURE_TIME, file_bytes=100_000)
    return archive_dir, to_sorted_tuples(
        read_warc(spark, str(archive_dir)), "file", "offset", "length", "url"
    )


def create_archive_replicas(
    archive: tuple[Path, list], parent_dir: Path, replica_names: str
) -> dict[str, str]:
    return {
        name: str(shutil.copytree(archive[0], parent_dir / name))
        for name in replica_names
    }


def corrupt_byte(replica_dir: str, offset: int) -> None:
    path = Path(replica_dir, FIRST_FILE)
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


def test_edge_case_pages_round_trip(spark, tmp_path):
    fake_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = random_sentence(random.Random(0), 300_000)
    valid_rows = [
        ("u:é", "😀"),
        ("u:é", "😀"),
        ("u:1", ""),
        ("u:2", fake_header),
        ("u:3", long_text),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(
            [*valid_rows, (None, None), ("u:a b\r\nX: y", "x")], PAGES_SCHEMA
        )
    )
    files_df = write_warc(pages_df, str(tmp_path), CAPTURE_TIME)
    records_df = read_warc(spark, str(tmp_path))
    expected = [
        (url, text.encode(), True)
        for url, text in [
            *valid_rows,
            ("about:blank", ""),
            ("u:a%20b%0D%0AX:%20y", "x"),
        ]
    ]
    responses_df = records_df.where("record_type = 'response'").select(
        "url", "payload", "intact"
    )
    assert sorted_rows(responses_df) == sorted_rows(expected)
    assert to_sorted_tuples(files_df, "file", "n_bytes") == to_sorted_tuples(
        records_df.groupBy("file").sum("length")
    )
    assert gzip.decompress(next(tmp_path.iterdir()).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path), CAPTURE_TIME)


def test_task_retry_after_partial_write_does_not_duplicate_pages(spark, tmp_path):
    def duplicate_and_fail_first_attempt(batches):
        buffered_batches = list(batches)
        yield from buffered_batches
        if TaskContext.get().attemptNumber() == 0:
            yield from buffered_batches * 50
            raise ConnectionError("this failure is staged by the test")

    pages_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "string(id) AS url", "repeat('page', 5000) AS html"
    )
    write_warc(
        pages_df.mapInArrow(duplicate_and_fail_first_attempt, pages_df.schema),
        str(tmp_path),
        CAPTURE_TIME,
        file_bytes=2000,
    )
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path)).dropna(subset="url"), "url"
    ) == to_sorted_tuples(pages_df, "url")


def test_audit_locates_bit_flip_by_traversing_only_affected_branch(
    spark, archive, tmp_path
):
    replicas, (file, offset, length, url) = (
        create_archive_replicas(archive, tmp_path, "ab"),
        archive[1][50],
    )
    corrupt_byte(replicas["b"], offset + length // 2)
    trees = build_merkle_trees(spark, replicas, range_bytes=2048)
    assert to_sorted_tuples(audit_replicas(trees)) == [
        ("b", file, offset, "corrupt", length, url, "a")
    ]
    assert find_suspect_records(trees).count() <= 12


def test_majority_vote_detects_altered_truncated_and_missing_records(
    spark, archive, tmp_path
):
    replicas = create_archive_replicas(archive, tmp_path, "abc")
    records = archive[1]
    first_offsets, second_offsets = (
        [offset for file, offset, *_ in records if file == name]
        for name in (FIRST_FILE, SECOND_FILE)
    )
    corrupt_byte(replicas["a"], first_offsets[7] + GZIP_MTIME_OFFSET)
    truncated_path = Path(replicas["b"], FIRST_FILE)
    truncated_path.write_bytes(truncated_path.read_bytes()[: first_offsets[-2] + 20])
    Path(replicas["c"], SECOND_FILE).unlink()
    assert to_sorted_tuples(
        audit_replicas(build_merkle_trees(spark, replicas)),
        "replica",
        "file",
        "offset",
        "problem",
    ) == [
        ("a", FIRST_FILE, first_offsets[7], "altered"),
        ("b", FIRST_FILE, first_offsets[-2], "corrupt"),
        ("b", FIRST_FILE, first_offsets[-1], "missing"),
        *(("c", SECOND_FILE, offset, "missing") for offset in second_offsets),
    ]


def test_no_repair_source_when_vote_is_tied_or_all_replicas_are_corrupt(
    spark, archive, tmp_path
):
    replicas = create_archive_replicas(archive, tmp_path, "ab")
    tied_offset = archive[1][3][1]
    corrupt_offset = archive[1][150][1]
    corrupt_byte(replicas["a"], tied_offset + GZIP_MTIME_OFFSET)
    for replica_dir in replicas.values():
        corrupt_byte(replica_dir, corrupt_offset + 100)
    assert to_sorted_tuples(
        audit_replicas(build_merkle_trees(spark, replicas)),
        "offset",
        "replica",
        "problem",
        "repair_from",
    ) == [
        (offset, replica, problem, None)
        for offset, problem in ((tied_offset, "disputed"), (corrupt_offset, "corrupt"))
        for replica in "ab"
    ]


def test_empty_input_writes_empty_archive_with_no_audit_findings(spark, tmp_path):
    archive_dir = str(tmp_path / "empty")
    assert (
        write_warc(
            spark.createDataFrame([], PAGES_SCHEMA), archive_dir, CAPTURE_TIME
        ).count()
        == 0
    )
    assert audit_replicas(build_merkle_trees(spark, {"only": archive_dir})).count() == 0
