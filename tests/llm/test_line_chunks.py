import random
from collections import defaultdict

from pyspark.sql.functions import lit

from gridlume.llm import queries
from gridlume.llm.corpus import distinct_texts
from gridlume.llm.line_chunks import (
    find_duplicate_chunks,
    split_line_chunks,
    remove_repeated_chunks,
)
from gridlume.sources.tables import scan_table
from tests.llm.corpora import (
    CLASHING_COLUMN_NAMES,
    make_documents,
    sorted_rows,
    random_sentence,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples


def lines(seed: int, n_lines: int) -> list[str]:
    rng = random.Random(seed)
    return [random_sentence(rng, 5) for _ in range(n_lines)]


def test_line_dedup_matches_sequential_reference(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    first_seen_ends, removed = {}, defaultdict(set)
    chunks = set(
        to_sorted_tuples(
            split_line_chunks(scan_table(spark, sample_dir, "documents")),
            "doc_id",
            "first_line",
            "n_lines",
        )
    )
    line_pairs = {
        (doc_id, line + 1, 2)
        for doc_id, text in texts.items()
        for line in range(text.count("\n"))
    }
    for doc_id, start, size in sorted(chunks | line_pairs):
        chunk = tuple(texts[doc_id].split("\n")[start - 1 : start - 1 + size])
        if (
            first_seen_ends.setdefault(chunk, (doc_id, start + size)) <= (doc_id, start)
            and "".join(chunk).strip()
        ):
            removed[doc_id].update(range(start, start + size))
    expected = {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"), 1)
            if line_no not in removed[doc_id]
        )
        for doc_id, text in texts.items()
    }
    assert expected != texts and min(map(len, first_seen_ends)) == 2
    assert (
        dict(to_sorted_tuples(queries.line_dedup(spark, sample_dir), "doc_id", "text"))
        == expected
    )


def test_detects_duplicate_passage_at_any_line_offset(spark):
    passage = lines(0, 200)
    rows = [
        (
            offset,
            "\n".join(lines(10 + offset, offset) + passage + lines(20 + offset, 3)),
        )
        for offset in range(6)
    ]
    for doc_id, text in to_sorted_tuples(
        remove_repeated_chunks(make_documents(spark, rows)), "doc_id", "text"
    ):
        remaining = text.split("\n")
        assert [line for line in remaining if line not in passage] == lines(
            10 + doc_id, doc_id
        ) + lines(20 + doc_id, 3)
        assert len(remaining) == 203 if doc_id == 0 else len(remaining) < 30


def test_fully_removes_short_duplicate_passages_in_any_context(spark):
    rows, expected = [], []
    for size in range(2, 9):
        for offset in range(6):
            doc_id = 10 * size + offset
            prefix = lines(100 + doc_id, offset)
            suffix = lines(200 + doc_id, 5 - offset)
            rows.append((doc_id, "\n".join(prefix + lines(size, size) + suffix)))
            expected.append(
                (doc_id, "\n".join(prefix + suffix), 1, size)
                if offset
                else (*rows[-1], 0, 0)
            )
    assert sorted_rows(
        remove_repeated_chunks(make_documents(spark, rows))
    ) == sorted_rows(expected)


def test_dedup_within_a_document_keeps_first_occurrence_intact(spark):
    cases = [
        ("aaa", "aaa", 0),
        ("bbbbb", "bb", 1),
        ("cdcdc", "cd", 1),
        ("efgefhefie", "efghie", 2),
    ]
    docs = make_documents(
        spark, [(doc_id, "\n".join(case[0])) for doc_id, case in enumerate(cases)]
    )
    expected = [
        (doc_id, "\n".join(after), n, len(before) - len(after))
        for doc_id, (before, after, n) in enumerate(cases)
    ]
    assert sorted_rows(remove_repeated_chunks(docs)) == expected


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    docs = make_documents(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    colliding_chunks = split_line_chunks(docs).withColumn("fingerprint", lit(0))
    assert to_sorted_tuples(
        find_duplicate_chunks(colliding_chunks, distinct_texts(docs)), "doc_id"
    ) == [(3,)]


def test_edge_case_rows(spark):
    long_text = "\n".join(lines(0, 30_000))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "\n "),
        (6, "\n "),
        (None, "a\nb"),
        (None, None),
    ]
    unchanged += [(7, "a\nb"), (7, "a\nb"), (7, "c\nd"), (9, long_text)]
    result = remove_repeated_chunks(
        with_clashing_columns(
            make_documents(spark, [*unchanged, (8, "a\nb"), (10, long_text)])
        )
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMN_NAMES,
        "n_removed_chunks",
        "n_removed_lines",
    ]
    expected = [
        *((*row, 0, "other") for row in unchanged),
        (8, "", 2, "other"),
        (10, "", 30_000, "other"),
    ]
    assert sorted_rows(
        result.select("doc_id", "text", "n_removed_lines", "spans")
    ) == sorted_rows(expected)


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).count() == 0
