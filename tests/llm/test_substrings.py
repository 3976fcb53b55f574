import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from gridlume.llm import queries
from gridlume.llm.bwt import END_MARKER, build_suffix_array
from gridlume.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    make_documents,
    sorted_rows,
    random_sentence,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples


def brute_force_substring_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_by_substring.setdefault(text[start : start + min_bytes], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return results


def searched(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_repeated_substrings(
        with_clashing_columns(make_documents(spark, rows)), **options
    ).collect()
    return sorted_rows(
        (doc_id, n_bytes, list(map(tuple, spans)), deduped)
        for doc_id, n_bytes, spans, deduped in results
    )


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_matches_naive_sort_for_any_block_size(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.sample([0, 1, 97, 98, 254], rng.randint(1, 5))
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(13)))
        for _ in range(rng.randrange(40))
    ]
    matrix = np.frombuffer(
        b"".join(string.ljust(12, bytes([END_MARKER])) for string in strings), np.uint8
    ).reshape(-1, 12)
    suffix_array = build_suffix_array(
        matrix, 1, tmp_path.as_uri(), block_rows=rng.randint(1, 60)
    )
    suffixes = sorted(
        (string[offset:], -len(string), index, offset)
        for index, string in enumerate(strings)
        for offset in range(len(string))
    )
    adjacent_pairs = zip([(b"",), *suffixes], suffixes)
    expected = [
        (*current[2:], len(commonprefix([previous[0], current[0]])))
        for previous, current in adjacent_pairs
    ]
    assert list(zip(*(column.tolist() for column in suffix_array))) == expected
    assert not list(tmp_path.iterdir())


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_substring_dedup(
            read_stored_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("size", "common_key"), [(50, 8192), (50, 3), (20, 5), (200, 4)]
)
def test_removes_overlapping_and_periodic_repeats_for_any_common_key_threshold(
    spark, size, common_key
):
    rng = random.Random(size)
    passages = [
        random_sentence(rng, 80),
        "ab" * 200,
        "a" * 400,
        "é\x00" * 150,
        "".join(rng.choices("ab", k=400)),
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(100)
        return rng.choice(passages)[
            start : start + rng.randrange(size - 3, 2 * size)
        ] + rng.choice(["", "x", "yz"])

    doc_ids = rng.sample(range(-99, 99), 80)
    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(5))))
        for doc_id in doc_ids
    ]
    actual = searched(
        spark, rows, min_bytes=size, shard_bytes=2000, common_key=common_key
    )
    assert actual == sorted_rows(brute_force_substring_dedup(rows, size))


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(0)
    shared = "".join(rng.choices("abcdefgh", k=50))
    unique_text = random_sentence(rng, 30)
    long_text = random_sentence(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, shared[:25]),
        (4, shared[25:]),
        (None, shared),
        (5, shared),
        (5, shared),
    ]
    rows += [
        (5, f"<{shared}>"),
        (6, shared),
        (6, shared),
        (7, shared[:49]),
        (8, shared[:49]),
        (9, shared * 2),
    ]
    rows += [
        (10, unique_text * 3),
        (11, long_text),
        (12, f"{long_text[-60:]}|{long_text[:50_000]}"),
        (None, None),
    ]
    assert searched(spark, rows) == sorted_rows(brute_force_substring_dedup(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert searched(spark, []) == []
