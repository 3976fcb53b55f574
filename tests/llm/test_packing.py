import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gridlume.llm import queries
from gridlume.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from gridlume.llm.packing import (
    PackingSettings,
    pack_pieces,
    build_sequences,
    split_token_pieces,
)
from gridlume.llm.tokens import default_tokenizer_file, token_ids
from tests.llm.corpora import (
    make_documents,
    sorted_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples


def optimal_bin_count(
    sizes: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(bin_loads)
    size, *remaining = sizes
    candidates = {
        (*bin_loads[:i], load + size, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + size <= capacity
    }
    return min(
        optimal_bin_count(remaining, capacity, candidate)
        for candidate in candidates | {(*bin_loads, size)}
    )


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        pieces_by_sequence[sequence_id].append((offset, length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        sizes = np.array(
            [rng.randint(1, capacity) for _ in range(rng.randrange(9))], int
        )
        bins = best_fit_decreasing(sizes, capacity)
        assert np.bincount(bins, sizes).max(initial=0) <= capacity
        optimum = optimal_bin_count(sizes.tolist(), capacity)
        assert (
            sizes.sum() / capacity
            <= bin_count_lower_bound(sizes, capacity)
            <= optimum
            <= len(set(bins))
        )


@pytest.mark.parametrize(
    ("sizes", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 3, 5)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bound):
    assert bin_count_lower_bound(np.array(sizes), 100) == bound


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 4, 7, 5]), 10).tolist() == [1, 1, 0, 1]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, vocabulary):
    rng = random.Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        *"aZsé1.,!?'Σİß😀 \n\t\r\x0b\x1c\x00\x85\xa0 ́",
        "'s",
        "'RE",
        "word",
        "<|endoftext|>",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    letters = list(map(chr, [*range(0x41, 0x180), *range(0x400, 0x460)]))
    texts += [
        "".join(rng.choices(letters, k=5)) + rng.choice(["", ".", "?!"])
        for _ in range(5000)
    ]
    encoded_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", token_ids(spark, tokenizer_path)(col("text")).alias("ids")
    )
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for _, ids in to_sorted_tuples(encoded_df)
    ] == expected


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    packed_df = queries.best_fit_packing(spark, sample_dir)
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    pieces_df = spark.range(1500).selectExpr("id", "20 + pmod(hash(id), 30) AS length")
    baseline, exchanged = (
        pack_pieces(pieces_df, PackingSettings(100, 30, n_exchanges))
        for n_exchanges in (0, 3)
    )
    before, after = (
        to_sorted_tuples(packing.certificates) for packing in (baseline, exchanged)
    )
    assert to_sorted_tuples(exchanged.pieces, "id", "length") == to_sorted_tuples(
        pieces_df
    )
    assert (
        validate_and_count_sequences(exchanged.pieces, 100)
        == sum(row[1] for row in after)
        < sum(row[1] for row in before)
    )
    optimal_partitions = {row for row in before if row[1] == row[2]}
    assert (
        optimal_partitions
        and optimal_partitions <= set(after)
        and all(n_sequences >= bound for _, n_sequences, bound in after)
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "a a a"), (3, "a a a")]
    rows += [(4, "a " * 7), (5, "a " * 8), (6, "a " * 20_000)]
    pieces_df = split_token_pieces(
        with_clashing_columns(make_documents(spark, rows)), capacity=8
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), PackingSettings(capacity=8)
    ).pieces
    expected = [
        (1, 0, 1),
        (2, 0, 1),
        (None, 0, 2),
        (3, 0, 4),
        (3, 0, 4),
        (4, 0, 8),
        (5, 0, 8),
        (5, 8, 1),
    ]
    expected += [*((6, start, 8) for start in range(0, 20_000, 8)), (6, 20_000, 1)]
    assert sorted_rows(packed_df.select("doc_id", "start", "length")) == sorted_rows(
        expected
    )
    assert validate_and_count_sequences(packed_df, 8) == 2504
    tokens_by_sequence = dict(
        to_sorted_tuples(build_sequences(packed_df), "sequence_id", "token_ids")
    )
    for sequence_id, offset, ids in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert tokens_by_sequence[sequence_id][4 * offset :].startswith(ids)


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(
        spark.createDataFrame([(None,), (0,), (4097,)], "length long")
    ).pieces
    assert to_sorted_tuples(packed_df) == [
        (None, None, None),
        (0, None, None),
        (4097, None, None),
    ]
    assert (
        build_sequences(
            pack_pieces(split_token_pieces(make_documents(spark, []))).pieces
        ).count()
        == 0
    )
