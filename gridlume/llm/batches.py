"""Helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 2 * 2**20

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which ``column`` exceeds ``max_bytes`` by at most one value.

    Unused Arrow memory is released to the OS after each slice, since worker memory counts towards the executor's limit.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values so that both high and low bits are well distributed."""
    product = (hashes ^ (hashes >> np.uint64(29))) * HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix_hash_bits(combined)


class TokenizedBatch:
    """A batch of texts split into tokens on ASCII whitespace. Null texts have no tokens.

    Tokens are dictionary-encoded against ``vocabulary``, so each distinct token is processed only once per batch.
    The tokens of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_non_empty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        self.counts = np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of each token's text within the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])
