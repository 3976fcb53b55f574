"""Per-document text statistics used by the quality rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from gridlume.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    mix_hash_bits,
    slice_batches,
    window_hashes,
)
from gridlume.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letterless_words",
    "n_upper_words",
    "n_exclamations",
    "n_stuttered_words",
)
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"


def _in_repeated_window(words: TokenizedBatch, text_indices: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window that its text holds more than once."""
    word_hashes = mix_hash_bits(
        text_indices.astype(np.uint64) << np.uint64(32) | words.codes.astype(np.uint64)
    )
    hashes = window_hashes(mix_hash_bits(word_hashes), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    is_duplicate = pc.is_in(
        hashes,
        value_set=pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    # Word hashes are salted with the text index, so an n-gram that crosses a text boundary can occur only once.
    prefix_sums = lengths_to_offsets(
        np.pad(is_duplicate.to_numpy(zero_copy_only=False), REPEAT_WINDOW - 1)
    )
    return (prefix_sums[REPEAT_WINDOW:] > prefix_sums[:-REPEAT_WINDOW])[
        : len(words.codes)
    ]


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedBatch(texts)
    text_indices = words.text_numbers()
    lengths = pc.utf8_length(words.vocabulary)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    repeats_previous = np.zeros(len(words.codes), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
        "n_repeat_words": words.totals(_in_repeated_window(words, text_indices)),
        "n_lines": np.array([len(text_lines) for text_lines in lines]),
        "n_letterless_words": words.counts
        - sum_per_text(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 2))
        ),
        "n_exclamations": sum_per_text(pc.count_substring(words.vocabulary, "!")),
        "n_stuttered_words": words.totals(repeats_previous),
    }


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and full-text ``STATISTICS``, which are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts words in any 8-gram that occurs at least twice in the text. Uppercase words must have at
    least three characters, and ``n_stuttered_words`` counts words equal to the previous word.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    **_counts(batch["text"]),
                }
            )

    texts = select_keyed_texts(docs).withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )
    return texts.mapInArrow(
        compute_counts,
        ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *STATISTICS)),
    )
