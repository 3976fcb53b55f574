"""Column functions that encode text as token ids with a pretrained tokenizer."""

import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Token, Tokenizer

from gridlume.llm.batches import TokenizedBatch, slice_batches
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

TOKEN_BYTES = 4
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_WORD_CACHE_SIZE = 600_000
# Latin and Cyrillic letters, which normalisation never merges with their neighbours, and common trailing punctuation.
_LETTERS = [
    letter
    for letter in map(chr, [*range(0x41, 0x180), *range(0x400, 0x460)])
    if letter.isalpha()
]
_TRAILING_PUNCTUATION = "!,.:;?"
_PROBE_TEXT = (
    "It's  2 o'clock,\n\tÉté… (a-b) \r\n x\x0by\x0cz McDonald, WHY?! Übermäßig. Жизнь: "
)


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _PlainWordEncoder:
    """Fast path for plain words, which consist of letters and optional trailing punctuation.

    Precomputes the normalised, pre-tokenized form of each letter and calls the tokenizer's model directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        self._spellings = {}
        for letter in _LETTERS:
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            if len(pre_tokens) == 1:
                self._spellings[ord(letter)] = pre_tokens[0][0]
        self._split = re.compile(
            f"([{''.join(map(chr, self._spellings))}]+)([{_TRAILING_PUNCTUATION}]*)"
        ).fullmatch

    def ids(self, word: str) -> bytes | None:
        """Return the packed token ids of ``word``, or None if it is not a plain word."""
        if (match := self._split(word)) is None:
            return None
        letters, punctuation = match.groups()
        tokens = self._tokenize(letters.translate(self._spellings))
        return _pack_token_ids(
            [
                token.id
                for token in (
                    tokens + self._tokenize(punctuation) if punctuation else tokens
                )
            ]
        )


class _Encoder:
    """A tokenizer wrapper that is reused for the lifetime of a Python worker.

    If the tokenizer splits on whitespace and discards it, a text's token ids are the concatenated ids of its words.
    Each word is then encoded once and cached, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._ids_of_word: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core, so extra threads within a task would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        return self._ids([_PROBE_TEXT])[0] == b"".join(self._ids(_PROBE_TEXT.split()))

    @cached_property
    def _shortcut(self) -> _PlainWordEncoder | None:
        """The fast-path encoder for plain words, or None if it cannot reproduce this tokenizer's ids."""
        if self._tokenizer.normalizer is None or self._tokenizer.pre_tokenizer is None:
            return None
        encoder = _PlainWordEncoder(self._tokenizer)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        words = [word for word in _PROBE_TEXT.split() if encoder.ids(word) is not None]
        ids_match = list(map(encoder.ids, words)) == self._ids(words)
        return (
            encoder
            if ids_match
            and all(encoder.ids(f"a{content}") is None for content in added_tokens)
            else None
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_pack_token_ids(encoding.ids) for encoding in encodings]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        fast_path_ids = (
            list(map(self._shortcut.ids, words))
            if self._shortcut
            else [None] * len(words)
        )
        fallback_ids = iter(
            self._ids([word for word, ids in zip(words, fast_path_ids) if ids is None])
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._ignores_white_space:
            return pa.array(self._ids(texts.to_pylist()), pa.binary())
        if len(self._ids_of_word) > _WORD_CACHE_SIZE:
            # Evict the newest entries: the cache is in insertion order, so frequent words are in the older half.
            while len(self._ids_of_word) > _WORD_CACHE_SIZE // 2:
                self._ids_of_word.popitem()
        words = TokenizedBatch(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._ids_of_word.get, vocabulary))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses, self._word_ids([vocabulary[index] for index in cache_misses])
        ):
            ids[index] = self._ids_of_word[vocabulary[index]] = encoded
        ids_per_word = pa.array(ids, pa.binary()).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets.astype(np.int32), ids_per_word), b""
        )


def _make_token_udf(
    spark: SparkSession,
    tokenizer_file: str | None,
    return_type: str,
    transform: Callable[[pa.Array], pa.Array],
) -> Callable[[Column], Column]:
    """Build a column function that encodes texts in slices, retaining only the result of ``transform`` on the ids."""
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast = spark.sparkContext.broadcast(tokenizer_json)

    @arrow_udf(return_type)
    def encode_texts(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast variables across tasks, so attaching the encoder here preserves its word cache.
        if not hasattr(broadcast, "loaded"):
            broadcast.loaded = _Encoder(broadcast.value)
        id_batches = (
            broadcast.loaded.encode(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        )
        return pa.concat_arrays(
            [transform(pa.array([], pa.binary())), *map(transform, id_batches)]
        )

    # Mark the UDF nondeterministic so that pushing down a filter on its output cannot evaluate it twice.
    encode_udf = encode_texts.asNondeterministic()
    return lambda text: encode_udf(make_valid_utf8(coalesce(text, lit(""))))


def token_ids(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[Column], Column]:
    """Return a column function that encodes text as packed little-endian uint32 token ids, without special tokens.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` library format. It is read on the driver and
    broadcast, so the broadcast is bounded by the file size regardless of data volume. Null text produces no ids.
    """
    return _make_token_udf(spark, tokenizer_file, "binary", lambda ids: ids)


def make_token_count_udf(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[Column], Column]:
    """Return a column function that counts a text's ``token_ids``. The ids themselves never leave the worker."""
    return _make_token_udf(
        spark,
        tokenizer_file,
        "long",
        lambda ids: pc.divide(pc.binary_length(ids), TOKEN_BYTES),
    )
