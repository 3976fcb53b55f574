"""Deduplicate substrings that already occur in an earlier document, using suffix arrays over string collections.

Column-wise suffix array construction takes one step per symbol of the longest string, so it runs on short document
segments rather than on whole documents. Identical windows lie in segments with the same key, so the corpus can be
partitioned into independent collections of bounded size:

1. Documents are hash-partitioned into shards. Each shard emits its segment keys and gets back the duplicated ones.
2. Segments with duplicated keys are sent to their collection, once per shard. Segments with a hot key are split into
   single windows and routed by window hash, so that the key does not overload one collection.
3. Each collection deduplicates its segments, then builds the Burrows-Wheeler transform and longest common prefix (LCP)
   array for those that still share a key. Runs of long common prefixes mark identical windows, which identifies the
   windows of each segment that occur in an earlier document.
4. The shards remove those windows.

Hashes are only used for routing; windows are compared byte for byte. There is about one record per dozen bytes of text,
so shards and collections exchange *messages*: rows that batch all of a sender's records for one destination address.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from gridlume.llm.batches import lengths_to_offsets, find_run_starts
from gridlume.llm.bwt import END_MARKER, build_suffix_array
from gridlume.llm.segments import Segmenter, Segments
from gridlume.operators.skew import with_group_aggregates
from gridlume.runtime import (
    materialized,
    pickle_module_by_value,
    get_shuffle_partitions,
    new_work_folder,
)
from gridlume.sources.filesystem import get_qualified_uri

pickle_module_by_value(__name__)

_MESSAGE_SCHEMA = "address int, sender long, kind string, records binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# A key is a collection number, carried by the message, plus a 32-bit check hash. Counts saturate at _MAX_KEY_COUNT.
_KEY_COUNT_DTYPE = np.dtype([("check", "<u4"), ("count", "<u2")])
_MAX_KEY_COUNT = 2**16 - 1
_REPEAT_DTYPE = np.dtype(
    [("segment_no", "<u4"), ("first_window", "u1"), ("last_window", "u1")]
)

_NO_DOC_ID = np.iinfo(np.int64).max
_BYTES_PER_ROW = 64


def _pack_messages(
    kind: str,
    sender: int,
    addresses: np.ndarray,
    record_dtype: np.dtype,
    *fields: np.ndarray,
) -> pa.Table:
    order = np.argsort(addresses, kind="stable")
    records = np.rec.fromarrays([field[order] for field in fields], dtype=record_dtype)
    starts = find_run_starts(addresses[order])
    byte_offsets = (np.append(starts, len(order)) * record_dtype.itemsize).astype(
        np.int32
    )
    return pa.table(
        {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int64),
            "kind": pa.repeat(kind, len(starts)),
            "records": pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.tobytes())],
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, kind: str, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from messages of the given kind, and the sender of each record."""
    matching = messages.filter(pc.equal(messages["kind"], kind))
    n_records = (
        pc.binary_length(matching["records"]).to_numpy() // record_dtype.itemsize
    )
    records = np.frombuffer(b"".join(matching["records"].to_numpy()), record_dtype)
    return records, np.repeat(matching["sender"].to_numpy(), n_records)


class _Shard:
    """A shard's documents sorted by id, with the texts that need searching concatenated into ``data``."""

    def __init__(self, docs: pa.Table, messages: pa.Table, window_size: int):
        sorted_docs = docs.sort_by("doc_id")
        self.ids = sorted_docs["doc_id"].to_pylist()
        self.texts = sorted_docs["text"].to_pylist()
        digests, senders = _unpack_messages(messages, "copy", np.dtype("V32"))
        duplicates = set(zip(senders.tolist(), digests.tolist()))
        duplicate_ids = set(senders.tolist())
        self.is_copy = [
            doc_id in duplicate_ids
            and (doc_id, hashlib.sha256(text).digest()) in duplicates
            for doc_id, text in zip(self.ids, self.texts)
        ]
        self.searched = [
            row
            for row, text in enumerate(self.texts)
            if len(text) >= window_size
            and self.ids[row] is not None
            and not self.is_copy[row]
        ]
        self.data = np.frombuffer(
            b"".join(self.texts[row] for row in self.searched), np.uint8
        )
        self.offsets = lengths_to_offsets(
            [len(self.texts[row]) for row in self.searched]
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document at each of the given positions in ``data``."""
        ids = np.array([self.ids[row] for row in self.searched], np.int64)
        return ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the result rows with the given byte ranges of ``data`` removed. Ranges may overlap."""
        spans = [
            [(0, len(text))] if is_duplicate else []
            for text, is_duplicate in zip(self.texts, self.is_copy)
        ]
        starts, ends = np.sort(starts), np.sort(ends)
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        for index, start, end in zip(
            text_indices[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        ):
            spans[self.searched[index]].append(
                (int(start - self.offsets[index]), int(end - self.offsets[index]))
            )
        kept_texts = []
        for text, removed_spans in zip(self.texts, spans):
            bounds = [
                0,
                *(bound for span in removed_spans for bound in span),
                len(text),
            ]
            kept_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return pa.table(
            {
                "doc_id": pa.array(self.ids, pa.int64()),
                "n_bytes": pa.array(map(len, self.texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-shard and per-collection stages of the search. The number of collections equals the number of shards."""

    segmenter: Segmenter
    n_collections: int
    common_key: int
    folder: str

    @property
    def _segment_type(self) -> np.dtype:
        content_dtype = f"V{self.segmenter.width}"
        return np.dtype(
            [
                ("content", content_dtype),
                ("check", "<u4"),
                ("doc_id", "<i8"),
                ("segment_no", "<u4"),
            ]
        )

    def _keys(self, segments: Segments) -> np.ndarray:
        collection_ids = (segments.hashes >> np.uint64(32)).astype(
            np.int64
        ) % self.n_collections
        return collection_ids << 32 | segments.hashes.astype(np.uint32)

    def _candidates(self, shard: _Shard, messages: pa.Table) -> Segments:
        """The shard's segments whose key occurs more than once in the corpus, in order of position."""
        key_counts, collection_ids = _unpack_messages(
            messages, "shared", _KEY_COUNT_DTYPE
        )
        shared_keys = collection_ids << 32 | key_counts["check"]
        segments = self.segmenter.split(shard.data, shard.offsets)
        key_indices = (
            pc.index_in(self._keys(segments), value_set=pa.array(shared_keys))
            .fill_null(len(shared_keys))
            .to_numpy()
        )
        counts = np.append(key_counts["count"], 0)[key_indices]
        regular_segments = segments.where((counts > 0) & (counts < self.common_key))
        hot_key_windows = self.segmenter.single_windows(
            shard.data, segments.where(counts >= self.common_key)
        )
        candidates = Segments(
            *map(np.concatenate, zip(regular_segments, hot_key_windows))
        )
        return candidates.where(np.argsort(candidates.starts, kind="stable"))

    def report_keys(
        self, key: tuple[pa.Scalar], docs: pa.Table, messages: pa.Table
    ) -> pa.Table:
        shard = _Shard(docs, messages, self.segmenter.window)
        keys, counts = np.unique(
            self._keys(self.segmenter.split(shard.data, shard.offsets)),
            return_counts=True,
        )
        return _pack_messages(
            "keys",
            key[0].as_py(),
            keys >> 32,
            _KEY_COUNT_DTYPE,
            keys,
            np.minimum(counts, _MAX_KEY_COUNT),
        )

    def count_keys(self, key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        key_counts, shard_ids = _unpack_messages(messages, "keys", _KEY_COUNT_DTYPE)
        group_ids = (
            pa.array(key_counts["check"].copy()).dictionary_encode().indices.to_numpy()
        )
        totals = np.minimum(
            np.bincount(group_ids, key_counts["count"]), _MAX_KEY_COUNT
        )[group_ids]
        is_shared = totals > 1
        return _pack_messages(
            "shared",
            key[0].as_py(),
            shard_ids[is_shared],
            _KEY_COUNT_DTYPE,
            key_counts["check"][is_shared],
            totals[is_shared],
        )

    def send_segments(
        self, key: tuple[pa.Scalar], docs: pa.Table, messages: pa.Table
    ) -> pa.Table:
        shard = _Shard(docs, messages, self.segmenter.window)
        segments = self._candidates(shard, messages)
        contents, first_indices = np.unique(
            self.segmenter.contents(shard.data, segments), return_index=True
        )
        keys = self._keys(segments)[first_indices]
        fields = (
            contents,
            keys,
            shard.owners(segments.starts[first_indices]),
            np.arange(len(first_indices)),
        )
        return _pack_messages(
            "segments", key[0].as_py(), keys >> 32, self._segment_type, *fields
        )

    def _earliest_holders(
        self, strings: np.ndarray, check_hashes: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum document id for each window of each distinct string, or ``_NO_DOC_ID`` past its end."""
        window_size = self.segmenter.window
        window_min_ids = np.where(
            strings[:, window_size - 1 :] != END_MARKER, doc_ids[:, None], _NO_DOC_ID
        )
        _, key_indices, strings_per_key = np.unique(
            check_hashes, return_inverse=True, return_counts=True
        )
        shared_key_rows = np.flatnonzero(strings_per_key[key_indices] > 1)
        suffixes = build_suffix_array(
            strings[shared_key_rows], window_size, self.folder
        )
        rows = shared_key_rows[suffixes.strings]
        is_run_start = suffixes.common_prefixes < window_size
        run_min_ids = np.minimum.reduceat(doc_ids[rows], np.flatnonzero(is_run_start))
        window_min_ids[rows, suffixes.offsets] = run_min_ids[
            np.cumsum(is_run_start) - 1
        ]
        return window_min_ids

    def find_repeats(self, key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        records, shard_ids = _unpack_messages(messages, "segments", self._segment_type)
        contents, first_indices, string_indices = np.unique(
            records["content"], return_index=True, return_inverse=True
        )
        min_doc_ids = np.full(len(contents), _NO_DOC_ID)
        np.minimum.at(min_doc_ids, string_indices, records["doc_id"])
        strings = contents.view(np.uint8).reshape(len(contents), -1)
        window_min_ids = self._earliest_holders(
            strings, records["check"][first_indices], min_doc_ids
        )

        is_repeat = window_min_ids[string_indices] < records["doc_id"][:, None]
        has_repeat = is_repeat.any(axis=1)
        first = is_repeat[has_repeat].argmax(axis=1)
        last = is_repeat.shape[1] - 1 - is_repeat[has_repeat, ::-1].argmax(axis=1)
        return _pack_messages(
            "repeats",
            key[0].as_py(),
            shard_ids[has_repeat],
            _REPEAT_DTYPE,
            records["segment_no"][has_repeat],
            first,
            last,
        )

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove repeated windows. All windows in a segment overlap, so its repeats form one contiguous range."""
        shard = _Shard(docs, messages, self.segmenter.window)
        segments = self._candidates(shard, messages)
        contents = self.segmenter.contents(shard.data, segments)
        _, first_indices, segment_no = np.unique(
            contents, return_index=True, return_inverse=True
        )
        repeats, _ = _unpack_messages(messages, "repeats", _REPEAT_DTYPE)
        repeat_ranges = np.full((2, len(first_indices)), -1)
        repeat_ranges[:, repeats["segment_no"]] = (
            repeats["first_window"],
            repeats["last_window"],
        )

        doc_ids = shard.owners(segments.starts)
        is_local_duplicate = doc_ids > doc_ids[first_indices][segment_no]
        first = np.where(is_local_duplicate, 0, repeat_ranges[0, segment_no])
        last = np.where(
            is_local_duplicate, segments.n_windows - 1, repeat_ranges[1, segment_no]
        )
        has_repeat = first >= 0
        return shard.without(
            (segments.starts + first)[has_repeat],
            (segments.starts + last + self.segmenter.window)[has_repeat],
        )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2 * 2**20,
    shards_per_task: int = 4,
    common_key: int = 8192,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, its length ``n_bytes``, the maximal removed ``spans`` as ``start`` and ``end`` byte
    offsets, and the remaining bytes as ``kept``. Text is treated as UTF-8, with invalid sequences replaced first.
    Matches are computed on the original input and never cross document boundaries. A removal can split a multi-byte
    character, so ``kept`` is binary.

    Null text is treated as empty. Repeats within a document are preserved, and rows with the same id, identical or
    not, are never deduplicated against each other. A row with a null ``doc_id`` is left unchanged and matches nothing.
    Other columns are ignored, and empty input produces an empty result.

    Each task processes ``shards_per_task`` shards sequentially, each holding about ``shard_bytes`` of text or a single
    longer text. A key with at least ``common_key`` occurrences is treated as a hot key. These tuning parameters do not
    affect the result.
    """
    if not (20 <= min_bytes <= 200 and 2 <= common_key <= _MAX_KEY_COUNT):
        raise ValueError(
            f"min_bytes must lie between 20 and 200, and common_key between 2 and {_MAX_KEY_COUNT}"
        )
    spark = docs.sparkSession
    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    shard_hash = xxhash64("doc_id", "text")
    n_bytes = col("n_bytes")
    metadata_cols = {
        "draw": shard_hash,
        "n_bytes": length("text"),
        "digest": unhex(sha2("text", 256)),
    }
    digests = materialized(texts.withColumns(metadata_cols).drop("text"))
    total_bytes = (
        digests.agg(F.sum(n_bytes.cast("long") + _BYTES_PER_ROW)).first()[0] or 0
    )
    n_shards = max(math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(spark))
    search = _SubstringSearch(
        Segmenter(min_bytes),
        n_shards,
        common_key,
        get_qualified_uri(spark, new_work_folder(spark, "transforms")),
    )

    # Only the first document in each group of exact duplicates needs to be searched.
    aggregates = {"first_id": F.min("doc_id"), "n": count("*")}
    duplicate_groups = with_group_aggregates(
        digests.where(n_bytes >= min_bytes),
        ["digest"],
        aggregates,
        "doc_id",
        col("n") > 1,
    )
    duplicates = duplicate_groups.where(col("doc_id") > col("first_id")).select(
        pmod("draw", lit(n_shards)).cast("int").alias("address"),
        col("doc_id").alias("sender"),
        lit("copy").alias("kind"),
        col("digest").alias("records"),
    )
    duplicates = materialized(duplicates)

    n_tasks = max(math.ceil(n_shards / shards_per_task), get_shuffle_partitions(spark))

    def group_by_address(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, "address").groupBy("address")

    # All three passes over the shards reuse the same shuffle of the texts.
    shards = group_by_address(
        texts.withColumn("address", pmod(shard_hash, lit(n_shards)).cast("int"))
    )

    def apply_per_shard(
        func: Callable[..., pa.Table], messages: DataFrame
    ) -> DataFrame:
        return shards.cogroup(group_by_address(messages)).applyInArrow(
            lambda key, shard_docs, msgs: func(key, shard_docs, msgs), _MESSAGE_SCHEMA
        )

    def apply_per_collection(
        func: Callable[..., pa.Table], messages: DataFrame
    ) -> DataFrame:
        return group_by_address(messages).applyInArrow(
            lambda key, msgs: func(key, msgs), _MESSAGE_SCHEMA
        )

    key_messages = duplicates.unionByName(
        apply_per_collection(
            search.count_keys, apply_per_shard(search.report_keys, duplicates)
        )
    )
    all_messages = key_messages.unionByName(
        apply_per_collection(
            search.find_repeats, apply_per_shard(search.send_segments, key_messages)
        )
    )
    return shards.cogroup(group_by_address(all_messages)).applyInArrow(
        lambda shard_docs, msgs: search.cut(shard_docs, msgs), _RESULT_SCHEMA
    )
