"""Near-duplicate document detection using banded MinHash with sequential Bayesian verification.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Documents that share a signature band are candidates.
Their signatures are compared one batch of hashes at a time, and a pair is pruned once the posterior probability that
it meets the threshold is negligible. The remaining pairs are verified against their full shingle sets.

Only connected components are needed, so pairs that are already connected are skipped. The first pass compares each
block of a neighbourhood with itself and the anchor, which connects a group of near duplicates in linear time. The
second pass covers the remaining pairs of large neighbourhoods: those with a member outside the neighbourhood's largest
component.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
)

from gridlume.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    find_run_starts,
    mix_hash_bits,
    slice_batches,
    window_hashes,
)
from gridlume.llm.corpus import (
    DOCUMENT_KEY,
    distinct_texts,
    select_keyed_texts,
    deduplicate_by_key,
)
from gridlume.llm.neighbourhoods import (
    TILE_KEY,
    assign_bucket_anchors,
    assign_blocks,
    build_index_entries,
    union_components,
    assign_unresolved_tiles,
)
from gridlume.operators.components import find_connected_components
from gridlume.operators.skew import with_group_aggregates
from gridlume.runtime import materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_digest binary, signature binary"
)
_SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and search parameters for near-duplicate detection.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no band and the posterior
    probability that a pruned pair was a true match. ``block_documents`` and ``block_shingles`` size a task's unit of
    work and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    n_hashes: int = 256
    hashes_per_batch: int = 32
    block_documents: int = 256
    block_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and shingles need a word"
            )
        if (1 - self.threshold) ** self.n_hashes > self.miss_probability:
            raise ValueError(
                "n_hashes is too small for this threshold and miss_probability"
            )

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band, using the longest bands that satisfy ``miss_probability``."""
        length = max(
            length
            for length in range(1, self.n_hashes + 1)
            if (1 - self.threshold**length) ** (self.n_hashes // length)
            <= self.miss_probability
        )
        return self.n_hashes // length, length

    def pruning_steps(self) -> list[tuple[int, int]]:
        """Return, for each batch, the cumulative hashes compared and the minimum matches needed to keep a pair.

        Under a uniform prior, ``m`` matches in ``n`` hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass at or above ``t`` equals the Binomial(n + 1, t) CDF at ``m``.
        """
        batch_ends = [
            *range(self.hashes_per_batch, self.n_hashes, self.hashes_per_batch),
            self.n_hashes,
        ]
        t, steps = self.threshold, []
        for n in batch_ends:
            posterior = np.cumsum(
                [math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            )
            steps.append(
                (
                    n,
                    int(
                        np.searchsorted(
                            posterior, self.miss_probability / len(batch_ends)
                        )
                    ),
                )
            )
        return steps


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
    padded[np.arange(len(words.codes)) + words.text_numbers() * (width - 1)] = (
        words.hashes()
    )
    windows = window_hashes(padded, width)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    for start, n_windows in zip(
        starts, np.maximum(words.counts - width + 1, words.counts > 0)
    ):
        hashes = np.sort(windows[start : start + n_windows])
        yield hashes[find_run_starts(hashes)]


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature with 16 bits per permutation. Each odd multiplier permutes the 32-bit values."""
    values = shingles.astype(np.uint32)[:, None]
    starts = range(0, len(values), _SHINGLE_BATCH_SIZE)
    min_hashes = np.min(
        [
            (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0)
            for start in starts
        ],
        axis=0,
    )
    return (
        mix_hash_bits(min_hashes.astype(np.uint64)).astype(_SIGNATURE_DTYPE).tobytes()
    )


def compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each row's ``n_shingles``, shingle ``set_digest`` and ``signature`` (null if the text has no words)."""
    multipliers = np.random.default_rng(settings.seed).integers(
        0, 2**32, settings.n_hashes, np.uint32
    ) | np.uint32(1)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(_shingle_hashes(batch["text"], settings.shingle_words))
            signatures = [
                _compute_signature(shingles, multipliers) if len(shingles) else None
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        [
                            hashlib.sha256(shingles).digest()[:16]
                            for shingles in shingle_sets
                        ]
                    ),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    return select_keyed_texts(docs).mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def prune_candidates(
    signatures: np.ndarray,
    row: int,
    candidates: np.ndarray,
    steps: list[tuple[int, int]],
) -> np.ndarray:
    """Return the candidates for ``row`` that meet the minimum match count at every pruning step."""
    matches = np.zeros(len(candidates), np.int64)
    start = 0
    for end, min_matches in steps:
        if not len(candidates):
            break
        matches += (
            signatures[candidates, start:end] == signatures[row, start:end]
        ).sum(axis=1)
        keep_mask = matches >= min_matches
        candidates = candidates[keep_mask]
        matches = matches[keep_mask]
        start = end
    return candidates


class _ShingleSets:
    """Exact shingle sets for a tile's texts, built lazily and encoded as integer ids rather than hashes."""

    def __init__(self, texts: pa.ChunkedArray, settings: MinHashSettings):
        self._texts = texts.cast(pa.binary())
        self._width = settings.shingle_words
        self._threshold = Fraction(settings.threshold).limit_denominator(10**6)
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def _of(self, row: int) -> np.ndarray:
        if row not in self._sets:
            words = self._texts[row].as_py().lower().split()
            shingles = set(
                zip(*(words[shift:] for shift in range(min(self._width, len(words)))))
            )
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int32, len(shingles)
            )
        return self._sets[row]

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with ``row`` meets the threshold, using integer arithmetic."""
        row_set = self._of(row)
        candidate_sets = [self._of(candidate) for candidate in candidates.tolist()]
        in_row_set = np.zeros(len(self._numbers), bool)
        in_row_set[row_set] = True
        sizes = np.fromiter(map(len, candidate_sets), np.int64)
        n_shared = np.add.reduceat(
            in_row_set[np.concatenate(candidate_sets)],
            lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        return candidates[
            n_shared * self._threshold.denominator
            >= (len(row_set) + sizes - n_shared) * self._threshold.numerator
        ]


def _verify_candidate_links(
    assignments: DataFrame,
    group_cols: list[str],
    candidate_docs: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Verify candidate pairs within each group and return the links that merge components, at most one per member."""
    (n_bands, band_length), steps = settings.banding(), settings.pruning_steps()

    def verify_tile(tile: pa.Table) -> pa.Table:
        initial_labels = tile["component"].to_numpy()
        is_low = tile["is_low"].to_numpy()
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), _SIGNATURE_DTYPE
        ).reshape(len(tile), -1)
        banded = np.ascontiguousarray(signatures[:, : n_bands * band_length])
        band_keys = banded.view(f"V{band_length * _SIGNATURE_DTYPE.itemsize}")
        band_ids = np.unique(band_keys, return_inverse=True)[1].reshape(band_keys.shape)
        labels = initial_labels.copy()
        shingle_sets = _ShingleSets(tile["text"], settings)
        high_rows = np.flatnonzero(~is_low)
        for row in np.flatnonzero(is_low).tolist():
            candidates = high_rows if len(high_rows) else np.arange(row + 1, len(tile))
            candidates = candidates[labels[candidates] != labels[row]]
            candidates = prune_candidates(
                signatures,
                row,
                candidates[(band_ids[candidates] == band_ids[row]).any(axis=1)],
                steps,
            )
            if len(candidates):
                union_components(
                    labels, np.append(shingle_sets.similar(row, candidates), row)
                )
        return pa.table({"node": initial_labels, "root": labels}).filter(
            initial_labels != labels
        )

    with_payload = assignments.select(*group_cols, "item", "component", "is_low").join(
        candidate_docs.drop("anchors", "load"), "item"
    )
    return with_payload.groupBy(*group_cols).applyInArrow(
        verify_tile, "node long, root long"
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to the smallest ``doc_id`` in their group."""
    aggregates = {"root": F.min("doc_id"), "n_copies": F.count("*")}
    duplicates = with_group_aggregates(
        sketches, ["set_digest"], aggregates, "doc_id", having=col("n_copies") > 1
    )
    return duplicates.select(col("doc_id").alias("node"), "root")


def _find_lsh_candidates(
    docs: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return documents that share a band with a non-identical document, with their ``anchors``, signature and text."""
    n_bands, band_length = settings.banding()
    unique_sketches = deduplicate_by_key(
        sketches, ["set_digest"], col("doc_id")
    ).withColumn("item", col("doc_id"))
    entries = build_index_entries(
        unique_sketches, "signature", n_bands, band_length * _SIGNATURE_DTYPE.itemsize
    )
    anchors = (
        assign_bucket_anchors(entries)
        .groupBy("item")
        .agg(collect_set("anchor").alias("anchors"))
    )
    block_fraction = greatest(
        lit(1 / settings.block_documents), col("n_shingles") / settings.block_shingles
    )
    return (
        deduplicate_by_key(
            sketches.join(anchors, col("doc_id") == col("item")), DOCUMENT_KEY
        )
        .join(distinct_texts(docs), DOCUMENT_KEY)
        .select(
            "item",
            "anchors",
            "signature",
            "text",
            least(block_fraction, lit(1.0)).alias("load"),
        )
    )


def _remaining_tiles(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for the pairs in multi-block neighbourhoods that could still merge components."""
    is_first_copy = (col("item") != col("anchor")) | (col("block") == 0)
    multi_block_members = materialized(
        blocks.where((col("n_blocks") > 1) & is_first_copy)
        .join(roots, col("item") == col("node"), "left")
        .select("anchor", "item", "load", coalesce("root", "item").alias("component"))
    )
    return assign_unresolved_tiles(multi_block_members)


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Map each linked document (``node``) to the smallest id in its component (``root``). Roots have no row."""
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    candidate_docs = materialized(_find_lsh_candidates(docs, valid_sketches, settings))
    blocks = materialized(
        assign_blocks(
            candidate_docs.select(explode("anchors").alias("anchor"), "item", "load")
        )
    )
    singletons = blocks.withColumns({"component": col("item"), "is_low": lit(True)})
    within_block_links = _verify_candidate_links(
        singletons, ["anchor", "block"], candidate_docs, settings
    )
    roots = find_connected_components(
        within_block_links.unionByName(_link_exact_duplicates(valid_sketches))
    )
    cross_block_links = _verify_candidate_links(
        _remaining_tiles(blocks, roots), TILE_KEY, candidate_docs, settings
    )
    return find_connected_components(cross_block_links.unionByName(roots))


def find_near_duplicate_documents(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width has one shingle,
    and long texts are not truncated. Documents are linked if the Jaccard similarity of their shingle sets is at least
    the threshold. ``component_id`` is the smallest id in the connected component, and only that document is kept.

    Null texts and texts without words are never linked. A row with a null ``doc_id`` is kept, with a null component.
    Rows that share an id, identical or not, count as one document that can be linked through any of its texts. Other
    columns are ignored, and empty input gives empty output.
    """
    sketches = materialized(compute_sketches(docs, settings))
    labelled = sketches.join(
        _find_component_roots(docs, sketches, settings),
        col("doc_id") == col("node"),
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_documents`` marks as kept, with all their columns."""
    duplicates = _find_component_roots(
        docs, materialized(compute_sketches(docs, settings)), settings
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["node"], "left_anti")
