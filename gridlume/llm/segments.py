"""Split texts into short overlapping segments, so that identical byte windows always get the same segment key.

A window's *minimizer* is the minimum hash among its substrings of about half its length (Roberts et al., 2004).
Adjacent windows usually share a minimizer, and a *segment* is a run of consecutive windows that do.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridlume.llm.batches import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    find_run_starts,
    mix_hash_bits,
)
from gridlume.llm.bwt import END_MARKER
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 2**15


class Segments(NamedTuple):
    """Each segment's start offset in the concatenated texts, window count, and 64-bit partitioning hash."""

    starts: np.ndarray
    n_windows: np.ndarray
    hashes: np.ndarray

    def where(self, selector: np.ndarray) -> "Segments":
        return Segments(*(column[selector] for column in self))

    def cut_to(self, max_windows: int) -> "Segments":
        """Split the segments so that each has at most ``max_windows`` windows."""
        n_parts = -(-self.n_windows // max_windows)
        parents = self.where(np.repeat(np.arange(len(n_parts)), n_parts))
        offsets = (
            np.arange(len(parents.starts))
            - np.repeat(lengths_to_offsets(n_parts)[:-1], n_parts)
        ) * max_windows
        return Segments(
            parents.starts + offsets,
            np.minimum(parents.n_windows - offsets, max_windows),
            parents.hashes,
        )


def _sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES]


@dataclass(frozen=True)
class Segmenter:
    """Groups sliding windows of ``window`` bytes into segments by minimizer."""

    window: int

    @property
    def most_windows(self) -> int:
        """The maximum number of windows that can share one occurrence of a minimizer."""
        return min(self.window // 2 + 2, 32)

    @property
    def width(self) -> int:
        """The maximum segment length in bytes."""
        return self.window + self.most_windows - 1

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        length = self.window - self.most_windows + 1
        words = _sliding_uint64_words(data) * HASH_MULTIPLIER
        words ^= words >> np.uint64(32)
        min_hashes = np.zeros(len(data) - length + 1, np.uint64)
        for offset in _word_offsets(length):
            min_hashes += words[offset : offset + len(min_hashes)]
            min_hashes *= HASH_MULTIPLIER
        span = 1
        while span < self.most_windows:
            step = min(span, self.most_windows - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split the concatenated texts in ``data`` into segments that never cross a text boundary.

        Each text must be at least one window long.
        """
        start_batches = [np.empty(0, np.int64)]
        minimizer_batches = [np.empty(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            min_hashes = self._minimizers(
                data[start : start + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            runs = find_run_starts(min_hashes)
            start_batches.append(start + runs)
            minimizer_batches.append(min_hashes[runs])
        minimizers = np.concatenate(minimizer_batches)
        runs = find_run_starts(minimizers)
        run_starts = np.concatenate(start_batches)[runs]
        minimizers = minimizers[runs]

        window_ends = offsets[1:] - self.window + 1
        boundaries = np.sort(
            np.concatenate([run_starts, offsets, window_ends]), kind="stable"
        )
        boundaries = boundaries[find_run_starts(boundaries)]
        starts = boundaries[:-1]
        hashes = mix_hash_bits(
            minimizers[np.searchsorted(run_starts, starts, "right") - 1]
        )
        within_text = (
            starts < window_ends[np.searchsorted(offsets, starts, "right") - 1]
        )
        return (
            Segments(starts, np.diff(boundaries), hashes)
            .where(within_text)
            .cut_to(self.most_windows)
        )

    def single_windows(self, data: np.ndarray, segments: Segments) -> Segments:
        """Return one segment per window, keyed by a hash of all the window's bytes."""
        windows = segments.cut_to(1)
        words = _sliding_uint64_words(data)
        hashes = windows.hashes
        for offset in _word_offsets(self.window):
            hashes = mix_hash_bits(hashes ^ words[windows.starts + offset])
        return windows._replace(hashes=hashes)

    def contents(self, data: np.ndarray, segments: Segments) -> np.ndarray:
        """Return each segment's bytes, padded to a fixed width with ``END_MARKER``."""
        padded = np.append(data, np.full(self.width, END_MARKER, np.uint8))
        matrix = np.lib.stride_tricks.sliding_window_view(padded, self.width)[
            segments.starts
        ]
        matrix[
            np.arange(self.width) >= (segments.n_windows + self.window - 1)[:, None]
        ] = END_MARKER
        return matrix.view(f"V{self.width}").ravel()
