"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT), LCP array and suffix array.

Implements the algorithm of Bauer, Cox and Rosone (2011), with the longest common prefix (LCP) extension of Cox et al.
(2016). The strings are the rows of a matrix, processed one column per step from last to first. Each step inserts the
next longer suffix of every string that reaches that column, adding one symbol per string to the BWT. The arrays are
stored on disk: a step scans the previous step's files sequentially, merges in its insertions and writes new files. The
same pass ranks the inserted symbols to find the next step's insertion positions. Only the strings and one block are
held in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# String terminator and padding byte. It never occurs in UTF-8.
END_MARKER = 0xFF
MAX_STRING_BYTES = 254
BLOCK_ROWS = 2**17

_DTYPES = {
    "symbols": np.dtype(np.uint8),
    "prefixes": np.dtype(np.uint8),
    "suffixes": np.dtype(np.uint32),
}
_UNSEEN = -1

_Block = dict[str, np.ndarray]


class SuffixArray(NamedTuple):
    """Sorted suffixes, each given by its string index, its offset in that string and its LCP with the previous one."""

    strings: np.ndarray
    offsets: np.ndarray
    common_prefixes: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one step, in ascending row order, and their LCPs with the previous and next rows."""

    rows: np.ndarray
    suffixes: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _range_minima(values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Return one row of range minima for each consecutive pair of arrays in ``bounds``."""
    # Reverse the ascending ranges so that reduceat does not also reduce the gaps between them.
    minima = np.minimum.reduceat(values, np.stack(bounds, axis=1)[::-1].ravel())
    return minima.reshape(-1, len(bounds))[::-1, :-1].T.astype(np.int16)


class _Ranker:
    """Computes the next step's insertions during a single pass over the BWT.

    The row of suffix ``cX`` follows from the rank of the symbol ``c`` preceding ``X`` (LF mapping). Its neighbours
    come from the previous and next ``c`` in the BWT, and its LCP with each is one plus the minimum LCP in between.
    """

    def __init__(self, n_insertions: int):
        self._counts = np.zeros(END_MARKER, np.int64)
        self._least_since_last = np.full(END_MARKER, _UNSEEN, np.int16)
        self._awaiting_next = np.full(END_MARKER, _UNSEEN, np.int64)
        self._symbols = np.empty(n_insertions, np.uint8)
        self._found = _Insertions(
            *(
                np.zeros(n_insertions, dtype)
                for dtype in (np.int64, np.uint32, np.uint8, np.uint8)
            )
        )
        self._n_found = 0

    def read(self, block: _Block, inserted: np.ndarray) -> None:
        """Process the next block. ``inserted`` holds each row's new suffix if it can be extended, otherwise zero."""
        symbols, size = block["symbols"], len(inserted)
        lcps = np.append(block["prefixes"], np.full(2, MAX_STRING_BYTES, np.uint8))
        symbol_order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(
            symbols, np.arange(END_MARKER + 1, dtype=np.uint8), sorter=symbol_order
        )
        present = np.flatnonzero(np.diff(bounds))

        (leading_minima,) = _range_minima(
            lcps, np.zeros_like(present), symbol_order[bounds[present]] + 1
        )
        cross_block_minima = self._least_since_last.copy()
        cross_block_minima[present] = np.minimum(
            cross_block_minima[present], leading_minima
        )
        resolved_symbols = present[self._awaiting_next[present] != _UNSEEN]
        self._found.after[self._awaiting_next[resolved_symbols]] = (
            cross_block_minima[resolved_symbols] + 1
        )
        self._awaiting_next[resolved_symbols] = _UNSEEN

        sorted_indices = np.flatnonzero((inserted != 0).take(symbol_order))
        rows = symbol_order[sorted_indices]
        symbol = symbols[rows]
        is_first = sorted_indices == bounds[:-1][symbol]
        is_last = sorted_indices + 1 == bounds[1:][symbol]
        prev_rows = symbol_order[sorted_indices - ~is_first]
        next_rows = symbol_order[sorted_indices + ~is_last]
        output_slice = slice(self._n_found, self._n_found + len(sorted_indices))
        self._symbols[output_slice] = symbol
        self._found.rows[output_slice] = (self._counts - bounds[:-1])[
            symbol
        ] + sorted_indices
        self._found.suffixes[output_slice] = inserted[rows] - 1
        lcp_before, lcp_after = _range_minima(
            lcps, prev_rows + 1, rows + 1, next_rows + 1
        )
        self._found.before[output_slice] = (
            np.where(is_first, cross_block_minima[symbol], lcp_before) + 1
        )
        self._found.after[output_slice] = np.where(is_last, 0, lcp_after + 1)
        self._awaiting_next[symbol[is_last]] = output_slice.start + np.flatnonzero(
            is_last
        )

        self._n_found = output_slice.stop
        self._counts += np.diff(bounds)
        self._least_since_last = np.minimum(self._least_since_last, lcps.min())
        last_rows = symbol_order[bounds[present + 1] - 1]
        self._least_since_last[present] = _range_minima(
            lcps, last_rows + 1, np.full_like(present, size + 1)
        )[0]

    def insertions(self, n_strings: int) -> _Insertions:
        """Return the next step's insertions, offset past the empty suffixes of the ``n_strings`` then active."""
        order = np.argsort(self._symbols[: self._n_found], kind="stable")
        ranked = _Insertions(*(column[order] for column in self._found))
        bucket_starts = n_strings + np.cumsum(self._counts) - self._counts
        return ranked._replace(rows=bucket_starts[self._symbols[order]] + ranked.rows)


class _ColumnFiles:
    """Stores the intermediate arrays, one file each, in a temporary directory that is deleted on context exit."""

    def __init__(self, parent: str, block_rows: int):
        self._files, path = FileSystem.from_uri(parent)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._block_rows = block_rows
        self._paths: dict[str, str] = {}
        self._n_rows = 0

    def __enter__(self) -> "_ColumnFiles":
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete_dir(self._folder)

    def _blocks(
        self, new_rows: np.ndarray, names: list[str]
    ) -> Iterator[tuple[int, _Block]]:
        """Yield each block's start row and stored values, with gaps at ``new_rows``. Unwritten columns are zero."""
        with ExitStack() as stack:
            sources = {
                name: stack.enter_context(self._files.open_input_stream(path))
                for name, path in self._paths.items()
            }
            n_rows = self._n_rows + len(new_rows)
            for start in range(0, n_rows, self._block_rows):
                is_existing = np.ones(min(self._block_rows, n_rows - start), bool)
                gaps = new_rows[
                    slice(*np.searchsorted(new_rows, [start, start + len(is_existing)]))
                ]
                is_existing[gaps - start] = False
                block = {
                    name: np.zeros(len(is_existing), _DTYPES[name]) for name in names
                }
                for name, source in sources.items():
                    buffer = source.read(
                        (len(is_existing) - len(gaps)) * _DTYPES[name].itemsize
                    )
                    block[name][is_existing] = np.frombuffer(buffer, _DTYPES[name])
                yield start, block

    def insert(
        self, insertions: _Insertions, values: _Block
    ) -> Iterator[tuple[_Block, np.ndarray]]:
        """Rewrite the files with ``values`` in the new rows, yielding ``(block, inserted)`` for ``_Ranker.read``."""
        paths = {name: f"{self._folder}/{name}-{self._n_rows}" for name in values}
        extendable = np.where(values["symbols"] == END_MARKER, 0, insertions.suffixes)
        with ExitStack() as stack:
            sinks = {
                name: stack.enter_context(self._files.open_output_stream(path))
                for name, path in paths.items()
            }
            for start, block in self._blocks(insertions.rows, list(values)):
                end = start + len(block["symbols"])
                in_block = slice(*np.searchsorted(insertions.rows, [start, end]))
                preceding = slice(
                    *np.searchsorted(insertions.rows, [start - 1, end - 1])
                )
                block["prefixes"][insertions.rows[preceding] + 1 - start] = (
                    insertions.after[preceding]
                )
                gaps = insertions.rows[in_block] - start
                for name, column in block.items():
                    column[gaps] = values[name][in_block]
                    sinks[name].write(column)
                inserted = np.zeros(end - start, np.uint32)
                inserted[gaps] = extendable[in_block]
                yield block, inserted
        for path in self._paths.values():
            self._files.delete_file(path)
        self._paths, self._n_rows = paths, self._n_rows + len(insertions.rows)

    def recorded_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored suffixes in sorted order, along with their LCPs."""
        suffixes = [np.empty(0, np.uint32)]
        lcps = [np.empty(0, np.uint8)]
        for _, block in self._blocks(np.empty(0, np.int64), list(_DTYPES)):
            recorded_rows = np.flatnonzero(block["suffixes"])
            suffixes.append(block["suffixes"][recorded_rows])
            lcps.append(block["prefixes"][recorded_rows])
        return np.concatenate(suffixes), np.concatenate(lcps)


def build_suffix_array(
    strings: np.ndarray, min_length: int, temp_dir: str, block_rows: int = BLOCK_ROWS
) -> SuffixArray:
    """Sort all suffixes of ``strings`` and return those of at least ``min_length`` bytes.

    ``strings`` is a byte matrix padded with ``END_MARKER``. Equal suffixes follow the order of their strings, longest
    first. Each LCP is relative to the preceding suffix of any length. Intermediate files are written to a unique
    subdirectory of the URI ``temp_dir``.
    """
    n_strings, width = strings.shape
    if width > MAX_STRING_BYTES or n_strings * (width + 1) >= 2**32 or min_length < 1:
        raise ValueError(
            "the collection is too large for one transform, or the suffixes asked for are empty"
        )
    # A suffix is identified by its offset in this concatenated text, where END_MARKER precedes every string.
    text = np.pad(strings, ((0, 0), (1, 0)), constant_values=END_MARKER).ravel()
    lengths = (strings != END_MARKER).sum(axis=1)
    max_length = lengths.max(initial=0)
    n_active = 0
    ranker = _Ranker(0)
    with _ColumnFiles(temp_dir, block_rows) as column_files:
        for column in range(max_length, -1, -1):
            empty = (
                np.flatnonzero(lengths == column) * (width + 1) + 1 + column
            ).astype(np.uint32)
            initial = _Insertions(
                n_active + np.arange(len(empty)),
                empty,
                *np.zeros((2, len(empty)), np.uint8),
            )
            n_active += len(empty)
            insertions = _Insertions(
                *map(np.concatenate, zip(initial, ranker.insertions(n_active)))
            )
            values = {
                "symbols": text[insertions.suffixes - 1],
                "prefixes": insertions.before,
            }
            if max_length - column >= min_length:
                meets_min_length = (
                    text[insertions.suffixes + min_length - 1] != END_MARKER
                )
                values["suffixes"] = np.where(meets_min_length, insertions.suffixes, 0)
            ranker = _Ranker(len(insertions.rows))
            for block, inserted in column_files.insert(insertions, values):
                ranker.read(block, inserted)
        suffixes, lcps = column_files.recorded_suffixes()
    return SuffixArray(*np.divmod(suffixes - 1, width + 1), lcps)
