"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

The bytes of many texts are hashed together with numpy: one running sum of
``byte * BASE**position`` gives every word's polynomial hash by subtraction,
so no Python string is made.  Two different words share a hash with a chance
of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which fit a CPU's cache.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Alphabet:
    """What each byte counts as: its folded value, and whether it separates words."""

    fold: np.ndarray
    gap: np.ndarray


def _lower_case() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint64)
    fold[ord("A") : ord("Z") + 1] += 32
    return fold


def _white_space() -> np.ndarray:
    gap = np.zeros(256, bool)
    gap[[0x20, *range(0x09, 0x0E)]] = True
    return gap


def _not_letters() -> np.ndarray:
    gap = np.ones(256, bool)
    gap[ord("A") : ord("Z") + 1] = gap[ord("a") : ord("z") + 1] = False
    gap[0x80:] = False
    return gap


#: Words ``[^\x20\x09-\x0D]+`` with A-Z in lower case.
SPACED = Alphabet(_lower_case(), _white_space())
#: Runs of letters (bytes above ASCII count as letters) with A-Z in lower case.
LETTERS = Alphabet(_lower_case(), _not_letters())

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        steps = np.full(max(size, 2 * len(table), RUN_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finishing step of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def row_runs(offsets: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``run_bytes`` each; one long text is a range alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def find_words(
    data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; ``offsets`` starts at 0 and bounds the rows."""
    inside = ~alphabet.gap[data]
    lengths = np.diff(offsets)
    first, last = offsets[:-1][lengths > 0], offsets[1:][lengths > 0] - 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[first] = inside[first]
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet
) -> np.ndarray:
    """One 64-bit hash per span of bytes, equal for equal folded bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        (alphabet.fold[data] + np.uint64(1)) * _power("up", _BASE, len(data)), out=sums[1:]
    )
    return mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(data) + 1)[starts])


def hash_word(word: str, alphabet: Alphabet) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]), alphabet)[0])


def span_runs(
    column: pa.Array | pa.ChunkedArray, alphabet: Alphabet
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, end row, their bytes, where words start and
    end in them, and the offsets of each row's words."""
    data, offsets = text_bytes(column)
    for first, last in row_runs(offsets):
        begin, end = offsets[first], offsets[last]
        part, local = data[begin:end], offsets[first : last + 1] - begin
        starts, ends = find_words(part, local, alphabet)
        yield first, last, part, starts, ends, np.searchsorted(starts, local)


def word_runs(
    column: pa.Array | pa.ChunkedArray, alphabet: Alphabet
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, end row, word hashes, offsets of each row's words."""
    for first, last, part, starts, ends, bounds in span_runs(column, alphabet):
        yield first, last, hash_spans(part, starts, ends, alphabet), bounds
