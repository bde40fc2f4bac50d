"""Words of many texts at once, as 64-bit names, straight from their UTF-8 bytes.

Duplicate search, benchmark search and toxicity features all start from "the
words of this text". Splitting and naming them one by one in Python costs more
than the rest of those jobs, so a whole Arrow column is cut into words with a
few array operations. A word's name depends on its bytes alone; equal words
have equal names in every task, without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
#: Bytes looked at together; bounds the temporary arrays, not the texts.
_SPAN = 1 << 17
#: Rows are handed on in groups of about this many bytes of text.
PART_BYTES = 4 << 20
#: The same where a word takes many times its bytes for a moment, and a part costs nothing by itself.
SMALL_PART_BYTES = 1 << 20


class Splitter(NamedTuple):
    """Which bytes belong to words, the value each byte adds to a name, and which
    bytes begin a word of their own after an ASCII letter, if any do."""

    is_word: np.ndarray
    value: np.ndarray
    is_mark: np.ndarray | None = None


def splitter(separators: bytes, fold_case: bool = False, marks: bytes = b"") -> Splitter:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z.

    A word also ends where one of ``marks`` follows an ASCII letter: with a comma as a
    mark, "so,2" is "so" and ",2".
    """
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    value = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
    if fold_case:
        value[65:91] = value[97:123]
    value[~is_word] = 0
    return Splitter(is_word, value, np.isin(np.arange(256), list(marks)) if marks else None)


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Runs of anything but ASCII white space, unchanged.
PLAIN_WORDS = splitter(_WHITE)
#: The same with A-Z in lower case.
FOLDED_WORDS = splitter(_WHITE, fold_case=True)
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
LETTER_WORDS = splitter(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
    fold_case=True,
)


class Words(NamedTuple):
    """Words of several texts in order. Text i has words ``first[i]`` to ``first[i + 1]``;
    ``start`` and ``stop`` are byte positions in the column's data."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null has no bytes."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.r_[_U(1), np.full(size - 1, x, _U)], dtype=_U)
                 for x in (_STEP, pow(_STEP, -1, 2**64)))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the step and of its inverse modulo 2**64."""
    return _power_table(1 << max(size, 2 * _SPAN).bit_length())


def read_words(texts: pa.Array, how: Splitter) -> Words:
    """All words of a column of texts. A null or empty text has none."""
    data, bounds = column_bytes(texts)
    names, starts, stops = [], [], []
    cuts = bounds[:-1]
    at = 0
    while at < len(data):
        end = min(len(data), at + _SPAN)
        while end < len(data):  # never inside a word
            gap = np.flatnonzero(~how.is_word[data[end - 1:end + _SPAN]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(data), end + _SPAN)
        part = data[at:end]
        inside = how.is_word[part]
        border = np.zeros(len(part) + 1, bool)
        border[cuts[np.searchsorted(cuts, at):np.searchsorted(cuts, end)] - at] = True
        if how.is_mark is not None:
            border[1:-1] |= _LETTER[part[:-1]] & how.is_mark[part[1:]]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | border[1:-1]
        start = np.flatnonzero(opens)
        if len(start):
            closes = inside.copy()
            closes[:-1] &= ~inside[1:] | border[1:-1]
            stop = np.flatnonzero(closes) + 1
            # Byte i adds value * step**i; dividing by step**start makes the sum of a
            # word's bytes independent of where the word stands.
            up, down = _powers(len(part))
            total = np.add.reduceat(how.value[part] * up[:len(part)], start) * down[start]
            names.append(mix(total + (stop - start).astype(_U)))
            starts.append(start + at)
            stops.append(stop + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    start = join(starts, np.int64)
    return Words(join(names, _U), start, join(stops, np.int64), np.searchsorted(start, bounds))


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text",
               size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in groups of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        _, bounds = column_bytes(batch[column])
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def windows(name: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A name for every run of ``length`` consecutive words (none if there are fewer).

    Runs named with different seeds have unrelated names.
    """
    count = len(name) - length + 1
    if count <= 0:
        return np.empty(0, _U)
    up, down = _powers(len(name))
    total = np.zeros(len(name) + 1, _U)
    np.cumsum(mix(name + _U(seed)) * up[:len(name)], out=total[1:])
    return mix((total[length:] - total[:count]) * down[:count] + _U(length))
