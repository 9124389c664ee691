"""Word and shingle hashes of whole Arrow text columns.

A word is a maximal run of characters other than space and tab to carriage
return. Hashing works on the column's UTF-8 bytes with array operations, a
few megabytes at a time, so memory does not grow with the batch and a very
long text is read in pieces that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 64, 256, np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible mixing)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; equal spans have
    equal hashes wherever they stand. ``fold`` maps bytes first."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold][data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_spans(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``; a word never crosses the
    start of a text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = text_starts[text_starts < len(data)]
    begins[text_starts] = inside[text_starts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    return np.flatnonzero(begins), np.flatnonzero(ends)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the ``n + 1`` offsets of its texts;
    null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, data, offsets)`` of consecutive texts that hold about
    ``PIECE_BYTES`` together; a longer text comes alone."""
    data, offsets = column_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def located_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of one of the ``pieces``."""
    if len(offsets) > 2 or len(data) <= PIECE_BYTES:
        start, end = word_spans(data, offsets[:-1])
        return start, end, span_hashes(data, start, end)
    at, found = 0, []
    for part in _parts(data):
        start, end = word_spans(part, np.zeros(1, np.int64))
        found.append((start + at, end + at, span_hashes(part, start, end)))
        at += len(part)
    return tuple(np.concatenate(columns) for columns in zip(*found))


def word_hashes(column: pa.Array, fold: np.ndarray = SAME) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for first, last, data, offsets in pieces(column):
        if last - first == 1 and len(data) > PIECE_BYTES:
            yield np.concatenate([span_hashes(part, *word_spans(part, np.zeros(1, np.int64)), fold)
                                  for part in _parts(data)])
            continue
        start, end = word_spans(data, offsets[:-1])
        hashes = span_hashes(data, start, end, fold)
        bounds = np.searchsorted(start, offsets)
        for i in range(last - first):
            yield hashes[bounds[i]:bounds[i + 1]]


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    at = 0
    while at < len(data):
        to = min(at + PIECE_BYTES, len(data))
        while to < len(data) and not IS_SPACE[data[to]]:
            step = data[to:to + PIECE_BYTES]
            found = np.flatnonzero(IS_SPACE[step])
            to += int(found[0]) if len(found) else len(step)
        yield data[at:to]
        at = to


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; a shorter text is one
    run, a text without words none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n])
    return out


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words."""
    return np.unique(windows(words, width))
