"""Periodic runs of words: phrases that a text repeats again and again.

The search is that for squares, a phrase followed by itself, in a text that grows
word by word. Every completed block of 1, 2, 4, ... words becomes a catcher. Each
appended word advances, for every block size, the hash of the text's suffix of
that size; the suffix is compared with the catchers that completed two to four
blocks earlier. A square of period p holds a whole block of more than p / 4 words
twice, p words apart, so some catcher meets it. Catches of neighbouring blocks at
one distance belong to one run; its ends are then found by comparing words.

What an appended word is compared with depends only on the words before it. All
words of a batch of texts are therefore appended by one array operation per block
size. Time grows with n log n, memory with n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.words import located_words, mix, pieces

_SPACE = 32


def _catches(suffix: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, lag)`` of every completed block whose words stand again
    ``lag`` words later, for lags from ``2 * size - 1`` to ``4 * size - 2``."""
    last = suffix[size - 1:n:size]
    later = np.lib.stride_tricks.sliding_window_view(suffix[3 * size - 2:], 2 * size)[::size][:len(last)]
    found = np.flatnonzero(later == last[:, None])
    return found // (2 * size), found % (2 * size) + 2 * size - 1


def _equal_after(words: np.ndarray, at: int, to: int, lag: int) -> int:
    differ = np.flatnonzero(words[at:to] != words[at + lag:to + lag])
    return at + int(differ[0]) if len(differ) else max(at, to)


def _equal_before(words: np.ndarray, at: int, to: int, lag: int) -> int:
    differ = np.flatnonzero(words[at:to] != words[at + lag:to + lag])
    return at + int(differ[-1]) + 1 if len(differ) else min(at, to)


def find_runs(words: np.ndarray, bounds: np.ndarray, exponent: int, least: int) -> np.ndarray:
    """Rows of ``(start, end, period)``, sorted by start and period, of all runs in
    texts whose word hashes are ``words[bounds[i]:bounds[i + 1]]``.

    ``exponent`` is at least 2.
    """
    counts, n = np.diff(bounds), len(words)
    longest = int(counts.max(initial=0)) // exponent
    # words after the last text that equal no other
    suffix = np.concatenate([words, np.random.default_rng(11).integers(1, 2 ** 64, 2 * longest + 2, np.uint64)])
    text = np.concatenate([np.repeat(np.arange(len(counts)), counts), np.full(2 * longest + 2, -1)])
    runs: list[tuple[int, int, int]] = []
    seen, size = set(), 1
    while 2 * size - 1 <= longest:
        block, lag = _catches(suffix, n, size)
        own = text[block * size] == text[block * size + size - 1 + lag]
        order = np.lexsort((block[own], lag[own]))
        block, lag = block[own][order], lag[own][order]
        # neighbouring blocks caught at one distance in one text
        of = text[block * size]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(block) != 1) | (np.diff(lag) != 0) | (np.diff(of) != 0)])
                               ) if len(block) else np.zeros(0, np.int64)
        blocks = np.diff(np.append(first, len(block)))
        repeated = np.maximum((exponent - 1) * lag[first], least - lag[first])
        first, blocks = (x[blocks >= np.maximum((repeated - size + 1) // size, 1)] for x in (first, blocks))
        lag, low = lag[first], block[first] * size
        high = low + blocks * size
        new = ~_inside([r for r in runs if r[2] <= size], low, high + lag)
        for a, b, p in zip(low[new].tolist(), high[new].tolist(), lag[new].tolist()):
            begin, end = bounds[text[a]], bounds[text[a] + 1]
            start = _equal_before(words, max(a - size + 1, int(begin)), a, p)
            stop = _equal_after(words, b, min(b + size - 1, int(end) - p), p) + p
            # a multiple of a run's period gives the same stretch again
            if stop - start >= max(least, exponent * p) and (start, stop) not in seen:
                seen.add((start, stop))
                runs.append((start, stop, p))
        longer = suffix.copy()
        longer[size:] = mix(suffix[size:] * np.uint64(0xD6E8FEB86659FD93) + suffix[:-size])
        suffix, size = longer, 2 * size
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _inside(runs: list[tuple[int, int, int]], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which stretches lie in one of the runs. With a period no longer than the
    block, such a stretch repeats nothing but that run."""
    if not runs or not len(low):
        return np.zeros(len(low), bool)
    spans = np.array(sorted(runs))
    reach = np.maximum.accumulate(spans[:, 1])
    at = np.searchsorted(spans[:, 0], low, "right") - 1
    return (at >= 0) & (reach[np.maximum(at, 0)] >= high)


def _texts(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray,
           kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[kept]
    start, end = start[kept], end[kept]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    between = end[:-1][text[1:] == text[:-1]]  # white space follows these words
    inside[between] = True
    data = data.copy()
    data[between] = _SPACE
    lengths = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[inside])])


def _runs_and_texts(exponent: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                start, end, words = located_words(data, offsets)
                bounds = np.searchsorted(start, offsets)
                runs = find_runs(words, bounds, exponent, least)
                kept = np.ones(len(words), bool)
                for a, b, period in runs.tolist():
                    kept[a + period:b] = False
                text = np.searchsorted(bounds, runs[:, 0], "right") - 1
                columns = [runs[:, 0] - bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(last - first + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"]))
                collapsed = _texts(data, offsets, start, end, bounds, kept).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), listed, collapsed],
                                                 ["id", "runs", "collapsed"])
    return run


def periodic_runs(documents: DataFrame, exponent: int = 4, least: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, runs, collapsed)`` for every row.

    A run is a stretch of at least ``least`` words in which words ``period`` apart
    are equal, at least ``exponent`` (2 or more) periods long and no longer
    extendable; ``period`` is the smallest that fits. ``runs`` lists ``start`` (word
    number from 0), ``length`` and ``period`` by start, then period. ``collapsed`` is
    the text with each run cut down to its first period, words joined by one space.

    A null text, or one without words, has no runs and collapses to an empty text.
    Rows that repeat an id, or have none, stay apart. Words compare by 64-bit hashes.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _runs_and_texts(exponent, least),
        f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)
