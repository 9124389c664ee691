"""Hashes of many short texts at once, for keyed draws inside tasks."""

from __future__ import annotations

from itertools import product

import numpy as np

# MD5 as in RFC 1321: what each of its 64 steps adds, how far it turns and which word it reads.
_ADDED = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0 ** 32).astype(np.uint32)
_TURNS = np.array([[7, 12, 17, 22] * 4, [5, 9, 14, 20] * 4, [4, 11, 16, 23] * 4, [6, 10, 15, 21] * 4], np.uint32).ravel()
_WORDS = [(factor * i + start) % 16 for factor, start in ((1, 0), (5, 1), (3, 5), (7, 0)) for i in range(16)]
_START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)


def md5_starts(heads: list[bytes], tails: list[bytes]) -> np.ndarray:
    """The first 64 bits of the MD5 of every head followed by every tail: a row for each
    head, a column for each tail. Equal to ``hashlib``, at about a tenth of its time."""
    found = np.empty((len(heads), len(tails)), np.uint64)
    lengths = np.array([len(h) for h in heads])
    sizes = np.array([len(t) for t in tails])
    for length, size in product(np.unique(lengths), np.unique(sizes)):
        rows, n = np.flatnonzero(lengths == length), int(length + size)
        # the padded texts word by word, so that each word of all texts lies together
        message = np.zeros(((n + 72) // 64 * 16, len(rows), 4), np.uint8)
        texts = np.frombuffer(b"".join(heads[i] for i in rows), np.uint8).reshape(len(rows), length)
        for at in range(length):
            message[at // 4, :, at % 4] = texts[:, at]
        message[n // 4, :, n % 4] = 0x80
        message[-2:] = np.frombuffer((8 * n).to_bytes(8, "little"), np.uint8).reshape(2, 1, 4)
        for column in np.flatnonzero(sizes == size):
            for at, byte in enumerate(tails[column], int(length)):
                message[at // 4, :, at % 4] = byte
            found[rows, column] = _digest_starts(message.view("<u4")[..., 0])
    return found


def _digest_starts(words: np.ndarray) -> np.ndarray:
    state = [np.full(words.shape[1], x) for x in _START]
    for block in range(0, len(words), 16):
        a, b, c, d = state
        for i in range(64):
            if i < 16:
                mixed = d ^ (b & (c ^ d))
            elif i < 32:
                mixed = c ^ (d & (b ^ c))
            elif i < 48:
                mixed = b ^ c ^ d
            else:
                mixed = c ^ (b | ~d)
            mixed += a
            mixed += words[block + _WORDS[i]]
            mixed += _ADDED[i]
            a, d, c, b = d, c, b, b + ((mixed << _TURNS[i]) | (mixed >> (np.uint32(32) - _TURNS[i])))
        state = [x + y for x, y in zip(state, (a, b, c, d))]
    return np.stack(state[:2], axis=1).astype("<u4").view(">u8").ravel()
