"""Hashes of the words and word shingles of a whole Arrow text column at once.

Words are runs of bytes other than space and tab to carriage return, with A-Z
folded to lower case.  All work is on the column's byte buffer, block by block,
so one very long text needs little more memory than its words' hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix64((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * _STEP)


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = random_words(256, 1)
_BYTE[65:91] = _BYTE[97:123]
_EXACT_BYTE = random_words(256, 8)
_PLACE = random_words(64, 2) | np.uint64(1)
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("_POWERS", _BASE), ("_INVERSES", inverse)):
            p = np.full(n, base, dtype=np.uint64)
            p[0] = 1
            globals()[name] = np.cumprod(p, dtype=np.uint64)
    return _POWERS, _INVERSES


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts in order, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    hashes, starts = placed_words(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def placed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word and the byte where it starts; texts start at ``offsets``."""
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            # a word may go on beyond the block; a text's end stops it too
            more = np.flatnonzero(_IS_SPACE[data[end:end + BLOCK_BYTES]])
            end = end + (int(more[0]) if len(more) else len(data[end:end + BLOCK_BYTES]))
        block = data[at:end]
        inside = ~_IS_SPACE[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[cuts] = inside[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[block] * power[:len(block)], out=sums[1:])
        hashes.append(mix64((sums[e] - sums[s]) * inverse[s]))
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the exact bytes of each piece; a piece ends where the next one starts.

    ``starts`` are ascending and distinct, the first is 0.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at:at + BLOCK_BYTES]
        power, inverse = _powers(len(block) + 1)
        first = np.searchsorted(starts, at, side="right") - 1
        last = np.searchsorted(starts, at + len(block))
        cuts = np.maximum(starts[first:last] - at, 0)
        sums = np.add.reduceat(_EXACT_BYTE[block] * power[:len(block)], cuts) * inverse[cuts]
        # the first piece may have begun in an earlier block
        sums[:1] *= np.uint64(pow(int(_BASE), int(max(at - starts[first], 0)), 1 << 64))
        out[first:last] += sums
    return mix64(out)


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, and the index of each text's first one.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.  Repeated shingles stay.
    """
    h, first = word_hashes(texts)
    count = np.diff(first)
    last = np.repeat(first[1:], count)
    out = np.zeros(len(h), dtype=np.uint64)
    for k in range(words):
        n = max(0, len(h) - k)
        term = h[k:] * _PLACE[k]
        # a word of the next text counts for no shingle of this one
        term *= (np.arange(n) + k < last[:n]).astype(np.uint64)
        out[:n] += term
    place = np.arange(len(h)) - np.repeat(first[:-1], count)
    keep = (place == 0) | (np.arange(len(h)) + words <= last)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix64(out[keep]), kept[first]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    h, first = shingle_hashes(texts, words)
    return [np.unique(h[a:b]) for a, b in zip(first[:-1], first[1:])]
