"""Words of whole texts as 64-bit hashes, computed for many texts at once with NumPy.

A word is a run of bytes that are not separators, after lower-casing A-Z. Two
sets of separators are offered: ``SPACES`` (white space only) and
``NON_ALPHANUMERIC`` (every ASCII character but letters and digits). Bytes of
non-ASCII characters always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_U = np.uint64
_BASE = 0xA24BAED4963EE405  # 5 modulo 8, so its powers take 2**62 values
_BLOCK = 1 << 20
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser, a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer stretch of text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return self.up, self.down


_POWERS = _Powers()


def _hash_stretch(data: np.ndarray, cuts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and the index of each word's first byte; no word spans a cut."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends + 1] - total[starts]) * down[starts]), starts


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(column: pa.Array, separators: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of the texts, a stretch of about a megabyte of text at a time.

    Yields (index of the first text, word hashes, bounds): text ``first + i``
    has the words ``hashes[bounds[i]:bounds[i + 1]]``. A text longer than a
    stretch is cut between words and comes alone.
    """
    data, offsets = text_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _BLOCK, side="right")) - 1)
        block = data[offsets[i] : offsets[j]]
        if len(block) <= _BLOCK:
            cuts = offsets[i : j + 1] - offsets[i]
            hashes, starts = _hash_stretch(block, cuts, separators)
            yield i, hashes, np.searchsorted(starts, cuts)
        else:
            parts, at = [], 0
            while at < len(block):
                end = at + _BLOCK
                if end < len(block):
                    gaps = np.flatnonzero(separators[block[at:end]])
                    later = np.flatnonzero(separators[block[end:]]) if not len(gaps) else None
                    end = at + int(gaps[-1]) + 1 if len(gaps) else end + int(later[0]) + 1 if len(later) else len(block)
                parts.append(_hash_stretch(block[at:end], np.zeros(0, dtype=np.int64), separators)[0])
                at = end
            hashes = np.concatenate(parts)
            yield i, hashes, np.array([0, len(hashes)])
        i = j


def hashed_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of one text.

    A text of fewer words is one shingle as a whole; without words there is none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = (out * _U(_BASE)) ^ words[k : k + n]
        out = mix(out)
    return np.unique(out)
